"""Planar spatial joins between points and polygons, implemented as equi-joins on grid cells.

Each polygon is one row with ``shape_id``, ``polygon_no`` and closed ``rings``, exterior ring first. Points
are distinct rows of valid ``latitude`` and ``longitude``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.geometry import (
    COORDINATE_COLUMNS,
    distance_to_edge,
    make_point,
    side_of_edge,
)
from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize

# Edge index cell size, in degrees. Rays are cast east, so short, wide cells minimize candidate edges per point.
_CELL_HEIGHT = 0.5
_CELL_WIDTH = 30.0

# The nearest-edge search splits rings into chunks of this many edges and refines through these cell sizes.
_EDGES_PER_CHUNK = 24
_ZOOM_CELL_DEGREES = (32, 4)


def index_edges(polygons_df: DataFrame) -> DataFrame:
    """Index each edge by the grid cells, within its ring's extent, from which an eastward ray can intersect it."""
    rings_df = _explode_rings(polygons_df).withColumn(
        "ring_west", F.array_min(_coordinates("vertices", 0))
    )
    edges_df = _edges(rings_df)
    start, end = F.col("start"), F.col("end")
    cell_rows = F.sequence(_cell_row(start.y), _cell_row(end.y))
    cell_columns = F.sequence(
        _cell_column(F.col("ring_west")), _cell_column(F.greatest(start.x, end.x))
    )
    indexed_df = edges_df.withColumn("cell_row", F.explode(cell_rows)).withColumn(
        "cell_column", F.explode(cell_columns)
    )
    return materialize(indexed_df)


def find_containing_shapes(points_df: DataFrame, edge_index_df: DataFrame) -> DataFrame:
    """Return one row per point and containing shape, with ``on_boundary`` true if the point lies on a ring.

    Uses ray casting: a point is inside a ring if an eastward ray crosses an odd number of its edges, and inside
    a polygon if it is inside the exterior ring and none of the holes.
    """
    point = make_point(*COORDINATE_COLUMNS)
    start = F.col("start")
    end = F.col("end")
    side = side_of_edge(point, start, end)
    touches = (
        (side == 0)
        & point.x.between(F.least(start.x, end.x), F.greatest(start.x, end.x))
        & point.y.between(F.least(start.y, end.y), F.greatest(start.y, end.y))
    )
    crosses = ((start.y > point.y) != (end.y > point.y)) & (
        (side > 0) == (end.y > start.y)
    )

    indexed_df = points_df.withColumns(
        {"cell_row": _cell_row(point.y), "cell_column": _cell_column(point.x)}
    )
    candidates_df = lookup_join(indexed_df, edge_index_df, ["cell_row", "cell_column"])
    intersections_df = candidates_df.filter(
        (point.x >= F.col("ring_west")) & (touches | crosses)
    )
    group_cols = [*COORDINATE_COLUMNS, "shape_id", "polygon_no"]
    on_boundary = F.bool_or("on_boundary").alias("on_boundary")
    rings_df = (
        intersections_df.select(*group_cols, "ring_no", touches.alias("on_boundary"))
        .repartition(*COORDINATE_COLUMNS)
        .groupBy(*group_cols, "ring_no")
        .agg(on_boundary, F.count("*").bitwiseAND(1).cast("boolean").alias("inside"))
    )
    last_containing_ring = F.max(F.when(F.col("inside"), F.col("ring_no")))
    polygons_df = rings_df.groupBy(*group_cols).agg(
        on_boundary, (last_containing_ring == 0).alias("inside")
    )
    containing_df = polygons_df.filter(F.col("on_boundary") | F.col("inside"))
    return containing_df.groupBy(*COORDINATE_COLUMNS, "shape_id").agg(on_boundary)


def find_nearest_shapes(
    points_df: DataFrame, polygons_df: DataFrame, tolerance: float
) -> DataFrame:
    """Return each point's nearest shapes by boundary ``distance``, including ties within ``tolerance``.

    The search is exact at any distance. It refines from coarse cells to fine cells to individual points,
    keeping at each level only the boundary chunks that could be nearest to some point in the cell.
    ``points_df`` is scanned once per level.
    """
    chunks_df = materialize(_split_rings_into_chunks(polygons_df))
    chunk_keys = ["shape_id", "polygon_no", "ring_no", "first_vertex"]
    bboxes_df = chunks_df.drop("vertices")
    cell_size = _ZOOM_CELL_DEGREES[0]
    candidates_df = bboxes_df.withColumn(
        "x", _explode_grid_origins(180, cell_size)
    ).withColumn("y", _explode_grid_origins(90, cell_size))
    candidates_df = materialize(_prune_candidates(candidates_df, cell_size, tolerance))
    for next_size in (*_ZOOM_CELL_DEGREES[1:], 0):
        cells_df = points_df.select(
            *_cell_origin(cell_size, "x", "y"),
            *_cell_origin(next_size, "fine_x", "fine_y")
        ).distinct()
        child_candidates_df = lookup_join(cells_df, candidates_df, ["x", "y"]).select(
            F.col("fine_x").alias("x"), F.col("fine_y").alias("y"), *bboxes_df.columns
        )
        candidates_df = _prune_candidates(child_candidates_df, next_size, tolerance)
        candidates_df = materialize(candidates_df) if next_size else candidates_df
        cell_size = next_size

    nearby_df = candidates_df.select(
        F.col("y").alias("latitude"), F.col("x").alias("longitude"), *chunk_keys
    )
    edges_df = _edges(
        lookup_join(nearby_df, chunks_df.select(*chunk_keys, "vertices"), chunk_keys)
    )
    distance = distance_to_edge(
        make_point(*COORDINATE_COLUMNS), F.col("start"), F.col("end")
    )
    shapes_df = edges_df.groupBy(*COORDINATE_COLUMNS, "shape_id").agg(
        F.min(distance).alias("distance")
    )
    shapes_df = shapes_df.withColumn(
        "least", F.min("distance").over(Window.partitionBy(*COORDINATE_COLUMNS))
    )
    return shapes_df.filter(F.col("distance") - F.col("least") <= tolerance).drop(
        "least"
    )


def _prune_candidates(
    candidates_df: DataFrame, cell_size: float, tolerance: float
) -> DataFrame:
    """Drop chunks whose minimum bounding-box distance to a cell exceeds some anchor's maximum distance to it."""
    x, y, zero = F.col("x"), F.col("y"), F.lit(0.0)
    lower_bound = F.hypot(
        F.greatest(F.col("west") - x - cell_size, x - F.col("east"), zero),
        F.greatest(F.col("south") - y - cell_size, y - F.col("north"), zero),
    )
    anchor, half_size = F.col("anchor"), cell_size / 2
    upper_bound = F.hypot(
        F.abs(anchor.x - x - half_size) + half_size,
        F.abs(anchor.y - y - half_size) + half_size,
    )
    bounded_df = candidates_df.withColumn(
        "bound", F.min(upper_bound).over(Window.partitionBy("y", "x"))
    )
    return bounded_df.filter(
        lower_bound <= F.col("bound") * (1 + 1e-12) + 2 * tolerance
    ).drop("bound")


def _explode_grid_origins(limit: int, cell_size: int) -> Column:
    return F.explode(
        F.lit(
            [
                float(origin)
                for origin in range(
                    -limit // cell_size * cell_size, limit + 1, cell_size
                )
            ]
        )
    )


def _cell_origin(cell_size: int, x_alias: str, y_alias: str) -> list[Column]:
    """Return the south-west corner of a point's cell, or the point itself if ``cell_size`` is 0."""
    return [
        (
            F.floor(F.col(coord_col) / cell_size) * float(cell_size)
            if cell_size
            else F.col(coord_col)
        ).alias(alias)
        for coord_col, alias in (("longitude", x_alias), ("latitude", y_alias))
    ]


def _split_rings_into_chunks(polygons_df: DataFrame) -> DataFrame:
    """Split rings into short polylines, each with its bounding box and its first vertex as ``anchor``."""
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("vertices") - 1, F.lit(1)), F.lit(_EDGES_PER_CHUNK)
    )
    chunks_df = _explode_rings(polygons_df).withColumn(
        "first_vertex", F.explode(chunk_starts)
    )
    chunks_df = chunks_df.withColumn(
        "vertices", F.slice("vertices", "first_vertex", _EDGES_PER_CHUNK + 1)
    )
    xs = _coordinates("vertices", 0)
    ys = _coordinates("vertices", 1)
    return chunks_df.withColumns(
        {
            "west": F.array_min(xs),
            "east": F.array_max(xs),
            "south": F.array_min(ys),
            "north": F.array_max(ys),
            "anchor": _vertex_point(F.col("vertices")[0]),
        }
    )


def _explode_rings(polygons_df: DataFrame) -> DataFrame:
    return polygons_df.select(
        "shape_id", "polygon_no", F.posexplode("rings").alias("ring_no", "vertices")
    )


def _edges(polylines_df: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive ``vertices``, as the points ``start`` and ``end``."""
    num_edges = F.size("vertices") - 1
    endpoints = F.arrays_zip(
        F.slice("vertices", 1, num_edges), F.slice("vertices", 2, num_edges)
    )
    edges_df = polylines_df.select("*", F.inline(endpoints).alias("start", "end")).drop(
        "vertices"
    )
    return edges_df.withColumns(
        {name: _vertex_point(F.col(name)) for name in ("start", "end")}
    )


def _vertex_point(vertex: Column) -> Column:
    return make_point(latitude=vertex[1], longitude=vertex[0])


def _coordinates(vertices_col: str, axis: int) -> Column:
    return F.transform(vertices_col, lambda vertex: vertex[axis])


def _cell_row(y: Column) -> Column:
    return F.floor(
        F.least(F.greatest(y, F.lit(-90.0)), F.lit(90.0)) / _CELL_HEIGHT
    ).cast("int")


def _cell_column(x: Column) -> Column:
    return F.floor(
        F.least(F.greatest(x, F.lit(-180.0)), F.lit(180.0)) / _CELL_WIDTH
    ).cast("int")
