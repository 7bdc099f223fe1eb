"""Exact great-circle distance joins, implemented as equi-joins on an Earth-centred (ECEF) grid of cubes.

A chord is never longer than its arc, so all points within a given great-circle distance lie in the cubes
within that Euclidean distance. Inputs must have ``latitude`` and ``longitude`` columns.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.geometry import (
    EARTH_RADIUS_KM,
    COORDINATE_COLUMNS,
    to_ecef_km,
    great_circle_km,
)
from hazemart.operators.components import connected_components
from hazemart.operators.joins import lookup_join
from hazemart.operators.ranking import (
    filter_rank_candidates,
    top_n_per_group,
    rank_lowest,
)
from hazemart.scratch import materialize, materialize_with_cleanup

_AXIS_COLUMNS = ("_x", "_y", "_z")
_CUBE_COLUMNS = ("_cube_x", "_cube_y", "_cube_z")
_NODE_COLUMNS = ("node", "other_node")

# Added to search radii so that floating-point rounding cannot drop a pair exactly at the limit.
_TOLERANCE_KM = 1e-7

# Larger cubes reduce row replication; smaller cubes produce fewer out-of-range candidate pairs.
_RADII_PER_CUBE = 3.0

# Cube sizes for the nearest-neighbour search are powers of four, from a metre to more than the Earth's diameter.
_FINEST_LEVEL = -5
_COARSEST_LEVEL = 7

# Two groups of locations are compared by brute force only if that takes at most this many comparisons.
_MAX_DIRECT_COMPARISONS = 1024

# Above this many remaining comparisons, it is cheaper to first prune pairs of cubes that are already connected.
_MIN_COMPARISONS_TO_PRUNE = 10_000


def distance_join(
    df: DataFrame, other_df: DataFrame, radius_km: float, same: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the rows of ``other_df`` within ``radius_km`` that match on the ``same`` columns.

    The remaining columns of ``other_df`` are prefixed with ``other_``, and ``distance_km`` is added.
    """
    probes_df = _explode_neighbour_cubes(
        df, F.lit(radius_km), F.lit(_RADII_PER_CUBE * radius_km)
    )
    return _join_within_radius(probes_df, other_df, radius_km, same, F.lit(True))


def distance_self_join(
    df: DataFrame,
    id_cols: Sequence[str],
    radius_km: float,
    same: Sequence[str] = (),
    crowded: bool = False,
) -> DataFrame:
    """Self-join like ``distance_join``, but return each unordered pair of rows only once.

    ``id_cols`` must uniquely identify rows that match on ``same``. Each row probes only its own cube and those
    that sort after it, which halves the shuffle. Set ``crowded`` when no grid bounds the number of rows per cube:
    the probe side is then spread evenly across all partitions, and rows in hot cubes are replicated to each.
    """
    cube_size = F.lit(_RADII_PER_CUBE * radius_km)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_df = df.repartition(num_partitions, *id_cols) if crowded else df
    probes_df = _add_ecef_coordinates(
        _explode_neighbour_cubes(left_df, F.lit(radius_km), cube_size)
    )
    probed_cube = F.struct(*_CUBE_COLUMNS)
    own_cube = _cube_index(cube_size)
    probes_df = (
        probes_df.filter(probed_cube >= own_cube)
        .withColumn("_is_away", probed_cube > own_cube)
        .drop(*_AXIS_COLUMNS)
    )
    has_lower_id = F.struct(*id_cols) < F.struct(
        *[F.col(f"other_{name}").alias(name) for name in id_cols]
    )
    return _join_within_radius(
        probes_df, df, radius_km, same, F.col("_is_away") | has_lower_id, crowded
    ).drop("_is_away")


def nearest_neighbours(
    points: DataFrame, name: str, count: int, tie_km: float
) -> DataFrame:
    """Return each point's ``count`` nearest neighbours at any distance, with their rank in ``position``.

    The ``name`` column must be unique, and breaks ties between distances within ``tie_km``. Among co-located
    points, only the first few by name can be neighbours, and the search runs once per distinct location. The
    search radius adapts to local density, so the cost stays close to linear in the number of points.
    """
    at_pole = F.abs("latitude") == 90
    longitude = F.when(at_pole, 0.0).otherwise(F.col("longitude")).alias("longitude")
    points = materialize(points.select(name, "latitude", longitude))
    candidates_df = materialize_with_cleanup(
        points.sparkSession,
        lambda: _find_knn_candidates(points, name, count + 1, tie_km),
    )
    neighbour_col = f"other_{name}"
    pairs_df = lookup_join(points, candidates_df, COORDINATE_COLUMNS).filter(
        F.col(name) != F.col(neighbour_col)
    )
    ranked_df = rank_lowest(
        pairs_df.drop(*COORDINATE_COLUMNS),
        [name],
        "distance_km",
        tie_km,
        [neighbour_col],
        count,
    )
    return ranked_df.filter(F.col("position").isNotNull()).select(
        name, "position", neighbour_col, "distance_km"
    )


def chain_clusters(points: DataFrame, name: str, hop_km: float) -> DataFrame:
    """Add ``cluster_name`` and ``cluster_size`` using single-linkage clustering with a threshold of ``hop_km``.

    A cluster is named after its smallest member. All points in a cube whose diagonal is ``hop_km`` are connected,
    so the graph has one node per occupied cube, which avoids pairwise comparisons in dense areas.
    """
    cube_size = _chord_km(hop_km) / math.sqrt(3) - _TOLERANCE_KM
    indexed_df = materialize(
        _add_ecef_coordinates(points).withColumn("_node", _cube_index(cube_size))
    )
    clusters_df = materialize_with_cleanup(
        points.sparkSession, lambda: _cluster_cubes(indexed_df, name, cube_size, hop_km)
    )
    return lookup_join(indexed_df, clusters_df, ["_node"]).drop("_node", *_AXIS_COLUMNS)


def _find_knn_candidates(
    points: DataFrame, name: str, count: int, tie_km: float
) -> DataFrame:
    """Return the candidates for each distinct location's ``count`` nearest points, including co-located ones."""
    eligible_df = top_n_per_group(points, COORDINATE_COLUMNS, [name], count)
    locations_df = _estimate_knn_radius(eligible_df, count).withColumn(
        "_reach", F.col("_reach") + tie_km + _TOLERANCE_KM
    )
    level = F.least(
        F.greatest(F.ceil(F.log(4.0, "_reach")), F.lit(_FINEST_LEVEL)),
        F.lit(_COARSEST_LEVEL),
    )
    cube_size = F.pow(4.0, "_level")
    probes_df = _explode_neighbour_cubes(
        locations_df.withColumn("_level", level.cast("int")), F.col("_reach"), cube_size
    )
    all_levels = F.explode(F.sequence(F.lit(_FINEST_LEVEL), F.lit(_COARSEST_LEVEL)))
    join_keys = ["_level", *_CUBE_COLUMNS]
    indexed_df = _add_other_prefix(
        _assign_cube(eligible_df.withColumn("_level", all_levels), cube_size),
        keep=join_keys,
    )
    candidates_df = _add_distance(
        lookup_join(indexed_df, materialize(probes_df), join_keys)
    )

    neighbour_col = f"other_{name}"
    candidates_df = candidates_df.filter(
        F.col("distance_km") <= F.col("_reach")
    ).select(*COORDINATE_COLUMNS, neighbour_col, "distance_km")
    return filter_rank_candidates(
        materialize(candidates_df),
        COORDINATE_COLUMNS,
        "distance_km",
        tie_km,
        [neighbour_col],
        count,
    )


def _cluster_cubes(
    indexed_df: DataFrame, name: str, cube_size: float, hop_km: float
) -> DataFrame:
    """Return the cluster name and size for each occupied cube."""
    nodes_df = indexed_df.groupBy("_node").agg(
        F.min(name).alias("node"), F.count("*").alias("_members")
    )
    nodes_df = materialize(nodes_df)
    locations_df = indexed_df.select(
        "_node", *COORDINATE_COLUMNS, *_AXIS_COLUMNS
    ).distinct()
    locations_df = materialize(
        lookup_join(locations_df, nodes_df, ["_node"]).select(
            "node", *COORDINATE_COLUMNS, *_AXIS_COLUMNS
        )
    )

    components_df = connected_components(
        _find_cube_edges(locations_df, cube_size, hop_km)
    )
    labelled_df = nodes_df.join(components_df, "node", "left").withColumn(
        "cluster_name", F.coalesce("component", "node")
    )
    sizes_df = labelled_df.groupBy("cluster_name").agg(
        F.sum("_members").alias("cluster_size")
    )
    return lookup_join(labelled_df, materialize(sizes_df), ["cluster_name"]).select(
        "_node", "cluster_name", "cluster_size"
    )


def _join_within_radius(
    probes_df: DataFrame,
    other_df: DataFrame,
    radius_km: float,
    same: Sequence[str],
    condition: Column,
    crowded: bool = False,
) -> DataFrame:
    indexed_df = _add_other_prefix(
        _assign_cube(other_df, F.lit(_RADII_PER_CUBE * radius_km)),
        keep=[*same, *_CUBE_COLUMNS],
    )
    joined_df = (
        lookup_join(probes_df, materialize(indexed_df), [*same, *_CUBE_COLUMNS])
        if crowded
        else probes_df.join(indexed_df, [*same, *_CUBE_COLUMNS])
    )
    pairs_df = _add_distance(joined_df.filter(condition).drop(*_CUBE_COLUMNS))
    return pairs_df.filter(F.col("distance_km") <= radius_km)


def _find_cube_edges(
    locations_df: DataFrame, cube_size: float, hop_km: float
) -> DataFrame:
    """Return enough edges to connect all cubes (``node``) that have locations within ``hop_km`` of each other.

    Each group of locations is summarized by one representative and the group's width. This resolves most pairs:
    the representatives are either within ``hop_km``, or too far apart even after subtracting both widths. Groups in
    unresolved pairs are subdivided and checked again, down to single locations, which always resolve.
    """
    group_key = _cube_index(cube_size)
    pairs_df = distance_self_join(
        _select_representatives(locations_df, group_key, ["node"]), ["node"], 3 * hop_km
    )
    edges_df = None
    while True:
        lower_bound_km = (
            F.col("distance_km") - F.col("width_km") - F.col("other_width_km")
        )
        pairs_df = materialize(pairs_df.filter(lower_bound_km <= hop_km))
        confirmed_df = pairs_df.filter(F.col("distance_km") <= hop_km).select(
            *_NODE_COLUMNS
        )
        edges_df = confirmed_df if edges_df is None else edges_df.union(confirmed_df)

        unresolved_df = pairs_df.join(confirmed_df, list(_NODE_COLUMNS), "anti")
        max_comparisons, total_comparisons = _count_comparisons(unresolved_df)
        if total_comparisons > _MIN_COMPARISONS_TO_PRUNE:
            edges_df = connected_components(edges_df)
            unresolved_df = materialize(_drop_connected_pairs(unresolved_df, edges_df))
            max_comparisons, total_comparisons = _count_comparisons(unresolved_df)
        if not total_comparisons:
            return edges_df

        cube_size /= 4
        with_parent_df = locations_df.withColumn("parent", group_key)
        group_key = (
            F.struct(*COORDINATE_COLUMNS)
            if max_comparisons <= _MAX_DIRECT_COMPARISONS or cube_size < _TOLERANCE_KM
            else _cube_index(cube_size)
        )
        pairs_df = _expand_to_subgroup_pairs(
            unresolved_df,
            _select_representatives(with_parent_df, group_key, ["node", "parent"]),
        )


def _count_comparisons(pairs_df: DataFrame) -> tuple[float, float]:
    """Return the maximum and total number of location comparisons across the pairs of groups."""
    comparisons = F.col("spots") * F.col("other_spots")
    max_comparisons, total_comparisons = pairs_df.agg(
        F.max(comparisons), F.sum(comparisons)
    ).first()
    return max_comparisons or 0.0, total_comparisons or 0.0


def _drop_connected_pairs(pairs_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Drop pairs of cubes that are already in the same component. In dense regions this removes nearly all pairs."""
    labelled_df = pairs_df.join(components_df, "node", "left").join(
        _add_other_prefix(components_df), "other_node", "left"
    )
    return labelled_df.filter(
        F.coalesce("component", "node") != F.coalesce("other_component", "other_node")
    )


def _expand_to_subgroup_pairs(
    pairs_df: DataFrame, subgroups_df: DataFrame
) -> DataFrame:
    """Expand each pair of groups into all pairs of their subgroups. The number of subgroups per group is bounded."""
    parents_df = pairs_df.select(*_NODE_COLUMNS, "group", "other_group").toDF(
        *_NODE_COLUMNS, "parent", "other_parent"
    )
    left_expanded_df = parents_df.join(subgroups_df, ["node", "parent"])
    return _add_distance(
        left_expanded_df.join(
            _add_other_prefix(subgroups_df), ["other_node", "other_parent"]
        )
    )


def _select_representatives(
    locations_df: DataFrame, group_key: Column, keys: Sequence[str]
) -> DataFrame:
    """Return each group's representative location, location count and an upper bound on its diameter."""
    diagonal = reduce(F.hypot, [F.max(axis) - F.min(axis) for axis in _AXIS_COLUMNS])
    arc = 2 * EARTH_RADIUS_KM * F.asin(diagonal / (2 * EARTH_RADIUS_KM))
    groups_df = locations_df.groupBy(*keys, group_key.alias("group")).agg(
        F.min(F.struct(*COORDINATE_COLUMNS)).alias("stand_in"),
        F.count("*").cast("double").alias("spots"),
        F.when(F.count("*") > 1, arc + _TOLERANCE_KM).otherwise(0.0).alias("width_km"),
    )
    return groups_df.select(*keys, "group", "stand_in.*", "spots", "width_km")


def _estimate_knn_radius(points: DataFrame, count: int) -> DataFrame:
    """Return a radius ``_reach`` per distinct location that covers at least ``count`` points, including its own.

    Any set of points gives a valid upper bound; using neighbours on a Z-order curve keeps the bound tight.
    """

    def spread_bits(coord_col: str) -> Column:
        quantized = F.floor((F.col(coord_col) + 180) / 361 * 2**31)
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    order_by = ["_curve", *COORDINATE_COLUMNS]
    z_order_df = points.withColumn(
        "_curve", spread_bits("latitude") * 2 + spread_bits("longitude")
    )
    partitioned_df = z_order_df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    neighbour_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(-2 * count, 2 * count)
    )
    nearby_df = partitioned_df.withColumn(
        "_nearby", F.collect_list(F.struct(*COORDINATE_COLUMNS)).over(neighbour_window)
    )
    distances = F.transform(
        "_nearby",
        lambda other: great_circle_km(
            *COORDINATE_COLUMNS, other.latitude, other.longitude
        ),
    )
    radius_km = F.coalesce(
        F.get(F.sort_array(distances), count - 1), F.lit(math.pi * EARTH_RADIUS_KM)
    )
    return nearby_df.groupBy(*COORDINATE_COLUMNS).agg(F.min(radius_km).alias("_reach"))


def _chord_km(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _add_ecef_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_AXIS_COLUMNS, to_ecef_km(*COORDINATE_COLUMNS))))


def _cube_index(cube_size: Column | float) -> Column:
    return F.struct(
        *[
            F.floor(F.col(axis) / cube_size).alias(cube_col)
            for axis, cube_col in zip(_AXIS_COLUMNS, _CUBE_COLUMNS)
        ]
    )


def _assign_cube(df: DataFrame, cube_size: Column) -> DataFrame:
    return (
        _add_ecef_coordinates(df)
        .withColumn("_cube", _cube_index(cube_size))
        .select(*df.columns, "_cube.*")
    )


def _explode_neighbour_cubes(
    df: DataFrame, radius_km: Column, cube_size: Column
) -> DataFrame:
    exploded_df = _add_ecef_coordinates(df)
    for axis, cube_col in zip(_AXIS_COLUMNS, _CUBE_COLUMNS):
        first, last = (
            F.floor((F.col(axis) + sign * (radius_km + _TOLERANCE_KM)) / cube_size)
            for sign in (-1, 1)
        )
        exploded_df = exploded_df.withColumn(
            cube_col, F.explode(F.sequence(first, last))
        )
    return exploded_df.drop(*_AXIS_COLUMNS)


def _add_other_prefix(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.toDF(*[name if name in keep else f"other_{name}" for name in df.columns])


def _add_distance(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.withColumn(
        "distance_km",
        great_circle_km(*COORDINATE_COLUMNS, "other_latitude", "other_longitude"),
    )
