"""Read and parse GeoJSON country boundaries, with longitude and latitude in degrees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions.values import is_finite

_RINGS_TYPE = "array<array<array<double>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_shapes(
    spark: SparkSession,
    path: str,
    country_property: str = "ADMIN",
    continent_property: str = "CONTINENT",
) -> DataFrame:
    """Read boundaries as one row per shape, with ``shape_id``, ``admin_name``, ``continent`` and ``geojson``.

    ``path`` is a Parquet table with those columns, or a ``.geojson`` or ``.json`` feature collection.
    """
    if not path.lower().endswith((".geojson", ".json")):
        return spark.read.parquet(path).select(
            "shape_id", "admin_name", "continent", "geojson"
        )
    schema = "features array<struct<properties: map<string, string>, geometry: string>>"
    features_df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    properties = F.col("feature.properties")
    return features_df.select(
        F.posexplode("features").alias("position", "feature")
    ).select(
        (F.col("position") + 1).cast("bigint").alias("shape_id"),
        properties[country_property].alias("admin_name"),
        properties[continent_property].alias("continent"),
        F.col("feature.geometry").alias("geojson"),
    )


def extract_polygons(shapes_df: DataFrame) -> DataFrame:
    """Return one row per polygon, with its rings and exterior ring bounding box. Other geometries are dropped."""
    polygons_df = shapes_df.select(
        "shape_id",
        F.col("admin_name").alias("country"),
        "continent",
        F.posexplode(_parse_polygons(F.col("geojson"))).alias("position", "rings"),
    ).filter(_is_polygon(F.col("rings")))
    xs = F.transform(F.col("rings")[0], lambda vertex: vertex[0])
    ys = F.transform(F.col("rings")[0], lambda vertex: vertex[1])
    rings_2d = F.transform(
        "rings", lambda ring: F.transform(ring, lambda vertex: F.slice(vertex, 1, 2))
    )
    return polygons_df.select(
        "shape_id",
        (F.col("position") + 1).alias("polygon_no"),
        "country",
        "continent",
        rings_2d.alias("rings"),
        (F.size("rings") - 1).alias("hole_count"),
        F.size(F.flatten("rings")).alias("vertex_count"),
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def shapes_without_geometry(shapes_df: DataFrame) -> DataFrame:
    """Return the shapes that have no valid polygon and therefore cannot contain a site."""
    return shapes_df.join(extract_polygons(shapes_df), "shape_id", "anti").select(
        "shape_id", "admin_name"
    )


def _parse_polygons(geojson: Column) -> Column:
    """Parse a geometry into an array of polygons. The type is read first because it determines the nesting depth."""

    def parse_coordinates(data_type: str) -> Column:
        parsed = F.from_json(
            geojson, f"coordinates {data_type}, unreadable string", _STRICT_JSON_OPTIONS
        )
        return F.filter(
            F.array(parsed), lambda geometry: geometry.unreadable.isNull()
        ).coordinates

    geometry_type = F.get_json_object(geojson, "$.type")
    polygon = parse_coordinates(_RINGS_TYPE)
    multipolygon = F.flatten(parse_coordinates(f"array<{_RINGS_TYPE}>"))
    return F.when(geometry_type == "Polygon", polygon).when(
        geometry_type == "MultiPolygon", multipolygon
    )


def _is_polygon(rings: Column) -> Column:
    def is_valid_vertex(vertex: Column) -> Column:
        return is_finite(F.get(vertex, 0)) & is_finite(F.get(vertex, 1))

    return (F.size(rings) > 0) & F.forall(
        rings, lambda ring: (F.size(ring) > 1) & F.forall(ring, is_valid_vertex)
    )
