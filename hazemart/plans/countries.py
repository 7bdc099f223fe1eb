"""Reverse geocoding of sites to countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.concurrency import run_concurrently
from hazemart.functions.geometry import COORDINATE_COLUMNS, is_valid_position
from hazemart.operators.cleaning import filter_valid_positions, fix_swapped_positions
from hazemart.operators.joins import lookup_join
from hazemart.operators.polygons import (
    index_edges,
    find_nearest_shapes,
    find_containing_shapes,
)
from hazemart.operators.ranking import top_n_per_group
from hazemart.scratch import materialize
from hazemart.sources.boundaries import extract_polygons

# Distances to country boundaries within this tolerance are treated as equal.
_TIE_TOLERANCE_DEGREES = 1e-9


class CountryLocator:
    """Country shapes and their edge index, built once and reusable across tables or batches.

    Spatial lookups run once per distinct position and are joined back, so the methods scan ``df`` twice.
    """

    def __init__(self, shapes_df: DataFrame):
        self._names = shapes_df.select(
            "shape_id", F.col("admin_name").alias("country"), "continent"
        )
        self._polygons = extract_polygons(shapes_df)
        self._edges = index_edges(self._polygons)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the best-matching ``country`` and ``continent``, the ``match_kind`` and its number of ``candidates``.

        Interior matches take precedence over boundary matches; ties go to the smallest country name, then shape id.
        """
        match_kind_window = Window.partitionBy(*COORDINATE_COLUMNS, "on_boundary")
        matches_df = self._holders(df).withColumn(
            "candidates", F.count("*").over(match_kind_window).cast("int")
        )
        best_match_df = top_n_per_group(
            matches_df, COORDINATE_COLUMNS, ["on_boundary", "country", "shape_id"]
        )
        match_kind = (
            F.when(F.col("on_boundary"), "boundary")
            .otherwise("interior")
            .alias("match_kind")
        )
        lookup_df = materialize(
            best_match_df.select(
                *COORDINATE_COLUMNS, match_kind, "candidates", "country", "continent"
            )
        )
        return lookup_join(df, lookup_df, COORDINATE_COLUMNS, "left").fillna(
            {"match_kind": "none", "candidates": 0}
        )

    def interiors(self, df: DataFrame) -> DataFrame:
        """Left join each row to every shape whose interior contains its position."""
        interior_matches_df = (
            self._holders(df).filter(~F.col("on_boundary")).drop("on_boundary")
        )
        return lookup_join(
            df, materialize(interior_matches_df), COORDINATE_COLUMNS, "left"
        )

    def nearest_to_offshore(self, df: DataFrame) -> DataFrame:
        """Return the rows outside every shape, each with the nearest country by planar distance to its boundary."""
        positions_df = df.select(*COORDINATE_COLUMNS).distinct()
        offshore_df = materialize(
            positions_df.join(self._holders(df), list(COORDINATE_COLUMNS), "anti")
        )
        candidates_df = lookup_join(
            find_nearest_shapes(offshore_df, self._polygons, _TIE_TOLERANCE_DEGREES),
            self._names,
            ["shape_id"],
        )
        candidates_df = candidates_df.withColumn(
            "distance_deg",
            F.min("distance").over(Window.partitionBy(*COORDINATE_COLUMNS)),
        )
        nearest_df = top_n_per_group(
            candidates_df, COORDINATE_COLUMNS, ["country", "shape_id"]
        ).drop("shape_id", "distance")
        return lookup_join(
            df,
            materialize(offshore_df.join(nearest_df, list(COORDINATE_COLUMNS), "left")),
            COORDINATE_COLUMNS,
        )

    def _holders(self, df: DataFrame) -> DataFrame:
        matches_df = find_containing_shapes(
            df.select(*COORDINATE_COLUMNS).distinct(), self._edges
        )
        return lookup_join(matches_df, self._names, ["shape_id"])


def prepare_country_lookup(
    df: DataFrame, shapes_df: DataFrame
) -> tuple[DataFrame, CountryLocator]:
    """Concurrently build a ``CountryLocator`` and materialize ``df``, which the locator will scan twice."""
    return tuple(
        run_concurrently(
            df.sparkSession, lambda: materialize(df), lambda: CountryLocator(shapes_df)
        )
    )


def get_distinct_site_points(raw_df: DataFrame) -> DataFrame:
    """Return each distinct site name and valid position, with the first source row it appears in."""
    points_df = (
        filter_valid_positions(raw_df)
        .groupBy("site_name", *COORDINATE_COLUMNS)
        .agg(F.min("src_row").alias("first_row"))
    )
    return points_df.select("first_row", "site_name", *COORDINATE_COLUMNS)


def audit_declared_countries(sites_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Compare each site's declared country with the country that contains its position.

    ``verdict`` is the first that applies of ``no_position``, ``offshore``, ``undeclared``, ``agrees``,
    ``other_spelling`` (differs only in case) and ``differs``.
    """
    declared_df = fix_swapped_positions(sites_df).select(
        "id_site", *COORDINATE_COLUMNS, F.col("country").alias("declared_country")
    )
    valid_coordinates = {
        name: F.when(is_valid_position(*COORDINATE_COLUMNS), F.col(name))
        for name in COORDINATE_COLUMNS
    }
    declared_country = F.col("declared_country")
    located_country = F.col("country")
    verdict = (
        F.when(F.col("latitude").isNull(), "no_position")
        .when(located_country.isNull(), "offshore")
        .when(declared_country.isNull(), "undeclared")
        .when(declared_country == located_country, "agrees")
        .when(F.lower(declared_country) == F.lower(located_country), "other_spelling")
        .otherwise("differs")
    )
    located_df = CountryLocator(shapes_df).locate(
        declared_df.withColumns(valid_coordinates)
    )
    return located_df.select(
        "id_site",
        declared_country,
        located_country.alias("located_country"),
        verdict.alias("verdict"),
    )
