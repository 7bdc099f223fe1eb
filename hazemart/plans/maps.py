"""Spatial AOD aggregations by grid and continent, computed directly from the raw table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.geometry import (
    EARTH_RADIUS_KM,
    COORDINATE_COLUMNS,
    great_circle_km,
    grid_cell_origin,
)
from hazemart.functions.labels import spectral_band
from hazemart.functions.values import with_pushdown_barrier, is_valid_measurement
from hazemart.operators.bands import unpivot_bands
from hazemart.operators.cleaning import filter_valid_positions
from hazemart.plans.countries import prepare_country_lookup
from hazemart.plans.observations import (
    STANDARD_BAND,
    compute_daily_site_aod,
    filter_dated_rows,
    raw_particle_type,
    filter_named_dated_rows,
    get_site_positions,
    compute_yearly_site_aod,
)


def compute_continent_trend(raw: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute mean AOD per continent, year, spectral band and particle type, using each reading's own coordinates.

    Readings are pre-aggregated per site so that the country lookup only runs on the aggregated rows.
    """
    id_cols = [
        "site_name",
        *COORDINATE_COLUMNS,
        F.year("obs_date").alias("year"),
        raw_particle_type(),
    ]
    group_cols = ["year", "spectral_band", "particle_type"]
    per_site = (
        unpivot_bands(filter_dated_rows(filter_valid_positions(raw)), id_cols)
        .filter(is_valid_measurement("aod_value"))
        .withColumn("spectral_band", spectral_band("wavelength_nm"))
        .groupBy("site_name", *COORDINATE_COLUMNS, *group_cols)
        .agg(F.count("*").alias("readings"), F.sum("aod_value").alias("total"))
    )
    per_site, country_locator = prepare_country_lookup(per_site, shapes)
    by_continent = country_locator.locate(per_site).groupBy("continent", *group_cols)
    return by_continent.agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("site_name").alias("sites"),
        (F.sum("total") / F.sum("readings")).alias("avg_aod"),
    )


def compute_monthly_grid(
    raw: DataFrame, degrees: int = 5, band: str = STANDARD_BAND
) -> DataFrame:
    """Compute monthly AOD per grid cell as the mean of per-site means, so that every site has equal weight."""
    group_cols = {
        "cell_lat": grid_cell_origin("latitude", degrees, 90),
        "cell_lon": grid_cell_origin("longitude", degrees, 180),
        "year": F.year("obs_date"),
        "month": F.month("obs_date"),
    }
    valid_rows = filter_named_dated_rows(
        filter_valid_positions(raw.filter(is_valid_measurement(band)))
    ).withColumns(group_cols)
    per_site = valid_rows.groupBy(*group_cols, "site_name").agg(
        F.count("*").alias("readings"), F.avg(band).alias("aod")
    )
    return per_site.groupBy(*group_cols).agg(
        F.count("*").alias("sites"),
        F.sum("readings").alias("readings"),
        F.avg("aod").alias("avg_aod"),
    )


def interpolate_aod_map(raw: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Interpolate yearly AOD onto grid nodes at odd integer degrees, using inverse squared distance weighting.

    Each position is exploded into the nodes within ``radius_km``, which avoids a join against the full grid.
    """
    yearly = compute_yearly_site_aod(compute_daily_site_aod(raw)).join(
        get_site_positions(raw), "site_name"
    )
    per_position = yearly.groupBy("year", *COORDINATE_COLUMNS).agg(
        F.count("*").alias("sites"), F.sum("aod").alias("total")
    )
    weight = 1 / F.greatest("distance_km", F.lit(1.0)) ** 2
    return (
        _explode_candidate_nodes(per_position, radius_km)
        .withColumn(
            "distance_km",
            with_pushdown_barrier(
                great_circle_km(*COORDINATE_COLUMNS, "node_lat", "node_lon")
            ),
        )
        .filter(F.col("distance_km") <= radius_km)
        .groupBy("year", "node_lat", "node_lon")
        .agg(
            F.sum("sites").alias("sites"),
            (F.sum(weight * F.col("total")) / F.sum(weight * F.col("sites"))).alias(
                "aod"
            ),
        )
    )


def _explode_candidate_nodes(positions: DataFrame, radius_km: float) -> DataFrame:
    """Emit a row per grid node in each position's bounding box, which spans all longitudes if it covers a pole."""

    def explode_odd_degrees(centre_col: str, half_width: Column | float) -> Column:
        first = F.floor((F.col(centre_col) - half_width) / 2).cast("int") * 2 + 1
        last = F.floor((F.col(centre_col) + half_width) / 2).cast("int") * 2 + 1
        return F.explode(F.sequence(first, F.least(last, first + 358), F.lit(2)))

    angular_radius = radius_km / EARTH_RADIUS_KM
    excludes_poles = F.abs("latitude") + math.degrees(angular_radius) < 89.999
    lon_half_width = F.when(
        excludes_poles,
        F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians("latitude")))),
    )
    return (
        positions.withColumn(
            "node_lat", explode_odd_degrees("latitude", math.degrees(angular_radius))
        )
        .filter(F.abs("node_lat") < 90)
        .withColumn(
            "node_lon",
            explode_odd_degrees("longitude", lon_half_width.otherwise(180.0)),
        )
        .withColumn("node_lon", F.pmod(F.col("node_lon") + 180, 360) - 180)
    )
