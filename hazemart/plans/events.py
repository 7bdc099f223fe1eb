"""Detect extreme days, cluster them across sites and dates into regional events, and classify their cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.geometry import COORDINATE_COLUMNS, grid_cell_origin
from hazemart.functions.labels import COARSE_MAX_EXPONENT, HEAVY_AOD_THRESHOLD
from hazemart.functions.values import is_valid_measurement, usable_or_null
from hazemart.operators.bands import add_fitted_exponent
from hazemart.operators.components import connected_components
from hazemart.operators.joins import lookup_join
from hazemart.operators.numbering import add_row_numbers
from hazemart.operators.proximity import distance_join
from hazemart.operators.quantiles import QUARTILES, tukey_fences
from hazemart.plans.countries import prepare_country_lookup
from hazemart.plans.observations import (
    STANDARD_BAND,
    filter_named_dated_rows,
    get_site_positions,
)
from hazemart.plans.spectra import get_exponent_bands
from hazemart.scratch import materialize

# Minimum number of daily values for a site's Tukey fence to be meaningful.
MIN_HISTORY_DAYS = 20

# Days below this AOD never count as events, regardless of the site's baseline.
_MIN_EVENT_AOD = 0.4

# Fresh smoke has the smallest particles, and so a higher exponent than urban and industrial haze.
_MIN_SMOKE_EXPONENT = 1.6

_CELL_DEGREES = 2
_CAUSES = ["dust", "fire", "pollution", "unknown"]


def site_days(raw_df: DataFrame, band: str = STANDARD_BAND) -> DataFrame:
    """Return one row per site and day with its mean ``aod``, mean ``exponent`` and an ``is_extreme`` flag.

    A day is extreme if its AOD exceeds the heavy threshold, or if it reaches the event minimum and exceeds the
    site's upper Tukey fence. A missing exponent falls back to the one fitted to the row's bands.
    """
    fitted_df = add_fitted_exponent(
        filter_named_dated_rows(raw_df.filter(is_valid_measurement(band))),
        get_exponent_bands(raw_df),
        "fitted",
        "bands",
    )
    exponent = F.coalesce(usable_or_null("angstrom_exponent"), "fitted")
    daily_df = fitted_df.groupBy("site_name", "obs_date").agg(
        F.avg(band).alias("aod"), F.avg(exponent).alias("exponent")
    )

    site_window = Window.partitionBy("site_name")
    quartiles = {
        name: F.percentile("aod", QUARTILES[name]).over(site_window)
        for name in ("q1", "q3")
    }
    stats_df = daily_df.withColumns(
        {**quartiles, "history": F.count("*").over(site_window)}
    )
    aod, (_, upper_fence) = F.col("aod"), tukey_fences()
    is_outlier = (
        (F.col("history") >= MIN_HISTORY_DAYS)
        & (aod > upper_fence)
        & (aod >= _MIN_EVENT_AOD)
    )
    return stats_df.select(
        *daily_df.columns,
        (is_outlier | (aod > HEAVY_AOD_THRESHOLD)).alias("is_extreme"),
    )


def detect_regional_events(
    raw_df: DataFrame,
    shapes: DataFrame,
    link_km: float = 500.0,
    regional_share: float = 0.5,
) -> DataFrame:
    """Return one row per event, numbered by start date, with its cause, extent, peak and the peak's country.

    Each extreme site-day is first classified by cause. Site-days with the same cause are linked if their grid cells
    lie within ``link_km`` on the same or the next day, so an event can move with the wind. A cell links to others
    only while at least ``regional_share`` of its reporting sites are extreme; a few extreme sites among many normal
    ones form a local event and cannot bridge two regional ones. Graph edges connect cells, never pairs of sites.
    """
    cell_origins = [
        grid_cell_origin(name, _CELL_DEGREES, limit)
        for name, limit in zip(COORDINATE_COLUMNS, (90, 180))
    ]
    cell_day = (
        (F.unix_date("obs_date").cast("bigint") * 180 + cell_origins[0] + 90) * 360
        + cell_origins[1]
        + 180
    )
    daily_df = materialize(
        site_days(raw_df)
        .join(get_site_positions(raw_df), "site_name")
        .withColumn("cell_day", cell_day)
    )
    extreme_shares = daily_df.groupBy("cell_day").agg(
        F.avg(F.col("is_extreme").cast("int")).alias("share")
    )

    node_id = F.col("cell_day") * len(_CAUSES) + F.array_position(
        F.lit(_CAUSES), F.col("cause")
    )
    extreme_df = (
        daily_df.filter("is_extreme")
        .withColumn("cause", classify_event_cause(F.col("exponent")))
        .withColumn("node", node_id)
    )
    extreme_days, country_lookup = prepare_country_lookup(extreme_df, shapes)
    cell_centres = [
        (origin + _CELL_DEGREES / 2).alias(name)
        for origin, name in zip(cell_origins, COORDINATE_COLUMNS)
    ]
    regional_days = extreme_days.join(
        extreme_shares.filter(F.col("share") >= regional_share), "cell_day", "semi"
    )
    nodes = materialize(
        regional_days.select("node", "obs_date", "cause", *cell_centres).distinct()
    )
    components = connected_components(
        _build_event_edges(nodes, link_km).orderBy("node")
    )

    event_days = lookup_join(
        country_lookup.locate(extreme_days), components, ["node"], "left"
    )
    aod, exponent = F.col("aod"), F.col("exponent")
    events = event_days.groupBy(
        F.coalesce("component", "node").alias("first_node")
    ).agg(
        F.min_by("cause", F.col("cause") == "unknown").alias("cause"),
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count_distinct("site_name").alias("sites"),
        F.count_distinct("country").alias("countries"),
        F.count("*").alias("site_days"),
        F.avg(aod).alias("mean_aod"),
        (F.sum(aod * exponent) / F.sum(F.when(exponent.isNotNull(), aod))).alias(
            "exponent"
        ),
        F.max(
            F.struct(
                "aod",
                "obs_date",
                "site_name",
                *COORDINATE_COLUMNS,
                "country",
                "continent",
            )
        ).alias("peak"),
    )
    return add_row_numbers(materialize(events), ["first_node"], "event_id").select(
        "event_id",
        *events.drop("first_node", "peak").columns,
        F.col("peak.aod").alias("peak_aod"),
        F.col("peak.obs_date").alias("peak_date"),
        F.col("peak.site_name").alias("peak_site"),
        *[f"peak.{name}" for name in (*COORDINATE_COLUMNS, "country", "continent")],
    )


def _build_event_edges(nodes: DataFrame, link_km: float) -> DataFrame:
    """Build edges between neighbouring nodes with the same cause.

    An unknown-cause node with known-cause neighbours links only to the nearest one, so it cannot merge two events.
    """
    expanded_nodes = nodes.withColumn(
        "obs_date",
        F.explode(F.array(*[F.date_add("obs_date", lag) for lag in (-1, 0, 1)])),
    )
    is_same_cause = F.col("cause") == F.col("other_cause")
    is_candidate = F.when(is_same_cause, F.col("node") < F.col("other_node")).otherwise(
        F.col("cause") == "unknown"
    )
    pairs = distance_join(expanded_nodes, nodes, link_km, same=["obs_date"]).filter(
        is_candidate
    )
    pairs = materialize(
        pairs.select("node", "other_node", "distance_km", is_same_cause.alias("alike"))
    )
    nearest_node = F.min_by("other_node", F.struct("distance_km", "other_node")).alias(
        "other_node"
    )
    nearest_known_edges = (
        pairs.filter(~F.col("alike")).groupBy("node").agg(nearest_node)
    )
    same_cause_edges = pairs.filter("alike")
    for endpoint in nearest_known_edges.columns:
        same_cause_edges = same_cause_edges.join(
            nearest_known_edges.select(F.col("node").alias(endpoint)), endpoint, "anti"
        )
    return nearest_known_edges.union(
        same_cause_edges.select(nearest_known_edges.columns)
    )


def classify_event_cause(exponent: Column) -> Column:
    """Return ``dust`` for coarse particles, ``fire`` for the finest, ``pollution`` between, or ``unknown`` if null."""
    return (
        F.when(exponent <= COARSE_MAX_EXPONENT, "dust")
        .when(exponent < _MIN_SMOKE_EXPONENT, "pollution")
        .when(exponent.isNotNull(), "fire")
        .otherwise("unknown")
    )
