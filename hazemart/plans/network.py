"""Analyses of the measurement network: site proximity, agreement between neighbours and growth over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.operators.joins import lookup_join
from hazemart.operators.proximity import (
    chain_clusters,
    distance_self_join,
    nearest_neighbours,
)
from hazemart.plans.observations import (
    compute_daily_site_aod,
    get_reading_days,
    get_site_positions,
)
from hazemart.scratch import materialize
from hazemart.sources.releases import publish_table

# Floating-point tolerances for treating two distances as tied and a series as constant.
_TIE_TOLERANCE_KM = 1e-6
_CONSTANT_RANGE_TOLERANCE = 1e-9

# 2^15 registers per HyperLogLog sketch give a standard error of about 0.6 percent.
_SKETCH_BITS = 15

# Every input task produces a sketch per year. Salting spreads each year's merge across up to this many tasks.
_MERGE_SHARDS = 256


def find_nearest_sites(raw: DataFrame, count: int = 3) -> DataFrame:
    """Find each site's ``count`` nearest neighbours, with no distance limit."""
    nearest = nearest_neighbours(
        get_site_positions(raw), "site_name", count, _TIE_TOLERANCE_KM
    )
    return nearest.withColumnRenamed("other_site_name", "neighbour")


def cluster_sites(raw: DataFrame, link_distance_km: float = 25.0) -> DataFrame:
    """Cluster sites into connected components, linking sites within ``link_distance_km`` of each other."""
    clustered = chain_clusters(get_site_positions(raw), "site_name", link_distance_km)
    return clustered.select("site_name", "cluster_name", "cluster_size")


def compute_neighbour_agreement(
    raw: DataFrame, radius_km: float = 50.0, min_days: int = 3
) -> DataFrame:
    """Compute the mean absolute difference and correlation of daily AOD for nearby site pairs on their common days.

    Pairs are computed once and then joined to both sites' values by year. Each site-year is an array indexed by
    day, so matching days are found by array lookup instead of another join.
    """

    def is_non_constant(col_name: str) -> Column:
        return F.max(col_name) - F.min(col_name) >= _CONSTANT_RANGE_TOLERANCE

    pair_cols = ["site_name", "other_site_name"]
    pairs = distance_self_join(
        materialize(get_site_positions(raw)), ["site_name"], radius_km, crowded=True
    )
    pairs = materialize(pairs.select(*pair_cols, "distance_km"))
    paired_sites = pairs.select(
        F.explode(F.array(*pair_cols)).alias("site_name")
    ).distinct()
    site_years = materialize(
        _collect_site_year_arrays(
            compute_daily_site_aod(raw).join(paired_sites, "site_name", "semi")
        )
    )
    other_site_years = site_years.toDF(
        "other_site_name", "year", "other_first_day", "other_values"
    )
    pair_years = lookup_join(
        lookup_join(pairs, site_years, ["site_name"]),
        other_site_years,
        ["other_site_name", "year"],
    )
    pair_days = pair_years.select("*", F.posexplode("values").alias("offset", "aod"))
    other_offset = F.col("offset") + F.col("first_day") - F.col("other_first_day")
    pearson = F.try_divide(
        F.covar_pop("aod", "other_aod"), F.stddev_pop("aod") * F.stddev_pop("other_aod")
    )
    return (
        pair_days.withColumn("other_aod", F.get("other_values", other_offset))
        .dropna(subset=["aod", "other_aod"])
        .groupBy(
            F.least(*pair_cols).alias("site_a"), F.greatest(*pair_cols).alias("site_b")
        )
        .agg(
            F.min("distance_km").alias("distance_km"),
            F.count("*").alias("common_days"),
            F.avg(F.abs(F.col("aod") - F.col("other_aod"))).alias(
                "mean_abs_difference"
            ),
            F.when(
                is_non_constant("aod") & is_non_constant("other_aod"), pearson
            ).alias("correlation"),
        )
        .filter(F.col("common_days") >= min_days)
    )


def _collect_site_year_arrays(daily: DataFrame) -> DataFrame:
    """Collect each site-year into a daily ``values`` array starting at ``first_day``, with nulls for missing days."""
    sorted_days = F.sort_array(
        F.collect_list(F.struct(F.dayofyear("obs_date").alias("day"), "aod"))
    )
    site_years = daily.groupBy("site_name", F.year("obs_date").alias("year")).agg(
        sorted_days.alias("days")
    )

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        gap = F.zeroifnull(entry.day - F.get("days", index - 1).day - 1)
        return F.array_append(
            F.array_repeat(F.lit(None).cast("double"), gap), entry.aod
        )

    values = F.flatten(F.transform("days", pad_preceding_gap))
    return site_years.select(
        "site_name",
        "year",
        F.col("days")[0].day.alias("first_day"),
        values.alias("values"),
    )


def write_yearly_sketches(raw: DataFrame, target_dir: str) -> DataFrame:
    """Overwrite the yearly summary table of row counts and mergeable HyperLogLog sketches of sites and site-days."""
    shard = F.pmod(F.spark_partition_id(), F.lit(_MERGE_SHARDS))
    by_shard = (
        get_reading_days(raw)
        .withColumns({"year": F.year("obs_date"), "shard": shard})
        .groupBy("year", "shard")
    )
    partial_sketches = by_shard.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("site_name"), _SKETCH_BITS).alias("site_sketch"),
        F.hll_sketch_agg(F.xxhash64("site_name", "obs_date"), _SKETCH_BITS).alias(
            "site_day_sketch"
        ),
    )
    union_exprs = [
        F.hll_union_agg(name).alias(name) for name in ("site_sketch", "site_day_sketch")
    ]
    sketches = partial_sketches.groupBy("year").agg(
        F.sum("row_count").alias("row_count"), *union_exprs
    )
    return publish_table(sketches, target_dir, "yearly_sketches")


def estimate_network_growth(sketches: DataFrame) -> DataFrame:
    """Estimate active sites, site-days and cumulative distinct sites per year, using only the yearly sketches."""
    cumulative_sketch = F.hll_union_agg("site_sketch").over(Window.orderBy("year"))
    return sketches.select(
        "year",
        "row_count",
        F.hll_sketch_estimate("site_sketch").alias("sites"),
        F.hll_sketch_estimate("site_day_sketch").alias("site_days"),
        F.hll_sketch_estimate(cumulative_sketch).alias("sites_so_far"),
    )


def estimate_network_size(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the row count and estimated sites and site-days for a year range, using only the yearly sketches."""
    return sketches.filter(F.col("year").between(first_year, last_year)).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("site_sketch")).alias("sites"),
        F.hll_sketch_estimate(F.hll_union_agg("site_day_sketch")).alias("site_days"),
    )
