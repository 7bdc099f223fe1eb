"""Long-term AOD trends, computed from daily per-site values (``compute_daily_site_aod``)."""

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hazemart.plans.observations import compute_yearly_site_aod
from hazemart.plans.series import compute_monthly_means
from hazemart.scratch import materialize

DAYS_PER_YEAR = 365.25

# Slopes within this tolerance of zero count as neither positive nor negative.
_ZERO_SLOPE_TOLERANCE = 1e-12


def fit_linear_trends(daily_df: DataFrame, min_span_days: int = 365) -> DataFrame:
    """Return each site's least-squares slope per year and its standard error.

    A site needs at least three days of data spanning at least ``min_span_days``. The standard error is computed
    directly from the residuals because the one-pass formula loses precision when the fit is close.
    """
    site_window = Window.partitionBy("site_name")
    day = F.unix_date("obs_date")
    aod = F.col("aod")
    x = F.col("x")
    y = F.col("y")
    centred_cols = {
        "x": (day - F.avg(day).over(site_window)) / DAYS_PER_YEAR,
        "y": aod - F.avg(aod).over(site_window),
    }
    slope = F.try_divide(F.sum(x * y).over(site_window), F.sum(x * x).over(site_window))
    residual = y - F.col("slope") * x
    by_site = (
        daily_df.withColumns(centred_cols)
        .withColumn("slope", slope)
        .groupBy("site_name")
    )
    trends_df = by_site.agg(
        F.count("*").alias("days"),
        F.avg(aod).alias("avg_aod"),
        F.first("slope").alias("slope_per_year"),
        F.sqrt(
            F.try_divide(F.sum(residual * residual), (F.count("*") - 2) * F.sum(x * x))
        ).alias("slope_error"),
        (F.max(day) - F.min(day)).alias("span"),
    )
    return trends_df.filter(
        (F.col("days") >= 3) & (F.col("span") >= min_span_days)
    ).drop("span")


def fit_seasonal_theil_sen_trends(daily_df: DataFrame) -> DataFrame:
    """Return each site's seasonal Theil-Sen slope and Mann-Kendall S statistic, comparing the same month across years.

    The estimator is defined on pairs of years, so the number of slopes per site is bounded by its time
    span (5,580 for 31 years) rather than by its row count.
    """
    month_window = Window.partitionBy("site_name", "month").orderBy("year")
    prior_means = F.collect_list(F.struct("year", "avg_aod")).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs_df = (
        compute_monthly_means(daily_df)
        .withColumn("earlier", prior_means)
        .withColumn("earlier", F.explode("earlier"))
    )
    slope = (F.col("avg_aod") - F.col("earlier.avg_aod")) / (
        F.col("year") - F.col("earlier.year")
    )
    return pairs_df.groupBy("site_name").agg(
        F.count("*").alias("pairs"),
        F.median(slope).alias("slope_per_year"),
        (
            F.count_if(slope > _ZERO_SLOPE_TOLERANCE)
            - F.count_if(slope < -_ZERO_SLOPE_TOLERANCE)
        ).alias("sign_sum"),
    )


def network_adjusted_trend(daily_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return yearly AOD adjusted for sites joining and leaving the network, along with the unadjusted mean over sites.

    The model is: site-year mean = overall mean + site effect + year effect, fitted by ridge regression.
    Given the year effects, each site effect has a closed form. Substituting it leaves one equation per
    year, whose coefficients Spark sums over all sites, so the fit is exact and needs no iteration.
    """
    site_stats = compute_yearly_site_aod(daily_df.repartition("site_name")).groupBy(
        "site_name"
    )
    site_stats = site_stats.agg(
        F.sort_array(F.collect_list(F.struct("year", "aod"))).alias("means"),
        F.sum("aod").alias("total"),
        (1 / (F.count("*") + penalty)).alias("shrink"),
    )
    site_stats = materialize(site_stats.drop("site_name"))

    year_stats = site_stats.select("total", "shrink", F.inline("means")).groupBy("year")
    year_stats = year_stats.agg(
        F.count("*").alias("sites"),
        F.avg("aod").alias("raw_aod"),
        F.sum(F.col("shrink") * F.col("total")).alias("explained"),
    )
    overlaps_df = (
        site_stats.groupBy(F.col("means.year").alias("years"))
        .agg(F.sum("shrink").alias("shrink"))
        .withColumn("year", F.explode("years"))
        .withColumn("other_year", F.explode("years"))
        .groupBy("year", "other_year")
        .agg(F.sum("shrink"))
    )
    year_levels = _solve_year_levels(
        year_stats.collect(), overlaps_df.collect(), penalty
    )
    level_map = F.map_from_arrays(
        F.lit(list(year_levels)), F.lit(list(year_levels.values()))
    ).cast("map<int, double>")
    return year_stats.select(
        "year", "sites", "raw_aod", level_map[F.col("year")].alias("adjusted_aod")
    )


def _solve_year_levels(
    year_rows: list[Row], overlap_rows: list[Row], penalty: float
) -> dict[int, float]:
    """Solve for each year's level (overall mean plus year effect) from the per-year and per-year-pair aggregates."""
    if not year_rows:
        return {}
    year_index = {row.year: i for i, row in enumerate(year_rows)}
    _, site_counts, raw_aod, explained = np.array(year_rows, dtype=float).T
    overlap_matrix = np.zeros((len(year_rows), len(year_rows)))
    for year, other_year, shrinkage in overlap_rows:
        overlap_matrix[year_index[year], year_index[other_year]] = shrinkage
    overall_mean = np.average(raw_aod, weights=site_counts)
    residual_sums = site_counts * (raw_aod - overall_mean) - (
        explained - overall_mean * overlap_matrix.sum(axis=1)
    )
    year_effects = np.linalg.solve(
        np.diag(site_counts + penalty) - overlap_matrix, residual_sums
    )
    return dict(zip(year_index, (overall_mean + year_effects).tolist()))
