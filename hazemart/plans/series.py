"""Per-site time series: seasonality, anomalies, smoothing, episodes, coverage and position history.

Every job aggregates to one row per site and day before applying window functions. ``daily`` is the result of
``compute_daily_site_aod``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazemart.functions.geometry import COORDINATE_COLUMNS
from hazemart.functions.labels import HEAVY_AOD_THRESHOLD, particle_type
from hazemart.functions.values import is_finite, usable_or_null
from hazemart.operators.cleaning import filter_valid_positions
from hazemart.operators.ranking import rank_lowest
from hazemart.operators.runs import label_consecutive_runs
from hazemart.plans.observations import (
    STANDARD_BAND,
    filter_named_dated_rows,
    get_reading_days,
)

# Floating-point tolerances for treating two means as tied and a value as above the clipping threshold.
_TIE_TOLERANCE = 1e-12
_CLIP_TOLERANCE = 1e-9


def site_day_window() -> WindowSpec:
    """Return a window partitioned by site and ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("site_name").orderBy(F.unix_date("obs_date"))


def compute_monthly_means(daily: DataFrame) -> DataFrame:
    """Compute mean AOD per site, year and month, partitioned by site so that later steps need no shuffle."""
    month_cols = [F.year("obs_date").alias("year"), F.month("obs_date").alias("month")]
    by_month = daily.repartition("site_name").groupBy("site_name", *month_cols)
    return by_month.agg(F.count("*").alias("days"), F.avg("aod").alias("avg_aod"))


def compute_seasonal_cycle(daily: DataFrame) -> DataFrame:
    """Compute each site's mean and median AOD per calendar month across all years, and flag its peak month."""
    monthly = daily.repartition("site_name").groupBy(
        "site_name", F.month("obs_date").alias("month")
    )
    monthly = monthly.agg(
        F.count("*").alias("days"),
        F.size(F.collect_set(F.year("obs_date"))).alias("years"),
        F.avg("aod").alias("avg_aod"),
        F.median("aod").alias("median_aod"),
    )
    scored = monthly.withColumn("clearness", -F.col("avg_aod"))
    ranked = rank_lowest(scored, ["site_name"], "clearness", _TIE_TOLERANCE, ["month"])
    return ranked.select(
        *monthly.columns, F.col("position").isNotNull().alias("is_peak")
    )


def compute_monthly_anomalies(daily: DataFrame) -> DataFrame:
    """Compare each site's monthly mean with a baseline: its mean for that calendar month in all other years."""
    by_year = Window.partitionBy("site_name", "month").orderBy("year")
    other_year_frames = [
        by_year.rowsBetween(Window.unboundedPreceding, -1),
        by_year.rowsBetween(1, Window.unboundedFollowing),
    ]
    year_count = sum(F.count("*").over(frame) for frame in other_year_frames)
    total = sum(
        F.coalesce(F.sum("avg_aod").over(frame), F.lit(0.0))
        for frame in other_year_frames
    )
    baseline_cols = {
        "baseline_years": year_count.cast("int"),
        "baseline": F.try_divide(total, year_count),
    }
    return (
        compute_monthly_means(daily)
        .withColumns(baseline_cols)
        .withColumn("anomaly", F.col("avg_aod") - F.col("baseline"))
    )


def compute_rolling_aod(daily: DataFrame, days: int = 30) -> DataFrame:
    """Compute the rolling mean and maximum over a trailing window of ``days`` calendar days, including the current one."""
    trailing_window = site_day_window().rangeBetween(1 - days, 0)
    return daily.select(
        "site_name",
        "obs_date",
        F.col("aod").alias("daily_aod"),
        F.count("*").over(trailing_window).cast("int").alias("days"),
        F.avg("aod").over(trailing_window).alias("rolling_mean"),
        F.max("aod").over(trailing_window).alias("rolling_max"),
    )


def fill_short_gaps(daily: DataFrame, max_gap: int = 3) -> DataFrame:
    """Return the daily values with gaps of up to ``max_gap`` days filled by linear interpolation."""
    with_deltas = daily.withColumns(
        {
            "to_next": F.datediff(
                F.lead("obs_date").over(site_day_window()), "obs_date"
            ),
            "rise": F.lead("aod").over(site_day_window()) - F.col("aod"),
        }
    )
    last_step = F.when(F.col("to_next") <= max_gap + 1, F.col("to_next") - 1).otherwise(
        0
    )
    step = F.col("step")
    return with_deltas.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        "site_name",
        F.date_add("obs_date", step).alias("obs_date"),
        (
            F.col("aod")
            + F.when(step > 0, F.col("rise") * step / F.col("to_next")).otherwise(0.0)
        ).alias("aod"),
        (step > 0).alias("filled"),
    )


def compute_sigma_clipped_background(
    daily: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each site's mean AOD after sigma-clipping high outliers until convergence.

    Each iteration leaves a prefix of the site's days sorted by AOD. Running statistics give the threshold for
    every prefix, so a single fold in descending order reproduces all the iterations.
    """
    prefix_window = (
        Window.partitionBy("site_name")
        .orderBy("aod")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    mean = F.avg("aod").over(prefix_window)
    threshold = mean + num_stddevs * F.coalesce(
        F.stddev_samp("aod").over(prefix_window), F.lit(0.0)
    )
    prefix_stats = F.struct(
        F.count("*").over(prefix_window).alias("days"),
        "aod",
        mean.alias("mean"),
        threshold.alias("limit"),
    )
    per_site = daily.select("site_name", prefix_stats.alias("lowest")).groupBy(
        "site_name"
    )
    per_site = per_site.agg(
        F.sort_array(F.collect_list("lowest"), asc=False).alias("sets")
    )

    def make_state(
        threshold: Column, iterations: Column, removed_count: Column
    ) -> Column:
        return F.struct(
            threshold.alias("limit"),
            iterations.alias("passes"),
            removed_count.alias("removed"),
        )

    def update_state(acc: Column, prefix: Column) -> Column:
        has_converged = prefix.days + acc.removed < F.size("sets")
        return (
            F.when(has_converged, acc)
            .when(
                prefix.aod - acc.limit > _CLIP_TOLERANCE,
                make_state(acc.limit, acc.passes, acc.removed + 1),
            )
            .when(
                prefix.aod - prefix.limit > _CLIP_TOLERANCE,
                make_state(prefix.limit, acc.passes + 1, acc.removed + 1),
            )
            .otherwise(acc)
        )

    clipped = per_site.withColumn(
        "walk",
        F.aggregate(
            "sets", make_state(F.lit(float("inf")), F.lit(0), F.lit(0)), update_state
        ),
    )
    retained_stats = F.col("sets")[F.col("walk.removed")]
    return clipped.select(
        "site_name",
        F.size("sets").cast("bigint").alias("days"),
        retained_stats.days.alias("kept_days"),
        F.col("walk.passes").alias("rounds"),
        retained_stats["mean"].alias("background_aod"),
    )


def filter_heavy_load_rows(raw: DataFrame, band: str = STANDARD_BAND) -> DataFrame:
    """Keep rows with a site name, a valid date and a finite AOD above ``HEAVY_AOD_THRESHOLD``."""
    return filter_named_dated_rows(
        raw.filter((F.col(band) > HEAVY_AOD_THRESHOLD) & is_finite(band))
    )


def find_heavy_load_episodes(raw: DataFrame, band: str = STANDARD_BAND) -> DataFrame:
    """Find each site's runs of consecutive days with heavy aerosol load, with the peak reading and its particle type."""
    peak_candidate = F.struct(
        (-F.col(band)).alias("clearness"), "obs_date", "src_row", "angstrom_exponent"
    )
    daily_peaks = (
        filter_heavy_load_rows(raw, band)
        .groupBy("site_name", "obs_date")
        .agg(F.min(peak_candidate).alias("peak"))
    )
    peak = F.min("peak")
    runs = label_consecutive_runs(daily_peaks, ["site_name"], "obs_date").groupBy(
        "site_name", "run_no"
    )
    episodes = runs.agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        (-peak.clearness).alias("peak_aod"),
        peak.obs_date.alias("peak_date"),
        particle_type(usable_or_null(peak.angstrom_exponent)).alias("particle_type"),
    )
    return episodes.drop("run_no")


def coverage(raw: DataFrame) -> DataFrame:
    """Compute each site's date range, fraction of days with a reading, longest consecutive run and longest gap."""
    runs = label_consecutive_runs(
        get_reading_days(raw).distinct(), ["site_name"], "obs_date"
    ).groupBy("site_name", "run_no")
    runs = runs.agg(
        F.min("obs_date").alias("start"),
        F.max("obs_date").alias("end"),
        F.count("*").alias("length"),
        F.max("days_missed").alias("gap"),
    )
    return runs.groupBy("site_name").agg(
        F.min("start").alias("first_date"),
        F.max("end").alias("last_date"),
        F.sum("length").alias("days"),
        (F.sum("length") / (F.datediff(F.max("end"), F.min("start")) + 1)).alias(
            "coverage"
        ),
        F.count("*").alias("runs"),
        F.max("length").cast("int").alias("longest_run"),
        F.max("gap").alias("longest_gap"),
    )


def build_position_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each site's position and elevation, using the last valid row of each day."""
    tracked_cols = (*COORDINATE_COLUMNS, "elevation")
    valid_rows = filter_named_dated_rows(filter_valid_positions(raw)).withColumn(
        "elevation", usable_or_null("elevation")
    )
    daily_positions = valid_rows.groupBy("site_name", "obs_date").agg(
        *[F.max_by(name, "src_row").alias(name) for name in tracked_cols]
    )
    with_change_flag = daily_positions.withColumn(
        "moved",
        ~F.struct(*tracked_cols).eqNullSafe(
            F.lag(F.struct(*tracked_cols)).over(site_day_window())
        ),
    )
    return with_change_flag.filter("moved").select(
        "site_name",
        F.row_number().over(site_day_window()).alias("version_no"),
        *tracked_cols,
        F.col("obs_date").alias("valid_from"),
        F.lead("obs_date").over(site_day_window()).alias("valid_to"),
    )
