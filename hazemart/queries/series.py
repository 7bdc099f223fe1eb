"""Per-site time series and trend queries for AOD at 500 nm."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans import series, trends
from hazemart.plans.observations import compute_daily_site_aod
from hazemart.queries import sql_parts as sql
from hazemart.sources.tables import daily_obs

_MONTHLY_CTE = f"""{sql.DAILY_CTE},
monthly AS (
    SELECT site_name, year(obs_date)::INT AS year, month(obs_date)::INT AS month, count(*) AS days, avg(aod) AS avg_aod
    FROM daily GROUP BY ALL)"""

_RUN_ID_EXPR = (
    "obs_date - dense_rank() OVER (PARTITION BY site_name ORDER BY obs_date)::INT"
)


def _load_daily_site_aod(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_site_aod(daily_obs(spark, data_dir))


def seasonal_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's seasonal cycle and flag its peak month."""
    return series.compute_seasonal_cycle(_load_daily_site_aod(spark, data_dir))


SEASONAL_CLIMATOLOGY_SQL = f"""WITH {sql.DAILY_CTE},
months AS (
    SELECT site_name, month(obs_date)::INT AS month, count(*) AS days, count(DISTINCT year(obs_date))::INT AS years,
        avg(aod) AS avg_aod, median(aod) AS median_aod
    FROM daily GROUP BY ALL),
scored AS (SELECT *, max(avg_aod) OVER (PARTITION BY site_name) - avg_aod > 1e-12 AS is_lower FROM months)
SELECT * EXCLUDE (is_lower), row_number() OVER (PARTITION BY site_name ORDER BY is_lower, month) = 1 AS is_peak
FROM scored"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean AOD per site and its anomaly relative to the same month in other years."""
    return series.compute_monthly_anomalies(_load_daily_site_aod(spark, data_dir))


MONTHLY_ANOMALIES_SQL = f"""WITH {_MONTHLY_CTE}
SELECT m.*, count(o.year)::INT AS baseline_years, avg(o.avg_aod) AS baseline, avg(m.avg_aod - o.avg_aod) AS anomaly
FROM monthly m LEFT JOIN monthly o ON m.site_name = o.site_name AND m.month = o.month AND m.year <> o.year
GROUP BY ALL"""


def rolling_30_day_aod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and maximum of each site's daily AOD over the trailing 30 calendar days."""
    return series.compute_rolling_aod(_load_daily_site_aod(spark, data_dir), days=30)


ROLLING_30_DAY_AOD_SQL = f"""WITH {sql.DAILY_CTE}
SELECT d.site_name, d.obs_date, d.aod AS daily_aod, count(*)::INT AS days, avg(p.aod) AS rolling_mean,
    max(p.aod) AS rolling_max
FROM daily d JOIN daily p ON d.site_name = p.site_name AND d.obs_date - p.obs_date BETWEEN 0 AND 29 GROUP BY ALL"""


def short_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill cloud gaps of up to three days in each site's daily series by linear interpolation."""
    return series.fill_short_gaps(_load_daily_site_aod(spark, data_dir))


SHORT_GAP_FILL_SQL = f"""WITH {sql.DAILY_CTE},
spans AS (
    SELECT *, lead(obs_date) OVER days - obs_date AS span, lead(aod) OVER days AS next_aod
    FROM daily WINDOW days AS (PARTITION BY site_name ORDER BY obs_date))
SELECT *, false AS filled FROM daily
UNION ALL SELECT site_name, obs_date + step::INT, (aod * (span - step) + next_aod * step) / span, true
FROM spans JOIN range(1, 4) t(step) ON step < span AND span <= 4"""


def heavy_load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with a heavy aerosol load per site, with the particle type at each peak."""
    return series.find_heavy_load_episodes(daily_obs(spark, data_dir))


HEAVY_LOAD_EPISODES_SQL = f"""WITH {sql.DAILY_CTE},
heavy AS (SELECT *, {_RUN_ID_EXPR} AS run FROM standard WHERE aod_500nm > 1)
SELECT site_name, min(obs_date) OVER episode AS start_date, max(obs_date) OVER episode AS end_date,
    (end_date - start_date + 1)::INT AS days, aod_500nm AS peak_aod, obs_date AS peak_date,
    {sql.particle_type_case(sql.usable("angstrom_exponent"))} AS particle_type
FROM heavy WINDOW episode AS (PARTITION BY site_name, run)
QUALIFY row_number() OVER (episode ORDER BY aod_500nm DESC, obs_date, src_row) = 1"""


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's date range, data completeness and longest outage."""
    return series.coverage(daily_obs(spark, data_dir))


SITE_COVERAGE_SQL = f"""WITH {sql.READINGS_CTE},
days AS (
    SELECT *, {_RUN_ID_EXPR} AS run, obs_date - lag(obs_date) OVER (PARTITION BY site_name ORDER BY obs_date) - 1 AS gap
    FROM (SELECT DISTINCT site_name, obs_date FROM readings WHERE site_name IS NOT NULL))
SELECT site_name, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS days,
    count(*) / (last_date - first_date + 1) AS coverage, count(DISTINCT run) AS runs,
    max(run_length)::INT AS longest_run, coalesce(max(gap), 0)::INT AS longest_gap
FROM (SELECT *, count(*) OVER (PARTITION BY site_name, run) AS run_length FROM days) GROUP BY site_name"""


def site_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each site's position and elevation, linking variants that share a site name."""
    return series.build_position_history(daily_obs(spark, data_dir))


SITE_POSITION_HISTORY_SQL = f"""WITH {sql.OBS_CTE},
days AS (
    SELECT site_name, obs_date, arg_max([lat, lon, {sql.usable("elevation")}], src_row) AS state
    FROM obs WHERE site_name IS NOT NULL AND obs_date IS NOT NULL AND on_globe GROUP BY ALL),
moves AS (FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site_name ORDER BY obs_date))
SELECT site_name, row_number() OVER versions::INT AS version_no, state[1] AS latitude, state[2] AS longitude,
    state[3] AS elevation, obs_date AS valid_from, lead(obs_date) OVER versions AS valid_to
FROM moves WINDOW versions AS (PARTITION BY site_name ORDER BY obs_date)"""


def clipped_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's background AOD by iteratively sigma-clipping high outliers."""
    return series.compute_sigma_clipped_background(
        _load_daily_site_aod(spark, data_dir)
    )


CLIPPED_BACKGROUND_SQL = f"""WITH RECURSIVE {sql.DAILY_CTE},
passes AS (
    SELECT site_name, count(*) AS days, list(aod) AS kept, 0 AS pass FROM daily GROUP BY site_name
    UNION ALL
    SELECT site_name, days, [v FOR v IN kept IF v - bar <= 1e-9], pass + 1
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS bar FROM passes) WHERE list_max(kept) - bar > 1e-9)
SELECT site_name, days, len(kept) AS kept_days, pass AS rounds, list_avg(kept) AS background_aod
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY site_name)"""


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term linear trend per site and return the slope with its standard error."""
    return trends.fit_linear_trends(_load_daily_site_aod(spark, data_dir))


SITE_TRENDS_SQL = f"""WITH {sql.DAILY_CTE},
timed AS (SELECT *, (obs_date - DATE '2000-01-01') / 365.25 AS t FROM daily),
lines AS (
    SELECT site_name, regr_slope(aod, t) AS slope, regr_intercept(aod, t) AS intercept
    FROM timed GROUP BY ALL HAVING count(*) >= 3 AND max(obs_date) - min(obs_date) >= 365)
SELECT site_name, count(*) AS days, avg(aod) AS avg_aod, slope AS slope_per_year,
    sqrt(sum((aod - intercept - slope * t) ** 2) / (count(*) - 2) / regr_sxx(aod, t)) AS slope_error
FROM timed JOIN lines USING (site_name) GROUP BY ALL"""


def seasonal_robust_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal Theil-Sen trend per site: the median of same-month slopes, robust to seasonality and outliers."""
    return trends.fit_seasonal_theil_sen_trends(_load_daily_site_aod(spark, data_dir))


SEASONAL_ROBUST_TRENDS_SQL = f"""WITH {_MONTHLY_CTE},
slopes AS (
    SELECT site_name, (b.avg_aod - a.avg_aod) / (b.year - a.year) AS slope
    FROM monthly a JOIN monthly b USING (site_name, month) WHERE a.year < b.year)
SELECT site_name, count(*) AS pairs, median(slope) AS slope_per_year,
    count(*) FILTER (slope > 1e-12) - count(*) FILTER (slope < -1e-12) AS sign_sum
FROM slopes GROUP BY ALL"""


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly change in AOD, controlling for sites joining and leaving the network."""
    return trends.network_adjusted_trend(_load_daily_site_aod(spark, data_dir))
