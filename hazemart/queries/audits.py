"""Data quality and consistency checks on the raw table."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans import audits, spectra
from hazemart.queries import sql_parts as sql
from hazemart.scratch import scratch_path
from hazemart.sources.releases import publish_table
from hazemart.sources.tables import daily_obs


def strict_time_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report rows with an unparseable date or time, a time other than noon, or a mismatched day of year."""
    return audits.audit_time_columns(daily_obs(spark, data_dir), strict)


STRICT_TIME_AUDIT_SQL = f"""WITH {sql.OBS_CTE}
SELECT src_row, 'bad_date' AS problem, date_text AS found FROM obs WHERE date_text IS NOT NULL AND obs_date IS NULL
UNION ALL SELECT src_row, 'bad_time', time_text FROM obs WHERE time_text IS NOT NULL AND {sql.TIME_OF_DAY} IS NULL
UNION ALL SELECT src_row, 'not_noon', time_text FROM obs WHERE {sql.TIME_OF_DAY} <> '12:00:00'
UNION ALL SELECT src_row, 'wrong_day_of_year', day_of_year::VARCHAR
    FROM obs WHERE day_of_year <> -999 AND day_of_year <> dayofyear(obs_date)"""


def repeated_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations that a load would double-count. Revised observations have ``versions`` > 1."""
    return audits.find_duplicate_observations(daily_obs(spark, data_dir))


REPEATED_SITE_DAYS_SQL = f"""WITH {sql.OBS_CTE}
SELECT site_name, instrument_no, obs_date, count(*) AS row_count,
    count(DISTINCT [{", ".join(map(sql.present, sql.OBS_BANDS))}]) AS versions,
    min(src_row) AS first_row, max(src_row) AS last_row
FROM obs WHERE obs_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def site_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify site coordinates as valid, swapped (and corrected), missing or out of range."""
    return audits.audit_site_positions(daily_obs(spark, data_dir))


_CLEAN_POSITIONS = f"(SELECT * REPLACE ({sql.map_columns(sql.usable, ['latitude', 'longitude'])}) FROM daily_obs)"

SITE_POSITION_AUDIT_SQL = f"""
SELECT min(src_row) AS first_row, site_name, o.latitude AS raw_latitude, o.longitude AS raw_longitude,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' WHEN NOT on_globe THEN 'out_of_range'
        WHEN lat <> o.latitude THEN 'swapped' ELSE 'valid' END AS status,
    if(on_globe, lat, NULL) AS latitude, if(on_globe, lon, NULL) AS longitude, count(*) AS row_count
FROM {sql.parse_date_and_position(_CLEAN_POSITIONS)} o GROUP BY ALL"""


def site_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site names with multiple positions (causing join fan-out) or multiple spellings (splitting readings)."""
    return audits.find_site_name_conflicts(daily_obs(spark, data_dir))


SITE_NAME_CONFLICTS_SQL = f"""WITH {sql.OBS_CTE}
SELECT translate(trim(site_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_name,
    count(DISTINCT site_name) AS spellings,
    count(DISTINCT [latitude, longitude, {sql.present("elevation")}]) FILTER (on_globe) AS positions,
    count(*) AS row_count
FROM obs WHERE site_name IS NOT NULL GROUP BY ALL HAVING spellings > 1 OR positions > 1"""


def instrument_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's bias relative to the median of all instruments at the same site on the same day."""
    return audits.compute_instrument_biases(daily_obs(spark, data_dir))


INSTRUMENT_COMPARISON_SQL = f"""WITH {sql.DAILY_CTE},
means AS (
    SELECT site_name, obs_date, instrument_no, avg(aod_500nm) AS aod
    FROM standard WHERE instrument_no IS NOT NULL GROUP BY ALL),
deviations AS (
    SELECT *, aod - median(aod) OVER site_day AS deviation FROM means
    WINDOW site_day AS (PARTITION BY site_name, obs_date) QUALIFY count(*) OVER site_day >= 3)
SELECT site_name, instrument_no, count(*) AS days, avg(deviation) AS bias, sqrt(avg(deviation ** 2)) AS rms
FROM deviations GROUP BY ALL"""


def angstrom_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each row's 440-870 nm Angstrom exponent from its bands, to validate or impute the reported value."""
    return spectra.refit_exponents(daily_obs(spark, data_dir))


ANGSTROM_REFIT_SQL = f"""WITH {sql.READINGS_CTE},
fits AS (
    SELECT src_row, count(*)::INT AS bands, -regr_slope(ln(aod_value), ln(wavelength_nm)) AS fitted,
        max({sql.usable("angstrom_exponent")}) AS reported
    FROM cells WHERE isfinite(aod_value) AND aod_value > 0 AND wavelength_nm BETWEEN 440 AND 870 GROUP BY src_row)
SELECT *, {sql.particle_type_case("fitted")} AS fitted_type, {sql.particle_type_case("reported")} AS reported_type
FROM fits WHERE bands >= 2"""


def aod_at_550nm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate AOD to 550 nm so that sites with different band sets can be compared."""
    return spectra.interpolate_aod_at_wavelength(daily_obs(spark, data_dir), 550)


AOD_AT_550NM_SQL = f"""WITH {sql.READINGS_CTE},
brackets AS (
    SELECT src_row, max([wavelength_nm, aod_value]) FILTER (wavelength_nm < 550) AS low,
        min([wavelength_nm, aod_value]) FILTER (wavelength_nm > 550) AS high
    FROM cells WHERE isfinite(aod_value) AND aod_value > 0 GROUP BY src_row)
SELECT src_row, low[1]::INT AS lower_nm, high[1]::INT AS upper_nm,
    low[2] * (high[2] / low[2]) ** (ln(550 / low[1]) / ln(high[1] / low[1])) AS aod_550
FROM brackets WHERE low IS NOT NULL AND high IS NOT NULL"""


def fine_coarse_split(
    spark: SparkSession,
    data_dir: str,
    fine_exponent: float = 2.0,
    coarse_exponent: float = 0.0,
) -> DataFrame:
    """Persist each row's fine and coarse AOD, then return their means and the fine fraction per site and year."""
    components_df = spectra.fine_and_coarse(
        daily_obs(spark, data_dir), fine_exponent, coarse_exponent
    )
    return spectra.compute_yearly_fine_fraction(
        publish_table(components_df, scratch_path(spark, "parts"), "fine_and_coarse")
    )


FINE_COARSE_SPLIT_SQL = f"""WITH {sql.READINGS_CTE},
points AS (SELECT *, (500 / wavelength_nm) ** 2 AS x, aod_value AS y FROM readings WHERE site_name IS NOT NULL),
candidates AS (
    SELECT src_row, unnest([regr_slope(y, x), sum(x * y) / sum(x * x), 0, 0]) AS f,
        unnest([regr_intercept(y, x), 0, avg(y), 0]) AS c
    FROM points GROUP BY src_row HAVING count(*) >= 2),
misfits AS (
    SELECT src_row, site_name, obs_date, f, c, sum((y - f * x - c) ** 2) AS misfit
    FROM points JOIN candidates USING (src_row) WHERE f >= 0 AND c >= 0 GROUP BY ALL),
days AS (
    SELECT site_name, obs_date, avg(f) AS f, avg(c) AS c
    FROM (SELECT DISTINCT ON (src_row) * FROM misfits ORDER BY misfit) GROUP BY ALL)
SELECT site_name, year(obs_date)::INT AS year, count(*)::INT AS days, avg(f) AS fine_aod, avg(c) AS coarse_aod,
    CASE WHEN avg(f + c) >= 1e-9 THEN avg(f) / avg(f + c) END AS fine_fraction
FROM days GROUP BY ALL"""
