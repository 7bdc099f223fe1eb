"""Data profiling queries for the raw table."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.operators.bands import find_bands
from hazemart.operators.cleaning import nullify_missing_codes, nullify_nonfinite
from hazemart.plans import families, profiling
from hazemart.queries import sql_parts as sql
from hazemart.scratch import scratch_path
from hazemart.sources.tables import daily_obs

_PREVIEW_SELECT = f"""
SELECT src_row, site_name, date_text, time_text, instrument_no, quality_level, {sql.finite("aod_500nm")} AS aod_500nm,
    n_aod_500nm,
    {sql.map_columns(sql.finite, ["angstrom_exponent", "precipitable_water", "latitude", "longitude", "elevation"])}
FROM daily_obs"""

# The string, integer and double columns of each column family in the sample tables.
_COUNT_COLUMNS = [
    *(f"n_{band}" for band in sql.OBS_BANDS),
    "n_precipitable_water",
    "n_angstrom_exponent",
]
_FAMILY_COLUMNS = {
    "metadata": (["site_name"], ["instrument_no"], []),
    "time": (["date_text", "time_text"], ["day_of_year"], []),
    "position": ([], [], ["latitude", "longitude", "elevation"]),
    "counts": ([], _COUNT_COLUMNS, []),
    "aod": ([], [], [*sql.OBS_BANDS, "aod_empty"]),
    "angstrom": ([], [], ["angstrom_exponent", "angstrom_exponent_380_500"]),
    "water": ([], [], ["precipitable_water"]),
    "quality": (["quality_level"], [], []),
}
_DOUBLE_COLUMNS = [
    name for _, _, double_cols in _FAMILY_COLUMNS.values() for name in double_cols
]
_FINITE_SELECT = (
    f"SELECT * REPLACE ({sql.map_columns(sql.finite, _DOUBLE_COLUMNS)}) FROM daily_obs"
)


def raw_family_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each column family to its own table, with previews; return one row per family and source row."""
    return families.union_family_tables(
        families.write_family_tables(
            daily_obs(spark, data_dir), scratch_path(spark, "families")
        )
    )


RAW_FAMILY_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{family}' AS family, src_row, {len(string_cols + int_cols + double_cols)} AS column_count,
        [{", ".join(string_cols)}]::VARCHAR[] AS texts, [{", ".join(int_cols)}]::BIGINT[] AS integers,
        [{", ".join(double_cols)}]::DOUBLE[] AS doubles
    FROM ({_FINITE_SELECT})"""
    for family, (string_cols, int_cols, double_cols) in _FAMILY_COLUMNS.items()
)


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile and return each column's data type and missing-value counts."""
    return profiling.write_profile(
        daily_obs(spark, data_dir), scratch_path(spark, "profile")
    )["columns"]


RAW_PROFILE_REPORT_SQL = """WITH
described AS (
    SELECT column_name, row_number() OVER ()::INT AS position, count(*) OVER ()::INT AS column_count,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE daily_obs)),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_obs) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*))))
SELECT column_name, position, column_count, data_type, count(name) AS row_count,
    count(name) - count(cell) AS null_count,
    count(*) FILTER (data_type = 'double' AND cell LIKE '%nan') AS nan_count,
    count(*) FILTER (cell IN ('-999', '-999.0')) AS sentinel_count,
    count(cell) - nan_count - sentinel_count AS present_count
FROM described LEFT JOIN cells ON column_name = name GROUP BY column_name, position, column_count, data_type"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values per band after nullifying missing-value codes, to show which bands are usable."""
    raw_df = daily_obs(spark, data_dir)
    profile = profiling.column_profile(
        nullify_missing_codes(raw_df.select(*find_bands(raw_df)))
    )
    return profile.select("column_name", "data_type", "null_count", "present_count")


COLUMN_PROFILE_SQL = f"""
SELECT column_name, data_type, row_count - present_count AS null_count, present_count
FROM ({RAW_PROFILE_REPORT_SQL}) WHERE regexp_full_match(column_name, 'aod_[0-9]+nm')"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row and column counts."""
    return profiling.get_table_shape(daily_obs(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM daily_obs) AS row_count, count(*)::INT AS column_count FROM (DESCRIBE daily_obs)"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per site, time of day and quality level, most frequent first."""
    return profiling.value_counts(daily_obs(spark, data_dir))


VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM (SELECT site_name, time_text, quality_level, {sql.TIME_OF_DAY} AS time_of_day FROM daily_obs)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value"""


def site_extract(
    spark: SparkSession, data_dir: str, site_name: str = "Calibration_Mesa"
) -> DataFrame:
    """Return the raw rows that exactly match ``site_name``."""
    return profiling.site_rows(daily_obs(spark, data_dir), site_name)


SITE_EXTRACT_SQL = f"{_PREVIEW_SELECT} WHERE site_name = 'Calibration_Mesa'"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the first five rows in file order, replacing NaN and infinities with null."""
    return nullify_nonfinite(profiling.head(daily_obs(spark, data_dir)))


HEAD_ROWS_SQL = f"{_FINITE_SELECT} ORDER BY src_row LIMIT 5"


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the last five rows in file order, replacing NaN and infinities with null."""
    return nullify_nonfinite(profiling.tail(daily_obs(spark, data_dir)))


TAIL_ROWS_SQL = f"{_FINITE_SELECT} ORDER BY src_row DESC LIMIT 5"


def head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last rows of the file, with columns from every column family."""
    return profiling.head_and_tail(daily_obs(spark, data_dir))


HEAD_AND_TAIL_SQL = f"""
SELECT 'head' AS side, row_number() OVER (ORDER BY src_row)::INT AS position, *
FROM ({_PREVIEW_SELECT} ORDER BY src_row LIMIT 5)
UNION ALL SELECT 'tail', row_number() OVER (ORDER BY src_row)::INT, * FROM ({_PREVIEW_SELECT} ORDER BY src_row DESC LIMIT 5)"""


def measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily readings and their underlying measurements per site and wavelength."""
    return profiling.count_measurements(daily_obs(spark, data_dir))


MEASUREMENT_COUNTS_SQL = f"""WITH {sql.READINGS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY site_name, wavelength_nm) AS site_rows,
        greatest([{", ".join(f"n_{band}" for band in sql.OBS_BANDS)}][band_position + 1], 0) AS n
    FROM cells)
SELECT site_name, wavelength_nm, count(*) AS readings, count(*) / max(site_rows) AS share,
    sum(n)::BIGINT AS measurements, max(n) AS max_measurements
FROM counted WHERE {sql.is_usable("aod_value")} GROUP BY ALL"""
