"""Individual transformations from the larger jobs, each exposed as a standalone query to show its effect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.functions import dates, geometry, labels
from hazemart.functions.geometry import COORDINATE_COLUMNS
from hazemart.operators import bands, cleaning
from hazemart.operators.numbering import (
    unpivot_with_ids,
    add_row_numbers,
    number_distinct_values,
)
from hazemart.plans import facts
from hazemart.plans.observations import (
    filter_dated_rows,
    raw_particle_type,
    unpivot_readings,
    clean_numeric_columns,
)
from hazemart.plans.star_build import StarBuilder
from hazemart.queries import sql_parts as sql
from hazemart.sources.tables import daily_obs, staged_star

_SITE_COLUMNS = ["site_name", *COORDINATE_COLUMNS, "elevation"]
_USABLE_CELLS = f"(FROM cells WHERE {sql.is_usable('aod_value')})"


def _load_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return unpivot_readings(daily_obs(spark, data_dir)).select(
        "src_row", "wavelength_nm", *columns
    )


def _parse_problem_column(text_col: str, parsed: Column, label: str) -> Column:
    return (
        F.when(F.col(text_col).isNull(), f"missing_{label}")
        .when(parsed.isNull(), f"bad_{label}")
        .alias("problem")
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing-value sentinel, numeric or string, with null in every column of the raw table."""
    return cleaning.nullify_missing_codes(daily_obs(spark, data_dir))


SENTINEL_TO_NULL_SQL = """
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('-999', '-999.0')
    AND NOT (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') THEN COLUMNS(*) END
FROM daily_obs"""


def nonfinite_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the staged facts with null so they can be written to a database."""
    return cleaning.nullify_nonfinite(staged_star(spark, data_dir).fact_aod)


NONFINITE_TO_NULL_SQL = f"""
SELECT * REPLACE ({sql.map_columns(sql.finite, ["aod_value", "precipitable_water", "angstrom_exponent"])}) FROM staged_facts"""


def select_band_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the band columns by name pattern, in schema order, replacing invalid measurements with null."""
    raw_df = daily_obs(spark, data_dir)
    return raw_df.select("src_row", *clean_numeric_columns(*bands.find_bands(raw_df)))


SELECT_BAND_COLUMNS_SQL = (
    f"SELECT src_row, {sql.map_columns(sql.usable, sql.OBS_BANDS)} FROM daily_obs"
)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the site columns that exist in the table, replacing non-finite values with null."""
    sites_df = cleaning.select_existing_columns(
        daily_obs(spark, data_dir), ["src_row", *_SITE_COLUMNS, "remarks"]
    )
    return cleaning.nullify_nonfinite(sites_df)


SELECT_COLUMNS_SQL = f"SELECT src_row, site_name, {sql.map_columns(sql.finite, _SITE_COLUMNS[1:])} FROM daily_obs"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct site names, coordinates and elevations, normalizing all missing numeric values to null."""
    return (
        daily_obs(spark, data_dir)
        .select("site_name", *clean_numeric_columns(*_SITE_COLUMNS[1:]))
        .distinct()
    )


DISTINCT_ROWS_SQL = f"SELECT DISTINCT site_name, {sql.map_columns(sql.usable, _SITE_COLUMNS[1:])} FROM daily_obs"


def repair_swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's coordinates, correcting swapped latitude and longitude."""
    return cleaning.fix_swapped_positions(
        daily_obs(spark, data_dir).select(
            "src_row", *clean_numeric_columns(*COORDINATE_COLUMNS)
        )
    )


REPAIR_SWAPPED_COORDINATES_SQL = f"""
SELECT src_row, lat AS latitude, lon AS longitude
FROM {sql.parse_date_and_position(f"(SELECT * REPLACE ({sql.map_columns(sql.usable, COORDINATE_COLUMNS)}) FROM daily_obs)")}"""


def filter_valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows whose latitude and longitude are in range after correcting swaps."""
    return cleaning.filter_valid_positions(daily_obs(spark, data_dir)).select(
        "src_row", "site_name", *COORDINATE_COLUMNS
    )


FILTER_VALID_COORDINATES_SQL = f"""WITH {sql.OBS_CTE}
SELECT src_row, site_name, lat AS latitude, lon AS longitude FROM obs WHERE on_globe"""


def make_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid coordinates to planar points (x = longitude, y = latitude) for point-in-polygon tests."""
    valid_df = cleaning.filter_valid_positions(daily_obs(spark, data_dir))
    return valid_df.withColumn(
        "point", geometry.make_point(*COORDINATE_COLUMNS)
    ).select("src_row", "point.*")


MAKE_POINT_SQL = (
    f"WITH {sql.OBS_CTE} SELECT src_row, lon AS x, lat AS y FROM obs WHERE on_globe"
)


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date, returning null for invalid dates."""
    return daily_obs(spark, data_dir).select(
        "src_row", "date_text", dates.parse_date("date_text").alias("obs_date")
    )


PARSE_DATE_LENIENT_SQL = (
    f"WITH {sql.OBS_CTE} SELECT src_row, date_text, obs_date FROM obs"
)


def parse_date_strict(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each row's date, reporting errors in ``problem``. With ``strict``, an invalid date fails the job."""
    parsed_date = (dates.parse_date_strictly if strict else dates.parse_date)(
        "date_text"
    )
    return daily_obs(spark, data_dir).select(
        "src_row",
        parsed_date.alias("obs_date"),
        _parse_problem_column("date_text", parsed_date, "date"),
    )


PARSE_DATE_STRICT_SQL = f"""WITH {sql.OBS_CTE}
SELECT src_row, obs_date,
    CASE WHEN date_text IS NULL THEN 'missing_date' WHEN obs_date IS NULL THEN 'bad_date' END AS problem
FROM obs"""


def parse_time_of_day(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each row's time, reporting errors in ``problem``. With ``strict``, an invalid time fails the job."""
    parsed_time = (dates.parse_time_strictly if strict else dates.parse_time)(
        "time_text"
    )
    return daily_obs(spark, data_dir).select(
        "src_row",
        parsed_time.alias("time_of_day"),
        _parse_problem_column("time_text", parsed_time, "time"),
    )


PARSE_TIME_OF_DAY_SQL = f"""
SELECT src_row, {sql.TIME_OF_DAY} AS time_of_day,
    CASE WHEN time_text IS NULL THEN 'missing_time' WHEN time_of_day IS NULL THEN 'bad_time' END AS problem
FROM daily_obs"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year, month, day and day of year from each valid date, ignoring the source ``day_of_year`` column."""
    dated_df = filter_dated_rows(daily_obs(spark, data_dir)).select(
        "src_row", "obs_date"
    )
    return dated_df.withColumns(dates.calendar_fields("obs_date"))


CALENDAR_PARTS_SQL = f"""WITH {sql.OBS_CTE}
SELECT src_row, obs_date, year(obs_date)::INT AS year, month(obs_date)::INT AS month, day(obs_date)::INT AS day,
    dayofyear(obs_date)::INT AS day_of_year
FROM obs WHERE obs_date IS NOT NULL"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all rows by date, nulls last."""
    return parse_date_lenient(spark, data_dir).orderBy(
        F.asc_nulls_last("obs_date"), "src_row"
    )


SORT_ROWS_SQL = f"{PARSE_DATE_LENIENT_SQL} ORDER BY obs_date NULLS LAST, src_row"


def classify_particle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row's particle type from its Angstrom exponent."""
    return daily_obs(spark, data_dir).select("src_row", raw_particle_type())


CLASSIFY_PARTICLE_SQL = (
    f"SELECT src_row, {sql.RAW_PARTICLE_TYPE} AS particle_type FROM daily_obs"
)


def unpivot_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the band columns to one row per cell, keeping nulls and sentinel values."""
    return cleaning.nullify_nonfinite(
        bands.unpivot_bands(daily_obs(spark, data_dir), ["src_row"])
    )


UNPIVOT_BANDS_SQL = f"""WITH {sql.READINGS_CTE}
SELECT src_row, band_position, {sql.finite("aod_value")} AS aod_value, wavelength_nm FROM cells"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with a missing AOD value or Angstrom exponent. Zero and negative values are kept."""
    return _load_readings(spark, data_dir, "aod_value", "angstrom_exponent").dropna()


DROP_MISSING_SQL = f"""WITH {sql.READINGS_CTE}
SELECT src_row, wavelength_nm, aod_value, angstrom_exponent
FROM {_USABLE_CELLS} WHERE {sql.is_usable("angstrom_exponent")}"""


def extract_wavelength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each valid reading's wavelength from its band column name."""
    return _load_readings(spark, data_dir)


EXTRACT_WAVELENGTH_SQL = (
    f"WITH {sql.READINGS_CTE} SELECT src_row, wavelength_nm FROM {_USABLE_CELLS}"
)


def classify_spectral_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid reading's wavelength as ultraviolet, visible or near-infrared."""
    return _load_readings(spark, data_dir).withColumn(
        "spectral_band", labels.spectral_band("wavelength_nm")
    )


CLASSIFY_SPECTRAL_BAND_SQL = (
    f"SELECT *, {sql.SPECTRAL_BAND} AS spectral_band FROM ({EXTRACT_WAVELENGTH_SQL})"
)


def classify_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid reading with the aerosol type its wavelength is most sensitive to."""
    return _load_readings(spark, data_dir).withColumn(
        "sensitive_aerosol", labels.sensitive_aerosol("wavelength_nm")
    )


CLASSIFY_SENSITIVITY_SQL = (
    f"SELECT *, {sql.SENSITIVITY} AS sensitive_aerosol FROM ({EXTRACT_WAVELENGTH_SQL})"
)


def sorted_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the distinct dates in ascending order."""
    return number_distinct_values(
        filter_dated_rows(daily_obs(spark, data_dir)), "obs_date", "id_date"
    )


SORTED_SURROGATE_KEY_SQL = f"""WITH {sql.OBS_CTE}
SELECT DISTINCT dense_rank() OVER (ORDER BY obs_date)::INT AS id_date, obs_date FROM obs WHERE obs_date IS NOT NULL"""


def first_seen_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the distinct site names in order of first appearance in the file."""
    site_names_df = (
        daily_obs(spark, data_dir)
        .groupBy("site_name")
        .agg(F.min("src_row").alias("first_row"))
    )
    return add_row_numbers(site_names_df, ["first_row"], "site_no")


FIRST_SEEN_SURROGATE_KEY_SQL = """
SELECT site_name, min(src_row) AS first_row, row_number() OVER (ORDER BY min(src_row)) AS site_no
FROM daily_obs GROUP BY site_name"""


def dense_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to all valid readings, ordered by band and then by source row."""
    wide_df = select_band_columns(spark, data_dir)
    return unpivot_with_ids(wide_df, list(bands.find_bands(wide_df)), "src_row")


DENSE_ROW_ID_SQL = f"""WITH {sql.READINGS_CTE}
SELECT src_row, band_position AS cell_position, aod_value AS cell_value,
    row_number() OVER (ORDER BY band_position, src_row) AS cell_number
FROM {_USABLE_CELLS}"""


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's date dimension key, which is null for dates without readings."""
    return StarBuilder(daily_obs(spark, data_dir)).with_date_key(
        parse_date_lenient(spark, data_dir)
    )


LOOKUP_DATE_KEY_SQL = f"""WITH {sql.READINGS_CTE},
days AS (SELECT DISTINCT obs_date, dense_rank() OVER (ORDER BY obs_date)::INT AS id_date FROM readings)
SELECT src_row, date_text, obs_date, id_date FROM obs LEFT JOIN days USING (obs_date)"""


def lookup_wavelength_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid reading's wavelength dimension key."""
    return StarBuilder(daily_obs(spark, data_dir)).with_wavelength_key(
        _load_readings(spark, data_dir)
    )


LOOKUP_WAVELENGTH_KEY_SQL = f"""WITH {sql.READINGS_CTE},
keys AS (SELECT DISTINCT wavelength_nm, dense_rank() OVER (ORDER BY wavelength_nm)::INT AS id_wavelength FROM readings)
SELECT src_row, wavelength_nm, id_wavelength FROM {_USABLE_CELLS} LEFT JOIN keys USING (wavelength_nm)"""


def lookup_site_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each row to every site with the same name. The key is null if the name has no valid coordinates."""
    raw_df = daily_obs(spark, data_dir)
    return StarBuilder(raw_df).with_site_key(raw_df.select("src_row", "site_name"))


LOOKUP_SITE_KEY_SQL = f"""WITH {sql.SITES_CTE}
SELECT src_row, o.site_name, id_site::BIGINT AS id_site
FROM obs o LEFT JOIN sites s ON o.site_name IS NOT DISTINCT FROM s.site_name"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staged facts to all three dimensions, replacing non-finite values with null."""
    return cleaning.nullify_nonfinite(facts.denormalize(staged_star(spark, data_dir)))


STAR_JOIN_SQL = f"""
SELECT * REPLACE ({sql.map_columns(sql.finite, ["aod_value", "precipitable_water", "angstrom_exponent", "wavelength_nm"])},
    {sql.map_columns(sql.finite, _SITE_COLUMNS[1:])})
FROM staged_facts JOIN staged_wavelengths USING (id_wavelength) JOIN staged_dates USING (id_date)
JOIN staged_sites USING (id_site)"""


def grouped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean AOD of the staged facts by site and wavelength key."""
    grouped = facts.measured(staged_star(spark, data_dir)).groupBy(
        "id_site", "id_wavelength"
    )
    return grouped.agg(F.avg("aod_value").alias("avg_aod"))


GROUPED_MEAN_SQL = """
SELECT id_site, id_wavelength, avg(aod_value) AS avg_aod FROM staged_facts WHERE isfinite(aod_value) GROUP BY ALL"""
