"""Cleaning steps for the raw wide table, and derived views shared by many jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.dates import parse_date
from hazemart.functions.geometry import COORDINATE_COLUMNS
from hazemart.functions.labels import particle_type, wavelength_labels
from hazemart.functions.values import (
    with_pushdown_barrier,
    is_valid_measurement,
    missing_text_to_null,
    missing_to_null,
    usable_or_null,
)
from hazemart.operators.bands import (
    band_pattern,
    nullify_invalid_bands,
    find_bands,
    unpivot_bands,
)
from hazemart.operators.cleaning import filter_valid_positions
from hazemart.scratch import materialize

# The wavelength at which sites are usually compared.
STANDARD_NM = 500
STANDARD_BAND = f"aod_{STANDARD_NM}nm"

# Measured once a day, and repeated on each of that day's readings.
DAILY_MEASURE_COLUMNS = ("precipitable_water", "angstrom_exponent")

# Every load needs the required columns. Optional columns absent from a file are treated as missing values.
REQUIRED_COLUMNS = ("site_name", "date_text", *COORDINATE_COLUMNS)
OPTIONAL_COLUMNS = ("elevation", *DAILY_MEASURE_COLUMNS)


def clean_numeric_columns(*names: str) -> list[Column]:
    """Return the named columns with non-finite values and the missing-value sentinel replaced by null."""
    return [usable_or_null(name).alias(name) for name in names]


def raw_particle_type() -> Column:
    """Derive a raw row's particle type. An infinite exponent is still classified, although it is stored as null."""
    return particle_type(missing_to_null("angstrom_exponent")).alias("particle_type")


def clean_observations(raw: DataFrame) -> DataFrame:
    """Replace sentinels and non-finite numbers with null, and add the parsed date and particle type to every row."""
    return with_obs_date(nullify_invalid_bands(raw)).select(
        "src_row",
        missing_text_to_null("site_name").alias("site_name"),
        "obs_date",
        *find_bands(raw),
        *clean_numeric_columns(*DAILY_MEASURE_COLUMNS),
        raw_particle_type(),
        *clean_numeric_columns(*COORDINATE_COLUMNS, "elevation"),
    )


def unpivot_readings(raw: DataFrame) -> DataFrame:
    """Unpivot to one row per source row and band with a valid value, and add wavelength labels."""
    id_cols = [
        "src_row",
        "site_name",
        parse_date("date_text").alias("obs_date"),
        *clean_numeric_columns(*DAILY_MEASURE_COLUMNS),
    ]
    labels = wavelength_labels("wavelength_nm")
    readings = (
        unpivot_bands(raw, id_cols)
        .filter(is_valid_measurement("aod_value"))
        .withColumns(labels)
    )
    return readings.select(
        "src_row",
        "wavelength_nm",
        "site_name",
        "obs_date",
        *labels,
        "aod_value",
        *DAILY_MEASURE_COLUMNS,
    )


def with_obs_date(raw: DataFrame) -> DataFrame:
    """Add ``obs_date``, parsed from ``date_text``, or null if the date is invalid."""
    return raw.withColumn("obs_date", with_pushdown_barrier(parse_date("date_text")))


def filter_dated_rows(raw: DataFrame) -> DataFrame:
    """Keep rows whose ``date_text`` is a valid date, and add it as ``obs_date``."""
    return with_obs_date(raw).filter(F.col("obs_date").isNotNull())


def filter_named_dated_rows(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-null site name and a valid date, and add ``obs_date``."""
    return filter_dated_rows(raw.filter(F.col("site_name").isNotNull()))


def filter_rows_with_readings(raw: DataFrame) -> DataFrame:
    """Keep dated rows with at least one valid band value, and add ``band_pattern``, a bit string of valid bands."""
    with_pattern = raw.withColumn(
        "band_pattern", with_pushdown_barrier(band_pattern(raw))
    )
    return filter_dated_rows(with_pattern.filter(F.col("band_pattern").contains("1")))


def get_reading_days(raw: DataFrame) -> DataFrame:
    """Return the site and date of every row that has a site name and a reading."""
    return filter_rows_with_readings(raw.filter(F.col("site_name").isNotNull())).select(
        "site_name", "obs_date"
    )


def extract_dimension_members(
    raw: DataFrame, site_cols: Sequence[str], arrival_col: str
) -> DataFrame:
    """Extract the inputs for all dimensions in a single scan of the rows that have a reading.

    The result has three grouping sets: ``obs_date``, ``band_pattern``, and ``site_cols`` with
    ``first_band`` (the position of a row's first reading). Each row has the minimum ``arrival_col`` of its
    group, and null in the columns of the other two grouping sets.
    """
    valid_rows = filter_rows_with_readings(raw).withColumn(
        "first_band", F.instr("band_pattern", "1")
    )
    grouping_sets = [[*site_cols, "first_band"], ["obs_date"], ["band_pattern"]]
    grouped = valid_rows.groupingSets(
        grouping_sets,
        *[name for grouping_set in grouping_sets for name in grouping_set],
    )
    return materialize(grouped.agg(F.min(arrival_col).alias(arrival_col)))


def compute_daily_site_aod(raw: DataFrame, band: str = STANDARD_BAND) -> DataFrame:
    """Compute the mean valid ``aod`` per site and day.

    Each site has at most one row per day regardless of instruments or duplicates, which bounds the size of
    window partitions by site.
    """
    valid_rows = filter_named_dated_rows(raw.filter(is_valid_measurement(band)))
    return valid_rows.groupBy("site_name", "obs_date").agg(F.avg(band).alias("aod"))


def compute_yearly_site_aod(daily: DataFrame) -> DataFrame:
    """Compute the mean of daily AOD per site and year."""
    return daily.groupBy("site_name", F.year("obs_date").alias("year")).agg(
        F.avg("aod").alias("aod")
    )


def get_site_positions(raw: DataFrame) -> DataFrame:
    """Return the first valid position, in source order, for each named site."""
    valid_rows = filter_valid_positions(raw.filter(F.col("site_name").isNotNull()))
    return valid_rows.groupBy("site_name").agg(
        *[F.min_by(name, "src_row").alias(name) for name in COORDINATE_COLUMNS]
    )
