"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.schema import Star

# Maps each warehouse table to its staging table.
STAGED_TABLE_NAMES = {
    "dim_wavelength": "staged_wavelengths",
    "dim_date": "staged_dates",
    "dim_site": "staged_sites",
    "fact_aod": "staged_facts",
}

# The observation and feed tables have no fixed schema because their band columns vary.
FIXED_SCHEMAS = {
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "country_shapes": "shape_id bigint, admin_name string, continent string, geojson string",
    "staged_wavelengths": "id_wavelength bigint, wavelength_nm double",
    "staged_dates": "id_date bigint, obs_date date",
    "staged_sites": (
        "id_site bigint, site_name string, latitude double, longitude double, elevation double, "
        "country string, continent string"
    ),
    "staged_facts": (
        "fact_id bigint, id_date bigint, id_wavelength bigint, id_site bigint, aod_value double, "
        "precipitable_water double, angstrom_exponent double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its fixed schema if it has one to avoid a schema inference job."""
    reader = (
        spark.read.schema(FIXED_SCHEMAS[name]) if name in FIXED_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def daily_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw wide table: one row per site, instrument and day, with ``src_row`` as its unique ordering key."""
    return read_table(spark, data_dir, "daily_obs")


def obs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of daily inserts, updates and deletes. Rows that share a ``message_id`` are duplicates."""
    return read_table(spark, data_dir, "obs_feed")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files as raw text, one row per line."""
    return read_table(spark, data_dir, "csv_lines")


def country_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country boundaries, one GeoJSON geometry per row."""
    return read_table(spark, data_dir, "country_shapes")


def staged_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the staged historical data, which is already a star schema but is unvalidated and has no derived labels."""
    return Star(
        **{
            table: read_table(spark, data_dir, staged_name)
            for table, staged_name in STAGED_TABLE_NAMES.items()
        }
    )
