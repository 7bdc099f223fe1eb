"""Queries for profiling incoming CSV files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans.deliveries import CsvBatch
from hazemart.queries import sql_parts as sql
from hazemart.sources.tables import csv_lines

_NUMERIC_HEADERS = {
    "latitude": "Site_Latitude(Degrees)",
    "longitude": "Site_Longitude(Degrees)",
    "elevation": "Site_Elevation(m)",
    "precipitable_water": "Precipitable_Water(cm)",
    "angstrom_exponent": "440-870_Angstrom_Exponent",
}


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's band columns, missing required columns and malformed line count."""
    return CsvBatch(csv_lines(spark, data_dir)).header_audit()


CSV_HEADER_AUDIT_SQL = f"""WITH {sql.CSV_CTE}
SELECT file_id, len(f.names)::INT AS column_count, coalesce(array_to_string(f.bands, ','), '') AS band_columns,
    coalesce(array_to_string(f.lacking, ','), '') AS lacking, len(f.bands) > 0 AND len(f.lacking) = 0 AS loadable,
    count(line_no) AS data_lines, count(*) FILTER (malformed) AS malformed_lines
FROM files f LEFT JOIN records USING (file_id) GROUP BY ALL"""


def csv_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable, sentinel, infinite and valid value counts, and the valid range, per numeric column."""
    return CsvBatch(csv_lines(spark, data_dir)).coercion_report()


CSV_COERCION_REPORT_SQL = f"""WITH {sql.CSV_CTE},
cells AS (
    SELECT column_name, line_no, texts[list_position(names, column_name)] AS cell, {sql.number("cell")} AS value
    FROM (SELECT DISTINCT file_id, unnest(names) AS column_name FROM files)
    LEFT JOIN (FROM records WHERE NOT malformed) USING (file_id)
    WHERE regexp_full_match(column_name, 'AOD_[0-9]+nm') OR column_name IN {tuple(_NUMERIC_HEADERS.values())})
SELECT column_name, count(line_no) - count(cell) AS missing_cells, count(cell) - count(value) AS junk_cells,
    count(*) FILTER (value = -999) AS sentinel_cells, count(*) FILTER (isinf(value)) AS infinite_cells,
    count({sql.usable("value")}) AS valid_cells,
    min({sql.usable("value")}) AS min_value, max({sql.usable("value")}) AS max_value
FROM cells GROUP BY ALL"""


def column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file's columns into profiling families by name and count their non-null values."""
    return CsvBatch(csv_lines(spark, data_dir)).column_families()


COLUMN_FAMILIES_SQL = f"""WITH {sql.CSV_CTE},
filled AS (
    SELECT file_id, position, name, count(texts[position]) AS filled_cells
    FROM (SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS name FROM files)
    LEFT JOIN records USING (file_id) GROUP BY ALL),
sorted AS (
    SELECT *, contains(name, 'N') AND NOT contains(name, 'NETWORK') AS is_count, list_distinct([
        CASE WHEN contains(name, 'NETWORK') THEN 'metadata' END,
        CASE WHEN contains(name, 'Time') OR name IN ('Date(dd:mm:yyyy)', 'Day_of_Year') THEN 'time' END,
        CASE WHEN name IN {tuple(_NUMERIC_HEADERS.values())[:3]} THEN 'position' END,
        CASE WHEN is_count THEN 'counts' END,
        CASE WHEN contains(name, 'AOD') AND NOT contains(name, 'N[AOD') THEN 'aod' END,
        CASE WHEN contains(name, 'Angstrom_Exponent') AND NOT is_count THEN 'angstrom' END,
        CASE WHEN contains(name, 'Precipitable_Water') AND NOT contains(name, 'N[P') THEN 'water' END,
        CASE WHEN contains(name, 'Data_Quality_Level') THEN 'quality' END]) AS families
    FROM filled)
SELECT file_id, position, unnest(if(len(families) > 0, families, ['other'])) AS family, name AS column_name,
    filled_cells
FROM sorted"""


def select_column_family(
    spark: SparkSession, data_dir: str, family: str = "aod"
) -> DataFrame:
    """Return the non-null values of one profiling family in long format, using each file's own columns."""
    return CsvBatch(csv_lines(spark, data_dir)).family_cells(family)


SELECT_COLUMN_FAMILY_SQL = f"""WITH {sql.CSV_CTE}
SELECT file_id, line_no, column_name, texts[list_position(names, column_name)] AS text
FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM records)
WHERE contains(column_name, 'AOD') AND NOT contains(column_name, 'N[AOD') AND text IS NOT NULL"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's coordinates and daily measures as raw strings, under their warehouse column names."""
    return CsvBatch(csv_lines(spark, data_dir)).scan(
        texts=list(_NUMERIC_HEADERS), numbers=[]
    )


RENAME_COLUMNS_SQL = f"""WITH {sql.CSV_CTE}
SELECT file_id, line_no, malformed, {sql.map_columns(lambda name: sql.field(_NUMERIC_HEADERS[name]), _NUMERIC_HEADERS)}
FROM records"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line's coordinates and daily measures to numbers; unparseable and non-finite values become null."""
    return CsvBatch(csv_lines(spark, data_dir)).scan(
        texts=[], numbers=list(_NUMERIC_HEADERS)
    )


COERCE_NUMERIC_SQL = f"""
SELECT * REPLACE ({sql.map_columns(lambda name: sql.finite(sql.number(name)), _NUMERIC_HEADERS)}) FROM ({RENAME_COLUMNS_SQL})"""
