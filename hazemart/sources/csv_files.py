"""CSV I/O for lossless exports of the wide table and for directories of deliveries with differing schemas."""

import csv
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazemart.files import Location
from hazemart.functions.values import column
from hazemart.operators.joins import lookup_join
from hazemart.operators.numbering import add_exclusive_cumsum
from hazemart.scratch import materialize
from hazemart.sources.headers import (
    DEFAULT_NETWORK,
    SITE_SUFFIX,
    UNKNOWN_COLUMN_PREFIX,
    column_to_header,
    header_to_column,
)

_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a nullValue that never occurs, an unquoted empty field is still null but a quoted one is an empty string.
_LOSSLESS_READ_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\0\0",
    "mode": "FAILFAST",
}

# Exported strings may contain line breaks, so files are not splittable. This limits each file to about 100 MB.
ROWS_PER_FILE = 250_000

_TEXT_COLUMNS = ("site_name", "date_text", "time_text", "quality_level", "remarks")


def write_observation_csv(
    observations_df: DataFrame, path: str, network: str = DEFAULT_NETWORK
) -> None:
    """Write a wide table to a new directory using the network's CSV headers. ``read_export`` reads it back."""
    renamed_df = observations_df.toDF(
        *[column_to_header(name, network) for name in observations_df.columns]
    )
    renamed_df.write.options(
        **_CSV_DIALECT_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_export(
    spark: SparkSession,
    path: str,
    network: str | None = None,
    select: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read files written by ``write_observation_csv`` back into the original table, parsing them only once.

    Types are derived from column names, not inferred. Strings are preserved, including line breaks and markers
    such as ``NA``, and malformed records fail the job. If there is no ``Source_Row`` column, ``src_row`` is
    generated in file order. ``select`` is an optional column projection.
    """
    first_line = spark.read.text(path).first()
    if first_line is None:
        raise ValueError(f"{path} has no header line")
    headers = next(csv.reader([first_line.value]))
    prefixes = (
        header.removesuffix(SITE_SUFFIX)
        for header in headers
        if header.endswith(SITE_SUFFIX)
    )
    network = network or next(prefixes, DEFAULT_NETWORK)
    column_names = [header_to_column(header, network) for header in headers]

    schema = StructType()
    for header, name in zip(headers, column_names):
        schema.add(header, get_column_type(name))
    scan_df = spark.read.options(
        **_CSV_DIALECT_OPTIONS, **_LOSSLESS_READ_OPTIONS, enforceSchema=False
    ).csv(path, schema)
    records_df = scan_df.select(
        [column(header).alias(name) for header, name in zip(headers, column_names)]
    )
    records_df = select(records_df) if select else records_df
    if "src_row" in records_df.columns:
        return materialize(records_df)
    return _add_row_numbers_in_file_order(records_df, "src_row").select(
        "src_row", *map(column, records_df.columns)
    )


def read_delivery_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a file or a directory of deliveries as ``file_id`` (the delivery name), ``line_no`` and ``line_text``.

    A delivery is a single file, or a subdirectory whose files are concatenated in name order. Large files are
    read in parallel splits. By default, any standard line separator is accepted.
    """
    root_depth = Location(spark, path).depth()

    def get_delivery_key(uri: Column) -> dict[str, Column]:
        path_segments = F.split(F.regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""), "/")
        delivery_name = F.coalesce(
            F.get(path_segments, root_depth), F.element_at(path_segments, -1)
        )
        return {
            "file_id": F.url_decode(F.replace(delivery_name, F.lit("+"), F.lit("%2B")))
        }

    scan_df = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    lines_df = _add_row_numbers_in_file_order(scan_df, "line_no", get_delivery_key)
    return lines_df.select("file_id", "line_no", F.col("value").alias("line_text"))


def get_column_type(name: str) -> str:
    """Return a table column's Spark SQL type based on its name."""
    if name in _TEXT_COLUMNS or name.startswith(UNKNOWN_COLUMN_PREFIX):
        return "string"
    if name in ("src_row", "instrument_no"):
        return "long"
    return "integer" if name == "day_of_year" or name.startswith("n_") else "double"


def _add_row_numbers_in_file_order(
    scan_df: DataFrame,
    output_col: str,
    get_group_key: Callable[[Column], dict[str, Column]] = lambda uri: {},
) -> DataFrame:
    """Add 1-based row numbers within each group of files, ordered by file name and then position in the file.

    Records get monotonically increasing IDs within each split, and a small per-split aggregate provides the
    offsets. The IDs depend on how the scan is partitioned, so the records are materialized before counting.
    """
    split_cols = ["_file", "_split"]
    indexed_df = materialize(
        scan_df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    group_key = get_group_key(F.col("_file"))
    splits_df = indexed_df.groupBy(split_cols).agg(
        F.min("_id").alias("_first"), F.count("*").alias("_size")
    )
    order_by = [natural_sort_key(F.col("_file")), *split_cols]
    splits_df = add_exclusive_cumsum(
        splits_df.withColumns(group_key),
        order_by,
        F.col("_size"),
        "_before",
        within=list(group_key),
    )
    offsets_df = materialize(
        splits_df.select(
            *split_cols,
            *group_key,
            (F.col("_before") - F.col("_first") + 1).alias("_shift"),
        )
    )
    numbered_df = lookup_join(indexed_df, offsets_df, split_cols).withColumn(
        output_col, F.col("_id") + F.col("_shift")
    )
    return numbered_df.drop(*split_cols, "_id", "_shift")


def natural_sort_key(name: Column) -> Column:
    """Return a sort key that orders part-9 before part-10 by zero-padding every number to 20 digits."""
    return F.regexp_replace(
        F.regexp_replace(name, "[0-9]+", "0" * 20 + "$0"), "0+([0-9]{20,})", "$1"
    )
