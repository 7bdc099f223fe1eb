"""Data profiling for the raw table, before any cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from hazemart.functions.dates import parse_time
from hazemart.functions.values import (
    MISSING_CODE,
    MISSING_CODE_STRINGS,
    column,
    is_valid_measurement,
)
from hazemart.operators.bands import find_bands, unpivot_bands
from hazemart.operators.cleaning import nullify_nonfinite, select_existing_columns
from hazemart.operators.numbering import add_row_numbers
from hazemart.sources.releases import TableSet

# Representative columns from each column group, used for row previews.
PREVIEW_COLUMNS = (
    "src_row",
    "site_name",
    "date_text",
    "time_text",
    "instrument_no",
    "quality_level",
    "aod_500nm",
    "n_aod_500nm",
    "angstrom_exponent",
    "precipitable_water",
    "latitude",
    "longitude",
    "elevation",
)
VALUE_COUNT_COLUMNS = ("site_name", "time_text", "quality_level")


def write_profile(raw: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return the profile tables ``columns``, ``value_counts`` and ``preview``."""
    tables = {
        "columns": column_profile(raw),
        "value_counts": value_counts(raw),
        "preview": head_and_tail(raw),
    }
    return TableSet(raw.sparkSession, target_dir).publish(tables)


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of null, NaN, sentinel and present values, for any schema."""
    cell = F.col("cell")
    missing_checks = {
        "null_count": cell.isNull(),
        "nan_count": cell.isNaN(),
        "sentinel_count": cell == MISSING_CODE,
    }
    encoded_values = F.array(
        *[_as_number(field.name, field.dataType) for field in df.schema]
    )
    counts = (
        df.select(F.posexplode(encoded_values).alias("index", "cell"))
        .groupBy("index")
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in missing_checks.items()
            ],
        )
        .withColumn(
            "present_count", F.col("row_count") - sum(map(F.col, missing_checks))
        )
    )
    names, types = map(list, zip(*df.dtypes))
    index = F.col("id").cast("int")
    column_metadata = df.sparkSession.range(len(names), numPartitions=1).select(
        index.alias("index"),
        F.lit(names)[index].alias("column_name"),
        (index + 1).alias("position"),
        F.lit(len(names)).alias("column_count"),
        F.lit(types)[index].alias("data_type"),
    )
    return column_metadata.join(counts, "index", "left").drop("index").fillna(0)


def value_counts(
    raw: DataFrame, names: Sequence[str] = VALUE_COUNT_COLUMNS
) -> DataFrame:
    """Count rows per non-null value of each named column that exists, ranked by descending frequency.

    Times are counted twice: as raw strings, and as ``time_of_day`` with valid times normalized to one format.
    """
    string_cols = [column(name).cast("string") for name in names if name in raw.columns]
    raw_counts = (
        raw.select(string_cols)
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    parsed_time = F.when(F.col("column_name") == "time_text", parse_time("value"))
    stacked_values = F.stack(
        F.lit(2), "column_name", "value", F.lit("time_of_day"), parsed_time
    )
    counts = (
        raw_counts.select("count", stacked_values.alias("column_name", "value"))
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("row_count"))
    )
    return add_row_numbers(
        counts, [F.desc("row_count"), "value"], "position", within=["column_name"]
    )


def preview(raw: DataFrame) -> DataFrame:
    """Select the preview columns, replacing only NaN and infinities with null."""
    return nullify_nonfinite(select_existing_columns(raw, PREVIEW_COLUMNS))


def site_rows(raw: DataFrame, site_name: str) -> DataFrame:
    """Preview the rows that exactly match ``site_name``. The filter is pushed down to the file scan."""
    return preview(raw.filter(F.col("site_name") == site_name))


def head(raw: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in file order, with all columns."""
    return raw.orderBy("src_row").limit(count)


def tail(raw: DataFrame, count: int = 5) -> DataFrame:
    """Return the last ``count`` rows in file order, with all columns."""
    return raw.orderBy(F.desc("src_row")).limit(count).orderBy("src_row")


def head_and_tail(raw: DataFrame, count: int = 5) -> DataFrame:
    """Preview the first and last ``count`` rows, numbering each side from 1 in file order."""
    head_rows = head(preview(raw), count)
    tail_rows = tail(preview(raw), count)
    combined = head_rows.withColumn("side", F.lit("head")).union(
        tail_rows.withColumn("side", F.lit("tail"))
    )
    position = F.row_number().over(Window.partitionBy("side").orderBy("src_row"))
    return combined.select("side", position.alias("position"), *head_rows.columns)


def count_measurements(raw: DataFrame) -> DataFrame:
    """Count readings and underlying measurements per site and wavelength, with their share of the site's rows."""
    count_cols = [f"n_{band}" for band in find_bands(raw)]
    counts = F.array(
        *[name if name in raw.columns else F.lit(0) for name in count_cols]
    )
    unpivoted = unpivot_bands(raw, ["site_name", counts.alias("counts")]).withColumn(
        "usable", is_valid_measurement("aod_value")
    )
    is_valid = F.col("usable")
    position = F.col("band_position")
    measurement_count = F.greatest(
        F.when(is_valid, F.col("counts")[position]), F.lit(0)
    )
    # Keep invalid values for the first band only, so that its count equals the site's total row count.
    per_band = unpivoted.filter(is_valid | (position == 0)).groupBy(
        "site_name", "wavelength_nm"
    )
    per_band = per_band.agg(
        F.count("*").alias("cells"),
        F.count_if(is_valid).alias("readings"),
        F.sum(measurement_count).alias("measurements"),
        F.max(measurement_count).alias("max_measurements"),
    )
    share = F.col("readings") / F.max("cells").over(Window.partitionBy("site_name"))
    return per_band.select(
        "site_name",
        "wavelength_nm",
        "readings",
        share.alias("share"),
        "measurements",
        "max_measurements",
    ).filter(F.col("readings") > 0)


def _as_number(name: str, data_type: DataType) -> Column:
    """Encode a column of any type as a double, preserving which values are null, NaN or the sentinel."""
    value = column(name)
    if isinstance(data_type, NumericType):
        return value.cast("double")
    is_sentinel = (
        value.isin(*MISSING_CODE_STRINGS)
        if isinstance(data_type, StringType)
        else F.lit(False)
    )
    return F.when(is_sentinel, float(MISSING_CODE)).when(value.isNotNull(), 0.0)
