"""Data quality audits of the raw table: rows that a load would fail on, double-count or silently drop."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.dates import (
    parse_date,
    parse_date_strictly,
    parse_time,
    parse_time_strictly,
)
from hazemart.functions.geometry import (
    COORDINATE_COLUMNS,
    is_valid_position,
    is_swapped,
    fix_swapped_coordinates,
)
from hazemart.functions.values import (
    MISSING_CODE,
    is_valid_measurement,
    missing_to_null,
    usable_or_null,
)
from hazemart.operators.bands import find_bands
from hazemart.operators.joins import lookup_join
from hazemart.plans.observations import (
    STANDARD_BAND,
    filter_dated_rows,
    filter_named_dated_rows,
)
from hazemart.scratch import materialize

# Daily averages are stamped with this time.
NOON = "12:00:00"


def audit_time_columns(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per source row and problem with its date, time or day of year. Nulls are not reported.

    With ``strict``, an invalid date or time fails the job instead, and the error message includes the value.
    """
    date = (parse_date_strictly if strict else parse_date)("date_text")
    time = (parse_time_strictly if strict else parse_time)("time_text")
    parsed_df = raw_df.withColumns({"obs_date": date, "time_of_day": time})
    reported_day = F.col("day_of_year")
    is_day_mismatch = (reported_day != MISSING_CODE) & (
        reported_day != F.dayofyear("obs_date")
    )
    problems = {
        "bad_date": F.when(F.col("obs_date").isNull(), F.col("date_text")),
        "bad_time": F.when(F.col("time_of_day").isNull(), F.col("time_text")),
        "not_noon": F.when(F.col("time_of_day") != NOON, F.col("time_text")),
        "wrong_day_of_year": F.when(is_day_mismatch, reported_day.cast("string")),
    }
    return (
        parsed_df.withColumns(problems)
        .unpivot("src_row", list(problems), "problem", "found")
        .dropna(subset="found")
    )


def find_duplicate_observations(raw_df: DataFrame) -> DataFrame:
    """Return each duplicated (site, instrument, day) key, with its number of distinct spectra in ``versions``.

    Duplicates are detected from the keys alone, so spectra are compared only for the few duplicated keys.
    """
    key_cols = ["site_name", "instrument_no", "obs_date"]
    dated_df = filter_dated_rows(raw_df)
    key_counts_df = dated_df.groupBy(key_cols).agg(
        F.count("*").alias("row_count"),
        F.min("src_row").alias("first_row"),
        F.max("src_row").alias("last_row"),
    )
    duplicates_df = materialize(key_counts_df.filter(F.col("row_count") > 1))
    band_cols = [missing_to_null(band).alias(band) for band in find_bands(raw_df)]
    spectra_df = (
        lookup_join(dated_df, duplicates_df, key_cols, null_safe=True)
        .select(*duplicates_df.columns, *band_cols)
        .distinct()
    )
    versions_df = spectra_df.groupBy(duplicates_df.columns).agg(
        F.count("*").alias("versions")
    )
    return versions_df.select(
        *key_cols, "row_count", "versions", "first_row", "last_row"
    )


def audit_site_positions(raw_df: DataFrame) -> DataFrame:
    """Classify each distinct raw site name and position as ``valid``, ``swapped``, ``missing`` or ``out_of_range``."""
    raw_coordinate_cols = [f"raw_{name}" for name in COORDINATE_COLUMNS]
    grouped = raw_df.groupBy(
        "site_name",
        *[usable_or_null(name).alias(f"raw_{name}") for name in COORDINATE_COLUMNS],
    )
    latitude, longitude = fix_swapped_coordinates(*raw_coordinate_cols)
    is_valid = is_valid_position(latitude, longitude)
    status = (
        F.when(latitude.isNull() | longitude.isNull(), "missing")
        .when(~is_valid, "out_of_range")
        .when(is_swapped(*raw_coordinate_cols), "swapped")
        .otherwise("valid")
    )
    return grouped.agg(
        F.min("src_row").alias("first_row"), F.count("*").alias("row_count")
    ).select(
        "first_row",
        "site_name",
        *raw_coordinate_cols,
        status.alias("status"),
        F.when(is_valid, latitude).alias("latitude"),
        F.when(is_valid, longitude).alias("longitude"),
        "row_count",
    )


def find_site_name_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the normalized (trimmed, lower-cased) site names with multiple spellings or valid positions."""
    position_cols = (*COORDINATE_COLUMNS, "elevation")
    named_df = raw_df.filter(F.col("site_name").isNotNull())
    variants_df = named_df.groupBy(
        "site_name", *[missing_to_null(name).alias(name) for name in position_cols]
    ).count()
    normalized_name = F.translate(
        F.trim("site_name"), string.ascii_uppercase, string.ascii_lowercase
    )
    valid_position = F.when(
        is_valid_position(*fix_swapped_coordinates(*COORDINATE_COLUMNS)),
        F.struct(*position_cols),
    )
    per_name_df = variants_df.groupBy(normalized_name.alias("folded_name")).agg(
        F.count_distinct("site_name").alias("spellings"),
        F.count_distinct(valid_position).alias("positions"),
        F.sum("count").alias("row_count"),
    )
    return per_name_df.filter((F.col("spellings") > 1) | (F.col("positions") > 1))


def compute_instrument_biases(
    raw_df: DataFrame, band: str = STANDARD_BAND, min_instruments: int = 3
) -> DataFrame:
    """Compute each instrument's mean and root-mean-square deviation from the median of its site's instruments.

    Rows are first averaged per instrument and day, and medians are computed per site and day, so large sites
    do not cause partition skew. The median is derived from ranks in a sort, which can spill to disk.
    """
    valid_df = filter_named_dated_rows(
        raw_df.filter(is_valid_measurement(band) & F.col("instrument_no").isNotNull())
    )
    daily_means_df = valid_df.groupBy("site_name", "obs_date", "instrument_no").agg(
        F.avg(band).alias("aod")
    )

    rank_window = Window.partitionBy("site_name", "obs_date").orderBy("aod")
    site_day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = daily_means_df.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "n": F.count("*").over(site_day_window),
        }
    )
    is_median_rank = F.abs(2 * F.col("rank") - F.col("n") - 1) <= 1
    deviation = F.col("aod") - F.avg(F.when(is_median_rank, F.col("aod"))).over(
        site_day_window
    )
    deviations_df = ranked_df.filter(F.col("n") >= min_instruments).withColumn(
        "deviation", deviation
    )
    return deviations_df.groupBy("site_name", "instrument_no").agg(
        F.count("*").alias("days"),
        F.avg("deviation").alias("bias"),
        F.sqrt(F.avg(F.col("deviation") ** 2)).alias("rms"),
    )
