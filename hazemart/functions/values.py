"""Helpers for missing-value handling, numeric validation and number parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that instruments write for a missing value, in numeric and string form.
MISSING_CODE = -999
MISSING_CODE_STRINGS = ("-999", "-999.0")

# CSV field values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan")

_NUMBER_PATTERN = r"\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:infinity|inf)) *+\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, escaping dots and backticks. Return a Column unchanged."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream operators do not recompute it.

    Spark pushes a filter below the projection it depends on by inlining the expression, but it cannot
    push one below a generator. Operators after a generator also get their own generated method, which
    keeps the code for dozens of band columns small enough for the JVM to compile.
    """
    return F.explode(F.array(value))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null.

    Spark orders NaN above infinity. ``abs`` also prevents pushdown of the negated predicate to Parquet,
    whose statistics ignore NaN and would let a scan skip those rows.
    """
    return F.abs(column(value)) < math.inf


def is_valid_measurement(value: Column | str) -> Column:
    """Check that a value is finite and not the missing-value sentinel."""
    value = column(value)
    return (value != MISSING_CODE) & is_finite(value)


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and greater than zero, so that its logarithm is defined."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    value = column(value)
    return F.when(is_finite(value), value)


def usable_or_null(value: Column | str) -> Column:
    """Replace NaN, infinities and the missing-value sentinel with null."""
    value = column(value)
    return F.when(is_valid_measurement(value), value)


def missing_to_null(value: Column | str) -> Column:
    """Replace NaN and the missing-value sentinel with null, preserving infinities."""
    value = column(value)
    return F.when((value != MISSING_CODE) & ~F.isnan(value), value)


def missing_text_to_null(text: Column | str) -> Column:
    """Replace the string forms of the missing-value sentinel with null."""
    text = column(text)
    return F.when(~text.isin(*MISSING_CODE_STRINGS), text)


def marker_to_null(text: Column | str) -> Column:
    """Replace a CSV field that matches one of ``MISSING_MARKERS`` with null."""
    text = column(text)
    return F.when(~text.isin(*MISSING_MARKERS), text)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal or infinity as a double, else null. A plain cast would also accept ``1d`` and ``0x1p3``."""
    text = column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.cast("double"))
