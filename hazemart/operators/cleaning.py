"""Row-level cleaning transformations for DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from hazemart.functions.geometry import (
    COORDINATE_COLUMNS,
    is_valid_position,
    fix_swapped_coordinates,
)
from hazemart.functions.values import (
    column,
    finite_or_null,
    missing_text_to_null,
    missing_to_null,
    parse_number,
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"The input lacks required columns: {', '.join(missing_cols)}")


def add_missing_columns(
    df: DataFrame, columns: Iterable[str], data_type: str
) -> DataFrame:
    """Add any missing ``columns`` as nulls of type ``data_type``."""
    return df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name in columns
            if name not in df.columns
        }
    )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.select([column(name) for name in columns if name in df.columns])


def nullify_missing_codes(df: DataFrame) -> DataFrame:
    """Replace the missing-value code and NaN with null in all numeric and string columns."""
    replacements = {}
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            replacements[field.name] = missing_to_null(field.name)
        elif isinstance(field.dataType, StringType):
            replacements[field.name] = missing_text_to_null(field.name)
    return df.withColumns(replacements)


def nullify_nonfinite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def coerce_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given string columns to double, skipping missing columns. Unparseable values become null."""
    return df.withColumns(
        {name: parse_number(name) for name in columns if name in df.columns}
    )


def fix_swapped_positions(df: DataFrame) -> DataFrame:
    """Correct rows whose ``latitude`` and ``longitude`` are swapped."""
    return df.withColumns(
        dict(zip(COORDINATE_COLUMNS, fix_swapped_coordinates(*COORDINATE_COLUMNS)))
    )


def filter_valid_positions(df: DataFrame) -> DataFrame:
    """Correct swapped coordinates, then keep only rows with a valid latitude and longitude."""
    return fix_swapped_positions(df).filter(is_valid_position(*COORDINATE_COLUMNS))
