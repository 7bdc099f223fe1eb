"""Split the wide table into families of related columns, each narrow enough to inspect and share on its own."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.geometry import COORDINATE_COLUMNS
from hazemart.functions.values import column
from hazemart.operators.cleaning import nullify_nonfinite
from hazemart.plans.profiling import head, tail
from hazemart.sources.releases import TableSet

# Maps each family to a predicate on column names.
COLUMN_FAMILIES = {
    "metadata": lambda name: name in ("site_name", "instrument_no"),
    "time": lambda name: name in ("date_text", "time_text", "day_of_year"),
    "position": lambda name: name in (*COORDINATE_COLUMNS, "elevation"),
    "counts": lambda name: name.startswith("n_"),
    "aod": lambda name: name.startswith("aod_"),
    "angstrom": lambda name: name.startswith("angstrom_exponent"),
    "water": lambda name: name == "precipitable_water",
    "quality": lambda name: name == "quality_level",
}

# Source column types for each array column built by ``union_family_tables``. The last is the array's element type.
_ARRAY_COLUMN_TYPES = {
    "texts": ("string",),
    "integers": ("int", "bigint"),
    "doubles": ("double",),
}


def select_family_table(raw_df: DataFrame, family: str) -> DataFrame:
    """Select ``src_row`` and all columns of one family, unchanged and in schema order."""
    return raw_df.select(
        "src_row", *map(column, filter(COLUMN_FAMILIES[family], raw_df.columns))
    )


def write_family_tables(raw_df: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return one table per family, its ``<family>_head`` preview, and the wide table's ``tail``."""
    tables = {family: select_family_table(raw_df, family) for family in COLUMN_FAMILIES}
    previews = {f"{family}_head": head(df) for family, df in tables.items()}
    return TableSet(raw_df.sparkSession, target_dir).publish(
        {**tables, **previews, "tail": tail(raw_df)}
    )


def union_family_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the family tables, packing each row's values into one array per type. NaN and infinities become null."""

    def pack_columns(family: str) -> DataFrame:
        df = nullify_nonfinite(tables[family])
        column_types = df.drop("src_row").dtypes
        array_cols = [
            F.array(*[column(name) for name, dtype in column_types if dtype in dtypes])
            .cast(f"array<{dtypes[-1]}>")
            .alias(array_name)
            for array_name, dtypes in _ARRAY_COLUMN_TYPES.items()
        ]
        return df.select(
            F.lit(family).alias("family"),
            "src_row",
            F.lit(len(column_types)).alias("column_count"),
            *array_cols,
        )

    return reduce(DataFrame.union, map(pack_columns, COLUMN_FAMILIES))
