"""Discovery, unpivoting and spectral slope fitting for the ``aod_<n>nm`` band columns of a wide table.

Per-band expressions are built as SQL strings, which takes one JVM call instead of hundreds.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.values import MISSING_CODE, with_pushdown_barrier

_BAND_NAME = re.compile(r"aod_([0-9]+)nm")


def parse_band_wavelengths(columns: Iterable[str]) -> dict[str, int]:
    """Map each distinct band column in ``columns`` to its wavelength in nanometres."""
    return {
        name: int(match[1]) for name in columns if (match := _BAND_NAME.fullmatch(name))
    }


def find_bands(df: DataFrame) -> dict[str, int]:
    """Map each band column to its wavelength in nanometres, in schema order. Raise if there are none."""
    bands = parse_band_wavelengths(df.columns)
    if not bands:
        raise ValueError("The input has no band column (aod_<n>nm)")
    return bands


def nullify_invalid_bands(df: DataFrame) -> DataFrame:
    """Replace non-finite band values and the missing-value code with null."""
    return df.withColumns(
        {
            band: F.expr(f"if({_is_valid_sql(band)}, {band}, NULL)")
            for band in find_bands(df)
        }
    )


def band_pattern(df: DataFrame) -> Column:
    """Return a bit string with one digit per band, in schema order: 1 if the value is valid, else 0."""
    digits = [f"if({_is_valid_sql(band)}, '1', '0')" for band in find_bands(df)]
    return F.expr(f"concat({', '.join(digits)})")


def decode_band_patterns(patterns_df: DataFrame, bands: Mapping[str, int]) -> DataFrame:
    """Return the distinct ``wavelength_nm`` values flagged as valid in any row's ``band_pattern``."""
    digits = F.posexplode(F.split("band_pattern", "")).alias("position", "digit")
    valid_df = (
        patterns_df.select("band_pattern")
        .distinct()
        .select(digits)
        .filter(F.col("digit") == "1")
    )
    return valid_df.select(
        band_wavelength(bands, F.col("position")).alias("wavelength_nm")
    ).distinct()


def first_positive_band(bands: Mapping[str, int]) -> Column:
    """Return a struct of the wavelength ``nm`` and value ``aod`` of a row's first finite, positive band."""
    candidates = [
        f"if({_is_positive_sql(band)}, struct({nm} AS nm, {band} AS aod), NULL), "
        for band, nm in bands.items()
    ]
    return F.expr(
        f"coalesce({''.join(candidates)}CAST(NULL AS struct<nm: int, aod: double>))"
    )


def weighted_sum(weights: Mapping[str, float], power: int) -> Column:
    """Sum ``weight * value ** power`` over a row's valid bands. ``power`` must be 0 or 1."""
    terms = [
        f"if({_is_valid_sql(band)}, {weight!r}D * {band if power else 1}, 0D)"
        for band, weight in weights.items()
    ]
    return F.expr(" + ".join(terms))


def band_wavelength(bands: Mapping[str, int], position: Column) -> Column:
    """Return the wavelength of the band at the zero-based ``position``."""
    return F.expr(
        f"array({', '.join(f'{wavelength}D' for wavelength in bands.values())})"
    )[position]


def unpivot_bands(df: DataFrame, id_cols: Sequence[Column | str]) -> DataFrame:
    """Unpivot the bands into ``band_position``, ``aod_value`` and ``wavelength_nm``, keeping null values.

    The ``id_cols`` expressions are evaluated once per input row, not once per band.
    """
    bands = find_bands(df)
    wide_df = df.select(*id_cols, F.array(*bands).alias("_cells"))
    long_df = wide_df.select(
        "*", F.posexplode("_cells").alias("band_position", "aod_value")
    ).drop("_cells")
    return long_df.withColumn(
        "wavelength_nm", band_wavelength(bands, F.col("band_position"))
    )


def add_fitted_exponent(
    df: DataFrame, bands: Mapping[str, int], exponent_col: str, count_col: str
) -> DataFrame:
    """Add the Angstrom exponent fitted to each row's positive values in ``bands``, and the number of values used.

    The exponent is the negated least-squares slope of ln(AOD) on ln(wavelength), or null with fewer than
    two values. The sums are computed across columns within each row, so no shuffle is needed.
    """
    if not bands:
        return df.withColumns(
            {exponent_col: F.lit(None).cast("double"), count_col: F.lit(0)}
        )
    mean_log_nm = sum(map(math.log, bands.values())) / len(bands)
    centred_log_nm = {
        f"_ln_{band}": math.log(wavelength) - mean_log_nm
        for band, wavelength in bands.items()
    }
    df = df.withColumns(
        {
            f"_ln_{band}": F.expr(f"if({_is_positive_sql(band)}, ln({band}), NULL)")
            for band in bands
        }
    )
    sum_templates = {
        count_col: "1",
        "_x": "{x}",
        "_y": "{y}",
        "_xx": "{x} * {x}",
        "_xy": "{x} * {y}",
    }
    for name, template in sum_templates.items():
        terms = (
            f"nvl2({y}, {template.format(x=f'({x!r}D)', y=y)}, 0)"
            for y, x in centred_log_nm.items()
        )
        df = df.withColumn(name, with_pushdown_barrier(F.expr(" + ".join(terms))))
    n, x, y, xx, xy = map(F.col, sum_templates)
    exponent = F.when(n >= 2, F.try_divide(x * y - n * xy, n * xx - x * x))
    return df.withColumn(exponent_col, exponent).drop(
        *centred_log_nm, *sum_templates.keys() - {count_col}
    )


def _is_valid_sql(band: str) -> str:
    return f"({band} != {MISSING_CODE} AND abs({band}) < double('inf'))"


def _is_positive_sql(band: str) -> str:
    return f"({band} > 0 AND {band} < double('inf'))"
