"""Impute AOD at 500 nm from three other bands, for instruments and days where it is missing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.values import (
    with_pushdown_barrier,
    finite_or_null,
    is_valid_measurement,
    usable_or_null,
)
from hazemart.models.fitting import fit_least_squares, fold
from hazemart.plans.observations import filter_dated_rows

# Relative position of 500 nm between 440 and 675 nm on a log scale.
_INTERPOLATION_WEIGHT = math.log(500 / 440) / math.log(675 / 440)

# Errors grow with aerosol load but never fall below the instrument noise, given here in AOD.
_NOISE_FLOOR = 0.01
_REWEIGHTING_ITERATIONS = 2


def impute_standard_band(raw: DataFrame) -> DataFrame:
    """Return the fold and the actual and predicted 500 nm AOD for each dated row with valid 440, 675 and 870 nm values.

    The baseline is a power-law interpolation between the two adjacent bands, and a fitted linear correction accounts
    for spectral curvature. Iteratively reweighted least squares (IRLS) approximates a least absolute error fit, which
    makes the model robust to outliers.
    """
    blue, red, infrared = band_cols = [F.col(f"aod_{nm}nm") for nm in (440, 675, 870)]
    df = filter_dated_rows(
        raw.filter(
            is_valid_measurement(blue)
            & is_valid_measurement(red)
            & is_valid_measurement(infrared)
        )
    )
    power_law = F.when(
        (blue > 0) & (red > 0),
        blue ** (1 - _INTERPOLATION_WEIGHT) * red**_INTERPOLATION_WEIGHT,
    )
    linear_fallback = blue * (1 - _INTERPOLATION_WEIGHT) + red * _INTERPOLATION_WEIGHT
    df = df.withColumn(
        "start", with_pushdown_barrier(power_law.otherwise(linear_fallback))
    )
    df = df.withColumn("actual", usable_or_null("aod_500nm")).withColumn(
        "fold", fold("actual")
    )

    train_df = df.filter(F.col("fold") == "train")
    actual = F.col("actual")
    baseline = predicted = F.col("start")
    for _ in range(_REWEIGHTING_ITERATIONS):
        weight = 1 / (F.abs(actual - predicted) + _NOISE_FLOOR)
        predicted = baseline + fit_least_squares(
            train_df, [F.lit(1.0), baseline, *band_cols], actual - baseline, weight
        )
    return df.select(
        "src_row",
        "fold",
        "actual",
        F.coalesce(finite_or_null(predicted), baseline).alias("predicted"),
    )
