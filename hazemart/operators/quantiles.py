"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module uses a histogram to
find the narrow value range containing each target rank, and sorts only that range. Every pass is a count that
is partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

# A value is an outlier only if it exceeds a fence by more than this, which absorbs floating-point error.
FENCE_TOLERANCE = 1e-9

_BINS_PER_DOUBLING = 32
_BINS_PER_RANGE = 16384
_MAX_SORT_ROWS = 2_000_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_sort_rows: int = _MAX_SORT_ROWS,
) -> DataFrame:
    """Return the count ``n`` and one column per named quantile for each group. ``value_col`` must be finite.

    Quantile p is linearly interpolated at position p*(n-1) of the sorted values. ``df`` is scanned twice, and
    once more whenever a range still contains over ``max_sort_rows`` rows and has to be subdivided.
    """
    values_df = df.select(*group_cols, F.col(value_col).alias("_value"))
    ranges_df = materialize(
        _find_initial_ranges(values_df, group_cols, quantiles.values())
    )
    needs_split = (F.col("_size") > max_sort_rows) & (F.col("_low") < F.col("_high"))
    while not ranges_df.filter(needs_split).isEmpty():
        ranges_df = materialize(
            _narrow_ranges(values_df, ranges_df, group_cols, _linear_bin())
        )
    rank_values_df = _narrow_ranges(values_df, ranges_df, group_cols, F.col("_value"))

    def interpolate(probability: float) -> Column:
        position = _quantile_position(probability)
        lower, upper = (
            F.max(F.when(F.col("_rank") == round_fn(position), F.col("_low")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper / 2 - lower / 2) * (position - F.floor(position)) * 2

    return rank_values_df.groupBy(*group_cols, "n").agg(
        *[interpolate(p).alias(name) for name, p in quantiles.items()]
    )


def tukey_fences() -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, computed from the ``q1`` and ``q3`` columns."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def _quantile_position(probability: float) -> Column:
    return (F.col("n") - 1) * float(probability)


def _find_initial_ranges(
    values_df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """For each group and target ``_rank``, return the value range containing it and its offset in that range."""
    bins_df = _build_histogram(values_df, group_cols, _logarithmic_bin())
    bins_df = bins_df.withColumn(
        "n", F.sum("_size").over(Window.partitionBy(*group_cols))
    )
    ranks = F.array(
        *[
            round_fn(_quantile_position(p))
            for p in probabilities
            for round_fn in (F.floor, F.ceil)
        ]
    )
    targets_df = bins_df.withColumn("_rank", F.explode(ranks)).withColumn(
        "_skip", F.col("_rank")
    )
    return _select_rank_bin(targets_df).distinct()


def _narrow_ranges(
    values_df: DataFrame,
    ranges_df: DataFrame,
    group_cols: Sequence[str],
    bin_expr: Column,
) -> DataFrame:
    """Split each range into bins and keep the bin that contains the target rank."""
    in_range_df = lookup_join(values_df, ranges_df, group_cols, null_safe=True).filter(
        F.col("_value").between(F.col("_low"), F.col("_high"))
    )
    return _select_rank_bin(
        _build_histogram(in_range_df, [*group_cols, "n", "_rank", "_skip"], bin_expr)
    )


def _build_histogram(
    values_df: DataFrame, group_cols: Sequence[str], bin_expr: Column
) -> DataFrame:
    bins_df = values_df.groupBy(*group_cols, bin_expr.alias("_bin")).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bins_df.withColumn(
        "_before", F.sum("_size").over(cumulative_window) - F.col("_size")
    ).drop("_bin")


def _select_rank_bin(bins_df: DataFrame) -> DataFrame:
    offsets_df = bins_df.withColumn("_skip", F.col("_skip") - F.col("_before")).drop(
        "_before"
    )
    return offsets_df.filter((F.col("_skip") >= 0) & (F.col("_skip") < F.col("_size")))


def _logarithmic_bin() -> Column:
    """Return a data-independent log-scale bin index. Fewer than 140,000 bins cover all doubles."""
    value = F.col("_value")
    shifted_log2 = F.log2(F.abs(value)) + 1075
    return F.coalesce(
        F.signum(value) * F.floor(shifted_log2 * _BINS_PER_DOUBLING), F.lit(0.0)
    )


def _linear_bin() -> Column:
    normalized_value = F.try_divide(
        F.col("_value") - F.col("_low"), F.col("_high") - F.col("_low")
    )
    return F.floor(normalized_value * _BINS_PER_RANGE)
