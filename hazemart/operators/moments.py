"""Two-stage Pearson correlation, for grouping keys that are only available after a join.

Moments are computed per subgroup, such as a site, and then pooled around the mean of the whole group. Unlike
raw sums of squares, this is numerically stable when the variance is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize


def partial_moments(x_col: str, y_col: str) -> list[Column]:
    """Return the partial aggregates of two non-null columns for one subgroup; ``n`` is its row count."""
    moments = [F.count("*").alias("n"), F.covar_pop(x_col, y_col).alias("cov_xy")]
    for axis, name in (("x", x_col), ("y", y_col)):
        moments += [
            F.avg(name).alias(f"mean_{axis}"),
            F.var_pop(name).alias(f"cov_{axis}{axis}"),
            F.min(name).alias(f"min_{axis}"),
            F.max(name).alias(f"max_{axis}"),
        ]
    return moments


def pool_moments(moments_df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    """Add pooled means to ``partial_moments`` rows and group them for ``pooled_correlation``. Null keys are kept."""
    moments_df = materialize(moments_df)
    means_df = moments_df.groupBy(*group_cols).agg(
        *[
            _weighted_mean(F.col(f"mean_{axis}")).alias(f"pooled_{axis}")
            for axis in "xy"
        ]
    )
    return lookup_join(
        moments_df, materialize(means_df), group_cols, null_safe=True
    ).groupBy(*group_cols)


def pooled_correlation() -> Column:
    """Return the correlation across all subgroups of a group, or null if either column is constant."""

    def covariance(a: str, b: str) -> Column:
        between_subgroups = (F.col(f"mean_{a}") - F.col(f"pooled_{a}")) * (
            F.col(f"mean_{b}") - F.col(f"pooled_{b}")
        )
        return _weighted_mean(F.col(f"cov_{a}{b}") + between_subgroups)

    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    stddev_product = F.sqrt(covariance("x", "x")) * F.sqrt(covariance("y", "y"))
    return F.when(both_vary, F.try_divide(covariance("x", "y"), stddev_product))


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("n") * value) / F.sum("n")
