"""Top-N selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group, sorted by ``order_by``.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``n`` rows per group,
    regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def filter_rank_candidates(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tolerance: float,
    tie_break_cols: Sequence[str],
    n: int,
) -> DataFrame:
    """Prefilter groups of any size to the rows that ``rank_lowest`` could select. Scans ``df`` twice."""
    lowest_df = top_n_per_group(
        df.select(*group_cols, score_col), group_cols, [score_col], n
    )
    thresholds_df = materialize(
        lowest_df.groupBy(*group_cols).agg((F.max(score_col) + tolerance).alias("_bar"))
    )
    candidates_df = (
        lookup_join(df, thresholds_df, group_cols)
        .filter(F.col(score_col) <= F.col("_bar"))
        .drop("_bar")
    )
    return top_n_per_group(candidates_df, [*group_cols, score_col], tie_break_cols, n)


def rank_lowest(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tolerance: float,
    tie_break_cols: Sequence[str],
    n: int = 1,
) -> DataFrame:
    """Add ``position``: 1..``n`` for the lowest scores of each group, otherwise null. Intended for small groups.

    Scores within ``tolerance`` of the lowest unranked score are tied, so floating-point error cannot affect the
    order. Ties go to the row with the smallest ``tie_break_cols``, which must be unique.
    """
    group_window = Window.partitionBy(*group_cols)
    tie_break_key = F.struct(*tie_break_cols)
    is_unranked = F.col("position").isNull()
    ranked_df = df.withColumn("position", F.lit(None).cast("int"))
    for position in range(1, n + 1):
        ranked_df = ranked_df.withColumn(
            "_best", F.min(F.when(is_unranked, F.col(score_col))).over(group_window)
        )
        is_tied = is_unranked & (F.col(score_col) - F.col("_best") <= tolerance)
        is_selected = tie_break_key == F.min(F.when(is_tied, tie_break_key)).over(
            group_window
        )
        ranked_df = ranked_df.withColumn(
            "position", F.when(is_selected, position).otherwise(F.col("position"))
        )
    return ranked_df.drop("_best")


def keep_lowest(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tolerance: float,
    tie_break_cols: Sequence[str],
) -> DataFrame:
    """Return the row that ``rank_lowest`` ranks first in each group. Intended for small groups."""
    ranked_df = rank_lowest(df, group_cols, score_col, tolerance, tie_break_cols)
    return ranked_df.filter(F.col("position") == 1).drop("position")
