"""Detection of runs of consecutive calendar days (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_consecutive_runs(
    intervals_df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str | None = None,
) -> DataFrame:
    """Add ``run_no``, shared by a group's overlapping or adjacent intervals, and ``days_missed`` before each.

    Without ``end_col``, each interval is the single day in ``start_col``. Aggregate to one row per day first, so
    that the window partition size is bounded by the number of days rather than the number of source rows.
    """
    date_window = Window.partitionBy(*group_cols).orderBy(
        start_col, end_col or start_col
    )
    previous_max_end = F.max(end_col or start_col).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = intervals_df.withColumn(
        "days_missed", F.greatest(F.datediff(start_col, previous_max_end) - 1, F.lit(0))
    )
    gap_count = F.count_if(F.col("days_missed") > 0).over(date_window)
    return gaps_df.withColumn("run_no", gap_count + 1)
