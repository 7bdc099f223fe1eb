"""Deterministic stratified sampling with a fixed sample size per stratum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.operators.joins import lookup_join
from hazemart.operators.ranking import top_n_per_group
from hazemart.scratch import materialize


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    key_col: str,
    sample_size: int,
    seed: int = 0,
    oversampling: float = 4.0,
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct rows per non-null stratum, or all rows if it has fewer.

    Rows with the same ``key_col`` are assumed to be duplicates. The rows with the lowest key hashes are selected,
    so the result is independent of row order and partitioning. Only rows with a hash under a threshold are
    shuffled; if that leaves a stratum with too few rows, the threshold is raised and sampling is retried.
    """
    hashed_df = df.withColumn(
        "_ticket", F.xxhash64(key_col, F.lit(seed)) / 2.0**64 + 0.5
    )
    by_stratum = df.filter(F.col(stratum_col).isNotNull()).groupBy(stratum_col)
    populations_df = materialize(
        by_stratum.agg(F.approx_count_distinct(key_col).alias("_population"))
    )
    while True:
        thresholds_df = populations_df.select(
            stratum_col,
            (oversampling * sample_size / F.col("_population")).alias("_bar"),
        )
        candidates_df = lookup_join(hashed_df, thresholds_df, [stratum_col]).filter(
            F.col("_ticket") <= F.col("_bar")
        )
        sample_df = materialize(
            top_n_per_group(
                candidates_df.distinct(),
                [stratum_col],
                ["_ticket", key_col],
                sample_size,
            )
        )
        complete_strata_df = (
            sample_df.groupBy(stratum_col).count().filter(F.col("count") == sample_size)
        )
        if (
            thresholds_df.filter(F.col("_bar") < 1)
            .join(complete_strata_df, stratum_col, "anti")
            .isEmpty()
        ):
            return sample_df.select(df.columns)
        oversampling *= 8
