"""Skew-aware joins between a large DataFrame and a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.hazemart.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# Join keys are counted in this many hash buckets, which bounds the size of the hot-bucket table.
_SLOTS = 65536


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast limit.

    The estimate is based on the underlying files, so materialize ``df`` first if an aggregation has shrunk it
    or an explode has grown it.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit_bytes
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    traffic: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the shared ``keys`` columns; ``how`` is inner, left, semi or anti.

    The lookup table is broadcast if it is within the broadcast limit. Otherwise the join keys of ``df`` are
    counted first, and each hot key is salted in proportion to its share of the rows. If ``df`` is expensive to
    count, pass a materialized DataFrame with a similar key distribution as ``traffic``. With ``null_safe``, null
    keys match each other. With ``hashed``, a non-broadcast join uses shuffle hash instead of sort-merge.
    """
    if fits_broadcast(lookup_df):
        return _join_on_keys(df, F.broadcast(lookup_df), keys, how, null_safe)

    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS)).alias("_slot")
    salt_counts_df = F.broadcast(
        _compute_salt_counts((df if traffic is None else traffic).select(bucket))
    )

    def add_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.select("*", bucket)
            .join(salt_counts_df, "_slot", "left")
            .fillna(1, "_salts")
            .drop("_slot")
        )

    # Salting by partition ID spreads even identical rows, and is stable across task retries.
    salted_df = add_salt_count(df).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), "_salts")
    )
    replicated_df = add_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    replicated_df = replicated_df.hint("shuffle_hash") if hashed else replicated_df
    return _join_on_keys(
        salted_df.drop("_salts"),
        replicated_df.drop("_salts"),
        [*keys, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def materialize_if_shuffled(joined_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize a join result for reuse, unless ``lookup_df`` is small enough to broadcast.

    A broadcast join is cheaper to recompute than to materialize; a shuffle join is not.
    """
    return joined_df if fits_broadcast(lookup_df) else materialize(joined_df)


def _compute_salt_counts(buckets_df: DataFrame) -> DataFrame:
    """Return the hot hash buckets, each with a salt count proportional to its share of the rows."""
    num_partitions = min(
        int(buckets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _SLOTS // 8,
    )
    counts_df = materialize(buckets_df.groupBy("_slot").count())
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 1
    num_salts = F.ceil(F.col("count") * (4 * num_partitions / total_rows)).cast("int")
    return counts_df.select("_slot", num_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )


def _join_on_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
