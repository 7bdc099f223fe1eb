"""Consecutive, deterministic row numbering without moving all rows to a single partition."""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.values import with_pushdown_barrier
from hazemart.operators.literals import literal_table
from hazemart.scratch import materialize

# Approximate number of keys sampled per block when computing block bounds.
_SAMPLES_PER_BLOCK = 20


def add_exclusive_cumsum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows with the same non-null ``within`` values.

    Rows are range-partitioned on the sort key, which must be unique, so large groups are split as well. Each
    partition is summed independently and offset by the total of the preceding ones. Range bounds are sampled,
    so the partitioned data is materialized to give both passes, and any retry, the same partitioning.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight.cast("bigint")}
        )
    )
    partition_cols = ["_range", *within]
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumsum_df = partitioned_df.withColumn(
        output_col, F.sum("_weight").over(running_window) - F.col("_weight")
    )
    if offsets := _compute_range_offsets(partitioned_df, within):
        offsets_df = literal_table(
            df.sparkSession,
            offsets,
            partitioned_df.select(partition_cols).schema.add("_carried", "long"),
        )
        cumsum_df = cumsum_df.join(F.broadcast(offsets_df), partition_cols, "left")
        cumsum_df = cumsum_df.withColumn(
            output_col, F.col(output_col) + F.zeroifnull("_carried")
        )
    return cumsum_df.select(*df.columns, output_col)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the rows 1..N by a unique sort key, restarting for each ``within`` group."""
    return add_exclusive_cumsum(df, order_by, F.lit(1), output_col, within).withColumn(
        output_col, F.col(output_col) + 1
    )


def unpivot_with_ids(
    df: DataFrame,
    value_cols: Sequence[str],
    row_key: str,
    tie_break: Sequence[str] = (),
    bounds: list[int] | None = None,
) -> DataFrame:
    """Unpivot the non-null values of ``value_cols`` and number them 1..N in column-major order.

    ``row_key`` is an integer column that, together with ``tie_break``, must order the rows uniquely. The output
    has the remaining columns plus ``cell_position`` (zero-based column index), ``cell_value`` and ``cell_number``.

    Counts are computed on the wide rows, in key ranges of similar row count, so gaps between keys add no cost.
    Pass ``bounds`` from ``compute_block_bounds`` if a table with a similar key distribution is cheaper to sample.
    The much larger unpivoted output is produced only in the last step and is never shuffled or sorted.
    """
    id_cols = [name for name in df.columns if name not in value_cols]
    blocked_df = _add_block_id(
        df, row_key, compute_block_bounds(df, row_key) if bounds is None else bounds
    )
    count_exprs = [F.count(name) for name in value_cols]

    blocks = sorted(
        blocked_df.groupBy("_block").agg(F.array(*count_exprs).alias("sizes")).collect()
    )
    sizes = np.array([block.sizes for block in blocks], np.int64).T
    offsets = zip(
        [block._block for block in blocks],
        (sizes.cumsum().reshape(sizes.shape) - sizes).T.tolist(),
    )
    offsets = F.broadcast(
        literal_table(df.sparkSession, offsets, "_block int, _starts array<long>")
    )

    block_window = Window.partitionBy("_block").orderBy(row_key, *tie_break)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts_df = blocked_df.withColumn(
        "_seen", F.array(*[count.over(running_window) for count in count_exprs])
    )
    long_df = running_counts_df.join(offsets, "_block").select(
        *id_cols,
        "_starts",
        "_seen",
        F.posexplode(F.array(*value_cols)).alias("cell_position", "cell_value"),
    )
    position = F.col("cell_position")
    cell_number = F.col("_starts")[position] + F.col("_seen")[position]
    return long_df.filter(F.col("cell_value").isNotNull()).select(
        *id_cols, "cell_position", "cell_value", cell_number.alias("cell_number")
    )


def compute_block_bounds(df: DataFrame, key: str) -> list[int]:
    """Return ascending boundary keys that split the rows into about two equal-sized blocks per shuffle partition."""
    num_blocks = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_interval = max(1, df.count() // (num_blocks * _SAMPLES_PER_BLOCK))
    sample = (
        df.filter(F.pmod(F.xxhash64(key), F.lit(sample_interval)) == 0)
        .select(key)
        .collect()
    )
    return sorted(row[0] for row in sample)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]


def number_distinct_values(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Number the distinct non-null values of a column 1..N in ascending order.

    The distinct values are sorted in a single array, so use this only for columns whose cardinality does not
    grow with the data, such as calendar days or the wavelengths in a header.
    """
    domain_df = (
        df.select(value_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(value_col)).alias("domain"))
    )
    return domain_df.select(
        F.posexplode("domain").alias(output_col, value_col)
    ).withColumn(output_col, F.col(output_col) + 1)


def _add_block_id(df: DataFrame, key: str, bounds: list[int]) -> DataFrame:
    """Add ``_block``, the number of bounds less than or equal to the key, using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<long>")
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(block: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, block + step - 1) <= F.col(key), block + step
        ).otherwise(block)

    return df.withColumn(
        "_block", with_pushdown_barrier(F.aggregate(steps, F.lit(0), advance))
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, within: Sequence[str]
) -> list[tuple]:
    """Return ``(range, *group, offset)`` tuples, where the offset is the group's total weight in earlier ranges.

    Only the last group of a range can continue into the next, so there is at most one entry per range,
    regardless of the number of groups.
    """
    subtotals_df = partitioned_df.groupBy("_range", *within).agg(
        F.sum("_weight").alias("_weight")
    )
    last_groups = sorted(
        subtotals_df.groupBy("_range")
        .agg(F.max(F.struct(*within, "_weight")))
        .collect()
    )
    running_totals, offsets = Counter(), []
    for (_, (*group, weight)), (next_range, _) in pairwise(last_groups):
        running_totals[tuple(group)] += weight
        offsets.append((next_range, *group, running_totals[tuple(group)]))
    return offsets
