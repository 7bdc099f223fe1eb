"""Mix sources to target weights: take full epochs, then sample in random order up to the exact remaining budget."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemart.llm.columns import (
    truncate_to_words,
    restore_columns,
    stash_columns,
    text_or_empty,
    word_count,
)
from hazemart.operators.joins import lookup_join
from hazemart.operators.numbering import add_row_numbers, add_exclusive_cumsum
from hazemart.scratch import materialize, materialize_with_cleanup

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that assigns weights by source name. Unlisted sources are excluded from the mix."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(0.0))
    )


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = add_row_numbers(
            sources_df, [F.asc_nulls_last("source")], "number"
        )
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The total budget, ``volume`` times the corpus size, is allocated to sources by weight. Each source is capped at
    ``max_epochs`` epochs.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    size: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the amount sampled (``taken``).

    Sizes are word counts, unless ``size`` provides custom token counts. Any budget beyond a source's epoch cap is
    redistributed to the other sources by weight. Per source, ``taken`` sums to exactly the rounded target: every
    document is included once per full epoch, and the remaining budget is filled in hash key order, truncating at
    most one document. Keys are bucketed into ranges, so a hot source is summed across as many tasks as any other.

    Prefix sums use only keys and sizes and produce one cutoff per source, which each row's key is compared against.
    Texts are therefore shuffled only if there are too many sources to broadcast, in which case hot sources are salted.

    A null text or size counts as 0 and is not sampled. A null source is treated as its own group. Duplicate rows are
    counted separately, and ids may be null or non-unique. The result depends on the rows and the seed, not on
    partitioning. Existing columns with the four output names are overwritten. Uses only built-in Spark functions.
    """
    hash_key = F.xxhash64(F.lit(config.seed), F.col(doc_id), text_or_empty(text))
    size = (
        word_count(text_or_empty(text))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    group_key = F.struct(F.col(source).cast("string").alias("source"))
    work_df = stash_columns(docs, group=group_key, key=hash_key, size=size)

    cutoffs_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_budget_cutoffs(work_df, config)
    )
    # Left join because sources with a total size of 0 have no cutoff.
    joined_df = lookup_join(work_df, cutoffs_df, ["group"], "left").fillna(
        0, ["source_size", "target", "epochs"]
    )
    joined_df = _add_tie_offsets(joined_df, cutoffs_df)
    partial_epoch_size = (
        F.when(_sort_key() < F.col("cut"), F.col("size"))
        .when(_sort_key() > F.col("cut"), 0)
        .otherwise(
            F.least(
                "size",
                F.greatest(F.col("left_at_cut") - F.col("tied_before"), F.lit(0)),
            )
        )
    )
    return restore_columns(
        joined_df,
        docs,
        "size",
        "source_size",
        "target",
        taken=F.col("epochs") * F.col("size") + partial_epoch_size,
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Apply ``plan_mix`` using word counts, returning one row per document and ``epoch`` (0-based) that samples it.

    In each source, the document that exhausts the budget is truncated to fit. Rows with no words are dropped.
    """
    plan_df = plan_mix(
        stash_columns(
            docs, doc_id=F.col(doc_id), text=text_or_empty(text), source=F.col(source)
        ),
        config,
    )
    epoch = F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) div size").cast("int")))
    exploded_df = plan_df.filter(F.col("taken") > 0).withColumn("epoch", epoch)
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    output_text = F.when(
        remaining_words < F.col("size"),
        truncate_to_words(F.col("text"), remaining_words),
    ).otherwise(F.col("text"))
    return restore_columns(exploded_df, docs, "epoch", **{text: output_text})


def _sort_key() -> Column:
    """Return the key that orders rows within a source. Rows with the same id, text and size tie."""
    return F.struct("key", "size")


def _find_budget_cutoffs(work_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's budget, its cutoff sort key, and the remaining budget and tied row count at that key."""
    range_bits = (
        8 * int(work_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    keys_df = materialize(work_df.select("group", "key", "size")).withColumn(
        "range", F.shiftright("key", 64 - range_bits)
    )
    cutoff_ranges_df = materialize(_find_cutoff_ranges(keys_df, config))

    # Only the cutoff range needs sorting: earlier ranges are fully included and later ones are excluded.
    key_counts_df = (
        lookup_join(keys_df, cutoff_ranges_df, ["group", "range"])
        .groupBy(*cutoff_ranges_df.columns, "key", "size")
        .count()
    )
    total_size = F.col("count") * F.col("size")
    range_window = Window.partitionBy("group", "range").orderBy("key", "size")
    key_counts_df = key_counts_df.withColumn(
        "left_at_cut",
        F.col("left_at_range") - (F.sum(total_size).over(range_window) - total_size),
    )
    return key_counts_df.filter(
        _exhausts_budget(F.col("left_at_cut"), total_size)
    ).select(
        "group",
        "source_size",
        "target",
        "epochs",
        _sort_key().alias("cut"),
        "left_at_cut",
        F.col("count").alias("tied"),
    )


def _exhausts_budget(remaining_budget: Column, size: Column) -> Column:
    """Check whether a group of rows is the first to exceed the remaining budget. Every non-empty source has one."""
    return (remaining_budget >= 0) & (remaining_budget < size)


def _add_tie_offsets(joined_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``tied_before``: for each row at its source's cutoff, the total size of the preceding tied rows.

    Any number of duplicates can tie at the cutoff, so they use a separate distributed prefix sum.
    """
    needs_tiebreak = (F.col("tied") > 1) & (F.col("left_at_cut") > 0)
    zero_offset_df = joined_df.withColumn("tied_before", F.lit(0).cast("long"))
    if cutoffs_df.filter(needs_tiebreak).isEmpty():
        return zero_offset_df
    is_tied = (needs_tiebreak & (_sort_key() == F.col("cut"))).eqNullSafe(True)
    tiebreak_cols = {
        "source": F.to_json("group"),
        "content": F.xxhash64(F.struct(*joined_df.columns).cast("string")),
        "copy": F.monotonically_increasing_id(),
    }
    tied_df = materialize(joined_df.filter(is_tied).withColumns(tiebreak_cols))
    cumsum_df = add_exclusive_cumsum(
        tied_df, ["content", "copy"], F.col("size"), "tied_before", within=["source"]
    )
    return zero_offset_df.filter(~is_tied).union(
        cumsum_df.select(zero_offset_df.columns)
    )


def _find_cutoff_ranges(keys_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each non-empty source's budget, its cutoff key range, and the budget remaining at that range's start."""
    ranges_df = materialize(
        keys_df.groupBy("group", "range").agg(F.sum("size").alias("size"))
    )
    sources_df = ranges_df.groupBy("group.source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = _allocate_targets(materialize(config.weighting(sources_df)), config)
    budgets_df = sources_df.withColumn("budget", F.round("target").cast("long")).select(
        F.struct("source").alias("group"),
        "source_size",
        "target",
        F.expr("budget div greatest(source_size, 1)").alias("epochs"),
        F.expr("budget % greatest(source_size, 1)").alias("remainder"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("group").orderBy("range")
    ) - F.col("size")
    ranges_df = lookup_join(
        ranges_df.withColumn("before", preceding_size),
        materialize(budgets_df),
        ["group"],
        traffic=ranges_df,
    )
    remaining_budget = F.col("remainder") - F.col("before")
    return ranges_df.filter(_exhausts_budget(remaining_budget, F.col("size"))).select(
        "group",
        "range",
        "source_size",
        "target",
        "epochs",
        remaining_budget.alias("left_at_range"),
    )


def _allocate_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` size using water-filling.

    Increases the size per unit of weight until the total budget is allocated or every weighted source is capped.
    """
    cap = float(config.max_epochs) * F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    size_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * size_per_weight < cap
        remaining_budget, uncapped_weight, n_uncapped = sources_df.agg(
            F.sum(
                config.volume * F.col("source_size")
                - F.when(is_uncapped, 0.0).otherwise(cap)
            ),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            return sources_df.withColumn(
                "target", F.least(weight * size_per_weight, cap)
            )
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_uncapped = n_uncapped
