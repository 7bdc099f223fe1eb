"""Fold assignment and sampling for labelled training examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.llm.columns import text_hash_key, text_or_empty
from hazemart.scratch import materialize


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``. A null id yields null."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a materialized sample of at most ``max_examples`` distinct ``text`` and ``label`` (0 or 1) pairs.

    Both inputs must have a ``doc_id`` column. Labels are sampled by its hash before the join, so the corpus is
    scanned once and not shuffled. The limit holds even if many texts share an id. Rows with a null id or any other
    label are ignored. Sorting by ``key`` gives a deterministic pseudorandom order.
    """
    labels_df = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    ).dropna()
    sampled_labels_df = _sample_by_hash(
        labels_df.filter(F.col("label").isin(0, 1)).distinct(), "doc_id", max_examples
    )
    examples_df = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = examples_df.select(
        text_hash_key(F.col("text")).alias("key"), "text", "label"
    )
    examples_df = materialize(examples_df.dropDuplicates(["key", "label"]))
    if examples_df.count() <= max_examples:
        return examples_df
    sampled_keys_df = _sample_by_hash(
        examples_df.select("key", "label"), "key", max_examples
    )
    return materialize(
        examples_df.join(F.broadcast(sampled_keys_df), sampled_keys_df.columns).select(
            examples_df.columns
        )
    )


def _sample_by_hash(df: DataFrame, key_col: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest hashes of ``key_col``."""
    # Prefilter to slightly more rows than needed so the final sort stays small regardless of input size.
    normalized_hash = F.xxhash64(key_col) / 2.0**64 + 0.5
    fraction = (1.1 * sample_size + 1000) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(sample_size)
    )
