"""SimHash near-deduplication: group documents into connected components by fingerprint Hamming distance."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazemart.llm.anchors import find_spanning_edges
from hazemart.llm.columns import (
    restore_columns,
    stash_columns,
    text_hash_key,
    text_or_empty,
)
from hazemart.llm.texts import WHITE_SPACE, TextBatch, WordSpans, map_texts
from hazemart.operators.components import connected_components
from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize, materialize_with_cleanup

SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit fingerprint of a non-null text: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` words joined by spaces, with ASCII letters lowercased. Repeated shingles count each
    time. A shorter text is a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is identified by its
    smallest document id. Only distinct fingerprints are compared, so exact duplicates add no search cost.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with
    null ids are matched too, but ``component_id`` is null only if all ids in the component are null. No other
    columns are read.
    """
    fingerprints = materialize(
        _fingerprint_documents(docs, shingle_words, doc_id, text).drop("row_key")
    )
    return _add_component_minimum(fingerprints, F.col("doc_id"), max_distance).select(
        "doc_id", "fingerprint", F.col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return exactly one unmodified row per ``group_near_duplicates`` component: the one with the smallest id.

    Null ids sort last. Ties are broken by a hash of the text, then by the remaining columns.
    """
    spark = docs.sparkSession

    def find_duplicate_keys() -> DataFrame:
        fingerprints = materialize(
            _fingerprint_documents(docs, shingle_words, doc_id, text)
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"
        )
        is_canonical = (F.col("minimum.row_key") == F.col("row_key")).alias("stays")
        counts = (
            _add_component_minimum(fingerprints, sort_key, max_distance)
            .groupBy("row_key", is_canonical)
            .count()
        )
        return counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")

    duplicate_keys = materialize_with_cleanup(spark, find_duplicate_keys)
    df = lookup_join(
        stash_columns(docs, row_key=_row_key(doc_id, text)),
        duplicate_keys,
        ["row_key"],
        "left",
    )
    deduplicated = df.filter(F.col("stays").isNull())
    if not duplicate_keys.filter("stays").isEmpty():
        row = F.struct(*df.columns)
        canonical_rows = (
            df.filter("stays")
            .groupBy("row_key")
            .agg(F.min_by(row, row.cast("string")).alias("row"))
        )
        deduplicated = deduplicated.union(canonical_rows.select("row.*"))
    return restore_columns(deduplicated, docs)


def _row_key(doc_id: str, text: str) -> Column:
    return text_hash_key(
        F.concat_ws(
            ":", F.hex(F.col(doc_id).cast("string")), F.sha2(text_or_empty(text), 256)
        )
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    fingerprint = simhash(text_or_empty(text), shingle_words)
    return docs.select(F.col(doc_id), _row_key(doc_id, text), fingerprint).toDF(
        "doc_id", "row_key", "fingerprint"
    )


def _add_component_minimum(
    df: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Add a ``minimum`` column with the smallest ``value`` in each row's connected component."""

    def compute_minima() -> DataFrame:
        vertices = materialize(
            df.groupBy("fingerprint").agg(
                F.min(value).alias("own"), F.count("*").alias("rows")
            )
        )
        # Materialize the small edge list so that no task runs the Python workers for fingerprint comparison and
        # connected components at the same time.
        edges = materialize(find_spanning_edges(vertices, max_distance))
        components = connected_components(edges).toDF("fingerprint", "component")
        members = vertices.join(components, "fingerprint", "left")
        members = materialize(
            members.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        groups = members.groupBy("component").agg(
            F.min("own").alias("minimum"), F.sum("rows").alias("rows")
        )
        groups = materialize(groups.filter(F.col("rows") > 1).drop("rows"))
        return lookup_join(members, groups, ["component"]).select(
            "fingerprint", "minimum"
        )

    joined = lookup_join(
        df,
        materialize_with_cleanup(df.sparkSession, compute_minima),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("minimum", F.coalesce("minimum", value))


def _compute_fingerprints(shingle_words: int, texts: TextBatch) -> pa.Array:
    words = WordSpans(texts, WHITE_SPACE, lower=True)
    buffer, offsets = words.spaced()
    position = np.arange(len(words))
    text_end = words.bounds[1:][words.text]
    first_words = np.flatnonzero(
        (position + shingle_words <= text_end) | (position == words.bounds[words.text])
    )
    starts = offsets[first_words]
    ends = offsets[np.minimum(first_words + shingle_words, text_end[first_words])] - 1
    hashes = [
        xxh64_intdigest(buffer[start:end], SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]

    text_indices = words.text[first_words]
    shingle_counts = np.bincount(text_indices, minlength=len(texts))
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
