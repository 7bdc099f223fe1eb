"""Benchmark decontamination: every suffix of every test item is looked up in suffix arrays of the training shards."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.values import with_pushdown_barrier
from hazemart.llm.arrays import group_into_lists, make_struct_array
from hazemart.llm.columns import (
    restore_columns,
    stash_columns,
    text_hash_key,
    text_or_empty,
)
from hazemart.llm.suffix_array import GAP, QUERY_END, SuffixArray
from hazemart.llm.texts import NOT_ALPHANUMERIC, TextBatch, WordSpans, map_texts
from hazemart.operators.joins import lookup_join
from hazemart.operators.numbering import add_exclusive_cumsum
from hazemart.scratch import materialize, materialize_with_cleanup

_CONTAMINATION_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long>>, "
    "matches array<struct<item_id: string, length: long, doc_word: long, item_word: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each row of ``docs`` with its exact word overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A match is ``window`` or
    more consecutive words of an item, or an entire shorter item. Adds these columns, with zero-based word offsets:

    - ``matches``: for each item id (cast to string), the ``length`` of its longest match and the offset of the first
      such match in the document (``doc_word``) and in the item (``item_word``);
    - ``passages``: the word ranges covered by any match, with an exclusive ``end``;
    - ``n_words``, ``n_hit`` (the number of words in those passages) and ``contaminated``.

    Each task indexes its texts locally in shards of ``shard_bytes``. The benchmark is sent to the tasks in blocks of
    ``block_bytes`` plus at most one item. A single block needs one corpus scan and no shuffle. Each additional block
    needs another scan, and its results are joined back on a hash of the text.

    Null texts have no words and never match. Items with the same id, including null, share one entry in ``matches``.
    Duplicate documents are preserved with identical results, and document ids may be null. Existing columns with the
    names above are overwritten.
    """
    keyed_df = stash_columns(docs, text=text_or_empty(text)).withColumn(
        "key", text_hash_key(F.col("text"))
    )
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)

    def search_block(block: DataFrame) -> DataFrame:
        search_result = map_texts(
            BenchmarkBlockIndex(block.toArrow(), window).search,
            F.col("text"),
            _CONTAMINATION_SCHEMA,
            shard_bytes,
        )
        return keyed_df.withColumn("found", with_pushdown_barrier(search_result))

    def search_remaining_blocks() -> DataFrame:
        hit_dfs = (
            search_block(block)
            .filter(F.size("found.passages") > 0)
            .select("key", "found")
            for block in remaining_blocks
        )
        all_hits_df = reduce(
            DataFrame.union, (materialize(hit_df.distinct()) for hit_df in hit_dfs)
        )
        return all_hits_df.groupBy("key").agg(F.collect_list("found").alias("further"))

    result_df = search_block(first_block)
    passages = F.col("found.passages")
    matches = F.col("found.matches")
    if remaining_blocks:
        result_df = lookup_join(
            result_df,
            materialize_with_cleanup(docs.sparkSession, search_remaining_blocks),
            ["key"],
            "left",
            traffic=keyed_df,
        )
        block_results = F.array_append(F.coalesce("further", F.array()), F.col("found"))
        passages = _merge_passages(F.flatten(block_results["passages"]))
        matches = F.flatten(block_results["matches"])
    return restore_columns(
        result_df,
        docs,
        n_words=F.col("found.n_words"),
        n_hit=F.aggregate(
            passages,
            F.lit(0).cast("long"),
            lambda acc, passage: acc + passage.end - passage.start,
        ),
        passages=passages,
        matches=_longest(matches),
        contaminated=F.size(passages) > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    flagged_df = find_contamination(
        stash_columns(docs, text=F.col(text)), benchmark, **options
    )
    return restore_columns(flagged_df.filter(~F.col("contaminated")), docs)


class BenchmarkBlockIndex:
    """A block of benchmark items encoded as token ids, with the suffixes that are long enough to match."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize(TextBatch(items["text"].combine_chunks()))
        encoded = words.strings.dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.symbols, self.bounds = _append_separators(
            encoded.indices.to_numpy() + 1, words, QUERY_END
        )
        min_lengths = np.minimum(words.counts, window)[words.text]
        valid_starts = np.flatnonzero(
            np.arange(len(words)) + min_lengths <= words.bounds[1:][words.text]
        )
        self.suffixes = valid_starts + words.text[valid_starts]
        self.least = min_lengths[valid_starts]

    def search(self, texts: TextBatch) -> pa.Array:
        """Index ``texts`` as one shard and return the word count, passages and matches of each text."""
        words = _tokenize(texts)
        # Out-of-vocabulary words can never match, so they map to GAP and are excluded from the suffix sort.
        token_ids = (
            pc.index_in(words.strings, value_set=self.vocabulary)
            .fill_null(GAP - 1)
            .to_numpy()
            + 1
        )
        symbols, bounds = _append_separators(token_ids, words, GAP)

        match_ends = np.zeros(len(symbols), np.int64)
        best_matches = np.empty((5, 0), np.int64)
        for length, suffixes, positions in SuffixArray(symbols).matches(
            self.symbols, self.suffixes, self.least
        ):
            match_ends[positions] = positions + length
            (doc_idx, doc_word), (item_idx, item_word) = _locate_positions(
                positions, bounds
            ), _locate_positions(suffixes, self.bounds)
            best_matches = np.hstack(
                [
                    best_matches,
                    [
                        doc_idx,
                        item_idx,
                        np.full(len(doc_idx), -length),
                        doc_word,
                        item_word,
                    ],
                ]
            )
            best_matches = best_matches[:, np.lexsort(best_matches[::-1])]
            best_matches = best_matches[
                :, np.diff(best_matches[:2], prepend=-1).any(axis=0)
            ]

        is_covered = np.maximum.accumulate(match_ends) > np.arange(len(symbols))
        edge_doc_idx, edges = _locate_positions(
            np.flatnonzero(np.diff(is_covered, prepend=False)), bounds
        )
        doc_idx, item_idx, neg_length, doc_word, item_word = best_matches
        matches = make_struct_array(
            item_id=self.ids.take(item_idx),
            length=-neg_length,
            doc_word=doc_word,
            item_word=item_word,
        )
        return make_struct_array(
            n_words=words.counts,
            passages=group_into_lists(
                make_struct_array(start=edges[::2], end=edges[1::2]),
                edge_doc_idx[::2],
                len(texts),
            ),
            matches=group_into_lists(matches, doc_idx, len(texts)),
        )


def _tokenize(texts: TextBatch) -> WordSpans:
    return WordSpans(texts, NOT_ALPHANUMERIC, lower=True)


def _append_separators(
    token_ids: np.ndarray, words: WordSpans, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``separator`` after each text and return the resulting token ids and text boundaries."""
    return np.insert(token_ids, words.bounds[1:], separator), words.bounds + np.arange(
        len(words.bounds)
    )


def _locate_positions(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_idx = np.searchsorted(bounds, positions, "right") - 1
    return text_idx, positions - bounds[text_idx]


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark items into size-bounded blocks. A block is empty only if the benchmark is empty."""
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        text_or_empty("text").alias("text"),
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items_df]
    blocks_df = add_exclusive_cumsum(
        items_df.distinct(), items_df.columns, item_bytes, "before"
    )
    blocks_df = materialize(
        blocks_df.withColumn("block", F.floor(F.col("before") / block_bytes))
    )
    return [
        blocks_df.filter(F.col("block") == block_id)
        for block_id in sorted(blocks_df.agg(F.collect_set("block")).first()[0])
    ]


def _merge_passages(passages: Column) -> Column:
    """Merge overlapping or adjacent passages. An interval ends where the next sorted start exceeds the sorted end."""

    def merge_intervals(edges: Column) -> Column:
        starts = F.filter(
            edges.starts, lambda start, i: (i == 0) | (start > F.get(edges.ends, i - 1))
        )
        ends = F.filter(
            edges.ends,
            lambda end, i: F.coalesce(F.get(edges.starts, i + 1) > end, F.lit(True)),
        )
        return F.arrays_zip(starts.alias("start"), ends.alias("end"))

    edges = F.struct(
        F.sort_array(passages["start"]).alias("starts"),
        F.sort_array(passages["end"]).alias("ends"),
    )
    return F.flatten(F.transform(F.array(edges), merge_intervals))


def _longest(matches: Column) -> Column:
    """Return the longest match per item id, sorted by id, breaking ties by earliest position."""

    def negate_lengths(all_matches: Column) -> Column:
        return F.transform(
            all_matches, lambda match: match.withField("length", -match["length"])
        )

    def keep_first_per_item(sorted_matches: Column) -> Column:
        return F.filter(
            sorted_matches,
            lambda match, i: (i == 0)
            | ~match.item_id.eqNullSafe(F.get(sorted_matches, i - 1).item_id),
        )

    return negate_lengths(
        F.flatten(
            F.transform(
                F.array(F.sort_array(negate_lengths(matches))), keep_first_per_item
            )
        )
    )
