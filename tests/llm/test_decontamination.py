import hashlib
from collections import defaultdict
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazemart.llm.decontamination import drop_contaminated, find_contamination
from hazemart.llm.queries import benchmark_overlap
from hazemart.llm.suffix_array import GAP, QUERY_END, SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    plain_words,
    generate_text,
    load_sample_rows,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    rows_of,
    new_session_with_settings,
)


def common_prefix_length(first, second):
    return sum(
        1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.integers(1, 4), max_size=12),
    st.integers(1, 3),
)
def test_suffix_array_finds_all_match_positions_and_lengths(shard, query, min_length):
    index = SuffixArray(np.array([*shard, GAP]))
    starts = np.arange(len(query))
    matches = index.matches(
        np.array([*query, QUERY_END]), starts, np.full(len(query), min_length)
    )
    candidates = [
        (common_prefix_length(query[i:], shard[j:]), i, j)
        for i in starts
        for j in range(len(shard))
    ]
    expected = sorted(match for match in candidates if match[0] >= min_length)
    assert (
        sorted(
            (length, i, j) for length, *positions in matches for i, j in zip(*positions)
        )
        == expected
    )


def test_benchmark_overlap_matches_reference_ngram_index(spark, tables_dir):
    ngram_index = defaultdict(set)
    for item in load_sample_rows(tables_dir, "benchmark"):
        words = plain_words(item["text"])
        for start in range(len(words) - 9):
            ngram_index[tuple(words[start : start + 10])].add(str(item["item_id"]))
    rows = collect_sorted(benchmark_overlap(spark, f"{tables_dir}/sf0.01"))
    for row, doc in zip(rows, load_sample_rows(tables_dir, "documents"), strict=True):
        words = plain_words(doc["text"])
        matches = {
            pos: ngram_index[ngram]
            for pos in range(len(words))
            if (ngram := tuple(words[pos : pos + 10])) in ngram_index
        }
        hit_positions = {pos + offset for pos in matches for offset in range(10)}
        item_ids = sorted(set().union(*matches.values()))
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:6] == (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in rows)


@pytest.mark.parametrize(
    ("options", "values"),
    [({}, {}), ({"shard_bytes": 300, "block_bytes": 150}, LARGE_DATA_SETTINGS)],
)
def test_longest_matches_and_passages_match_brute_force_across_shard_and_block_sizes(
    spark, options, values
):
    items = [(n % 11, generate_text(n, 2 + n, 3)) for n in range(14)] + [
        (None, "la la la la la"),
        (20, "ONE"),
        (21, None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(100 + n, n, 4) for n in range(80)),
        *EDGE_CASE_TEXTS,
    ]
    session = new_session_with_settings(spark, values)
    result_df = find_contamination(
        documents(session, texts), benchmark(session, items * 2), window=4, **options
    )
    for row, words in zip(
        collect_sorted(result_df), map(plain_words, texts), strict=True
    ):
        hit_positions, longest_matches = set(), {}
        for item_id, item_words in (
            (item_id, plain_words(text)) for item_id, text in items
        ):
            for doc_pos, item_pos in np.ndindex(len(words), len(item_words)):
                if (
                    length := common_prefix_length(
                        words[doc_pos:], item_words[item_pos:]
                    )
                ) >= min(4, len(item_words)):
                    hit_positions |= set(range(doc_pos, doc_pos + length))
                    item_key = None if item_id is None else str(item_id)
                    longest_matches[item_key] = min(
                        longest_matches.get(item_key, (0,)),
                        (-length, doc_pos, item_pos),
                    )
        boundaries = [
            pos
            for pos in range(len(words) + 1)
            if (pos in hit_positions) != (pos - 1 in hit_positions)
        ]
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words),
            len(hit_positions),
            bool(hit_positions),
        )
        assert [
            boundary for passage in row.passages for boundary in passage
        ] == boundaries
        assert [
            (m.item_id, (-m.length, m.doc_word, m.item_word)) for m in row.matches
        ] == sorted(longest_matches.items(), key=lambda entry: entry[0] or "")


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    words = generate_text(1, 30).split()
    texts = [
        ", ".join(words[5:15]).upper(),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        None,
    ]
    docs = documents(spark, texts)
    assert (
        rows_of(drop_contaminated(docs, benchmark(spark, [(1, " ".join(words))])))
        == rows_of(docs)[1:]
    )
    assert rows_of(drop_contaminated(docs, benchmark(spark, []))) == rows_of(docs)


def test_single_block_benchmark_uses_one_pass_and_no_shuffle_with_many_matches(spark):
    session = new_session_with_settings(spark, LARGE_DATA_SETTINGS)
    docs = documents(session, [f"{generate_text(n % 2, 12)} {n}" for n in range(100)])
    clean_docs = drop_contaminated(
        docs, benchmark(session, [(1, generate_text(1, 12))])
    )
    plan = get_physical_plan(clean_docs)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert rows_of(clean_docs, "doc_id") == [(n,) for n in range(0, 100, 2)]
