from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hazemart.llm.prefix_counter import PrefixTokenCounter
from hazemart.llm.queries import TOKENIZER, token_lengths
from hazemart.llm.token_counts import (
    count_tokens,
    tokenizer_path,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    load_sample_rows,
)
from tests.support import rows_of

PIECES = ["the", "ing", "aa", "tion", "  ", " " * 17, "<s>", "<0x41>", *"a ▁\n\r;1é=-"]


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(model_file=tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(Path(tokenizer_path(TOKENIZER)).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
@example(["a" * 700, "internationalization①梦" * 30, " " * 300 + "x", "-=" * 200])
def test_prefix_counts_match_encoding_each_prefix(tokenizer, counter, texts):
    expected = [
        [len(tokenizer.encode(text[: end + 1])) for end in range(len(text))]
        for text in texts
    ]
    assert (
        counter.prefix_counts(pa.array([text.encode() for text in texts])).to_pylist()
        == expected
    )


def test_query_matches_tokenizer(spark, tables_dir, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in load_sample_rows(tables_dir, "documents")),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(token_lengths(spark, str(tmp_path)))
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        token_count = len(tokenizer.encode(text))
        assert row[1:4] == (len(text.encode()), token_count, token_count > 4096)
        assert len(tokenizer.encode(text[: row.chars_within_limit])) == min(
            token_count, 4096
        )
    assert any(row.over_limit for row in rows)


def test_prefix_lookup_and_budget_truncation_use_precomputed_counts(spark, tokenizer):
    text = "Internationalization isn't straightforward 😀①"
    counts = [len(tokenizer.encode(text[:end])) for end in range(60)]
    counts_df = count_tokens(documents(spark, [text] * 60), tokenizer_path(TOKENIZER))
    prefix_tokens = F.col("prefix_tokens")
    limit = F.col("doc_id")
    truncated = truncate_to_budget(counts_df.text, prefix_tokens, limit)
    result_df = counts_df.select(
        limit, tokens_in_prefix(prefix_tokens, limit), truncated
    )
    max_prefix_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(60)
    ]
    assert rows_of(result_df) == [
        (n, counts[n], text[: max_prefix_lengths[n]]) for n in range(60)
    ]


def test_rejects_model_that_removes_extra_whitespace(spark, tmp_path):
    # Appending these bytes to a model enables its normaliser's remove_extra_whitespaces option.
    path = tmp_path / "squeezing.model"
    path.write_bytes(Path(tokenizer_path(TOKENIZER)).read_bytes() + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="keeps them"):
        count_tokens(documents(spark, ["a"]), str(path))
