"""Exact token counts for every prefix of a text, so that truncation and token budgets need no re-tokenization."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.llm.columns import restore_columns, stash_columns, text_or_empty
from hazemart.llm.prefix_counter import PrefixTokenCounter
from hazemart.llm.texts import iter_text_slices


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, model_path: str, *, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens`` to every row of ``docs`` using a SentencePiece BPE model.

    ``prefix_tokens[i]`` is the token count of the first i + 1 code points encoded on their own, without BOS or EOS
    tokens. The count can decrease as a word is completed. The model file is read on the driver and shipped with the
    tasks. Raises ``ValueError`` if the model normalises its input or is not BPE.

    Null and empty texts yield an empty array and 0 tokens. Rows are processed independently in one pass without a
    shuffle, so duplicate rows are preserved and get identical results. Invalid UTF-8 bytes are read as U+FFFD.
    Existing columns with either output name are overwritten.
    """
    model = Path(model_path).read_bytes()
    PrefixTokenCounter(model).verify()

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixTokenCounter(model)
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield counter.prefix_counts(texts.array)

    df = stash_columns(
        docs,
        prefix_tokens=F.arrow_udf(count_batches, "array<int>")(
            F.make_valid_utf8(text_or_empty(text))
        ),
    )
    n_tokens = F.zeroifnull(F.try_element_at("prefix_tokens", F.lit(-1))).cast("long")
    return restore_columns(df, docs, "prefix_tokens", n_tokens=n_tokens)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of a text's first ``n_chars`` code points."""
    return F.zeroifnull(
        F.get(
            prefix_tokens,
            F.least(F.lit(n_chars), F.size(prefix_tokens)).cast("int") - 1,
        )
    )


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    return F.zeroifnull(
        F.array_max(
            F.transform(prefix_tokens, lambda count, i: F.when(count <= budget, i + 1))
        )
    )


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return F.left(text, max_prefix_length(prefix_tokens, budget))
