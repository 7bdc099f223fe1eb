"""Helpers for building small test corpora, and reference tokenizers for the brute-force implementations."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts with irregular whitespace, control characters and non-ASCII letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "One TWO three",
    "\ufeffÉcole ÉCOLE école\u00a0x \u2028 İ ß 😀😀 梦 e\u0301",
    "a\tb\x0bc\x0cd\re\x1cf\x00g\x85h \r\n\r\n a\tb",
    "### $$$ | <> & * %\n### $$$ | <> & * %\n \n \n",
    "la " * 40,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join("bakolimute"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Build a multi-partition documents DataFrame. Defaults to sequential IDs from 0 and a single source."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            ["web"] * len(texts) if sources is None else sources, pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def load_sample_rows(
    tables_dir: str, table_name: str, scale: str = "sf0.01"
) -> list[dict]:
    """Load the rows of a sample table, sorted by its first column."""
    table = pq.read_table(f"{tables_dir}/{scale}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
