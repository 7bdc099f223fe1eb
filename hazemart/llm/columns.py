"""Text column expressions, and helpers that avoid name collisions between input and internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_hash_key(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join key."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def word_count(text: Column) -> Column:
    """Count the words, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")).cast("long")


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate the text after ``max_words`` words, using the same tokenization as ``word_count``."""
    words = F.regexp_extract_all(
        text, F.lit(rf"\G[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+"), 0
    )
    return F.array_join(F.slice(words, 1, max_words.cast("int")), "")


def stash_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Give the columns of ``df`` temporary names and append ``inputs``. ``restore_columns`` reverts the renaming."""
    temp_names = [f"aside_{position}" for position in range(len(df.columns))]
    return df.select("*", *inputs.values()).toDF(*temp_names, *inputs)


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, /, *names: str, **computed: Column
) -> DataFrame:
    """Restore the stashed columns of ``original_df`` and append the results, overwriting columns of the same name."""
    results = {name: F.col(name) for name in names} | computed
    columns = {
        name.lower(): F.col(f"aside_{position}").alias(name)
        for position, name in enumerate(original_df.columns)
    }
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return stashed_df.select(*columns.values())
