"""Rule-based quality filtering: remove per-host boilerplate lines and drop documents with too little text left."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hazemart.functions.values import with_pushdown_barrier
from hazemart.llm.arrays import (
    count_per_sequence,
    make_list_array,
    duplicate_mask,
    make_struct_array,
)
from hazemart.llm.columns import restore_columns, stash_columns, text_or_empty
from hazemart.llm.texts import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    LineSpans,
    TextBatch,
    WordSpans,
    map_texts,
)
from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize, materialize_with_cleanup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NORMALISATION_TABLE = bytes.maketrans(string.digits.encode(), b"0" * 10).lower()
_IGNORED_BYTES = NOT_ALPHANUMERIC.replace(b"\n", b"")
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in METRIC_COLUMNS),
        "document binary, line_words array<long>",
    ]
)
_LINE_HASH_SCHEMA = "document binary, lines array<long>, sizes array<long>"
_LINE = ("host", "line")
_DOCUMENT = ("host", "document")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if it occurs in more than ``line_documents`` of a host's documents, regardless of host size.
    To retain rarer lines on large hosts, set ``line_share`` to also require more than that fraction of the documents.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` percent in repeated n-grams. It
    is too short after cleaning if fewer than ``min_words``, or less than ``min_share_left`` of its words, remain. It
    is a near duplicate if less than ``min_share_left`` of its words are in lines unique to it.
    """

    line_documents: int = 5
    line_share: float = 0.0
    min_words: int = 10
    max_repeat_percent: int = 20
    min_share_left: float = 0.25

    def __post_init__(self):
        if self.line_share < 0:
            raise ValueError("line_share must not be negative.")


def judge_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add quality metrics, boilerplate-free text and a pass/fail flag to every row of ``docs``.

    Words are delimited by ASCII whitespace. Added columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``SYMBOLS``), ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated 5-grams);
    - ``base_failed``: the original text is too short or too repetitive;
    - ``n_removed_lines``, ``n_words_left`` and ``clean_text``: the result of removing the host's boilerplate;
    - ``kept``: the document passes the base checks and is not too short after cleaning.

    In each group of near duplicates, one representative retains the shared lines so that the content is not lost.

    Null and empty texts have zero metrics and fail. A null host is treated as a separate host. Duplicate rows are
    preserved and get identical results. Existing columns with the names above are overwritten. Texts are shuffled
    only if the table of removed lines is too large to broadcast, in which case heavily duplicated texts are salted.
    """
    line_hashes = docs.select(
        F.xxhash64(host).alias("host"),
        with_pushdown_barrier(
            map_texts(_hash_lines, text_or_empty(text), _LINE_HASH_SCHEMA)
        ).alias("hashed"),
    ).select("host", "hashed.*")
    removals = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_lines_to_remove(line_hashes, limits)
    )
    stashed = stash_columns(docs, text=text_or_empty(text), host=F.xxhash64(host))
    metrics = stashed.withColumn(
        "measured",
        with_pushdown_barrier(
            map_texts(_compute_metrics, F.col("text"), _METRICS_SCHEMA)
        ),
    )
    df = lookup_join(
        metrics.select(*stashed.columns, "measured.*"),
        removals,
        _DOCUMENT,
        "left",
        traffic=line_hashes,
    )
    df = df.withColumn(
        "is_removed", with_pushdown_barrier(_positions_to_mask(F.col("removed")))
    )

    def drop_boilerplate(line_values):
        return F.filter(
            line_values, lambda _, i: ~F.get("is_removed", i).eqNullSafe(True)
        )

    n_words = F.col("n_words")
    n_words_left = F.col("n_words_left")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    df = df.withColumns(
        {
            "base_failed": (n_words < limits.min_words) | is_repetitive,
            "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast(
                "long"
            ),
            "n_words_left": F.aggregate(
                drop_boilerplate("line_words"),
                F.lit(0).cast("long"),
                lambda acc, x: acc + x,
            ),
            "clean_text": F.array_join(drop_boilerplate(F.split("text", "\n")), "\n"),
        }
    )
    too_short_after_cleaning = (n_words_left < limits.min_words) | (
        n_words_left < limits.min_share_left * n_words
    )
    output_columns = (
        *METRIC_COLUMNS,
        "base_failed",
        "n_removed_lines",
        "n_words_left",
        "clean_text",
    )
    return restore_columns(
        df,
        docs,
        *output_columns,
        kept=~F.col("base_failed") & ~too_short_after_cleaning,
    )


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with the input columns and boilerplate removed from the text."""
    evaluated = judge_quality(
        stash_columns(docs, text=F.col(text), source=F.col(host)), limits
    )
    return restore_columns(
        evaluated.filter("kept"), docs, **{text: F.col("clean_text")}
    )


def _find_lines_to_remove(
    line_hashes: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the sorted positions of the lines to remove (``removed``) for each distinct document with boilerplate.

    Documents are deduplicated by their normalised lines, so duplicates do not turn a text into boilerplate. Counts
    are joined per line, so no row holds more than one document's lines, however much boilerplate a host has.
    """
    documents = materialize(
        line_hashes.groupBy(*_DOCUMENT, "lines").agg(F.max("sizes").alias("sizes"))
    )
    n_words = F.aggregate("sizes", F.lit(0).cast("long"), lambda acc, x: acc + x)
    lines = documents.withColumn("size", with_pushdown_barrier(n_words)).select(
        "*", F.posexplode("lines").alias("at", "line")
    )
    lines = lines.select(
        *_DOCUMENT, "size", "at", "line", F.get("sizes", "at").alias("line_size")
    ).dropna()
    shared_lines = lookup_join(lines, _find_shared_lines(documents, limits), _LINE)
    flagged = shared_lines.groupBy(*_DOCUMENT, "size").agg(
        F.sum("line_size").alias("shared_size"),
        F.collect_list(
            F.when(F.col("is_frequent"), F.struct("at", "line", "line_size", "count"))
        ).alias("frequent"),
    )
    flagged = materialize(flagged.filter(F.size("frequent") > 0))
    near_duplicates = flagged.filter(
        F.col("size") - F.col("shared_size") < limits.min_share_left * F.col("size")
    )
    removed = F.sort_array(
        F.array_except("frequent.at", F.coalesce("spared", F.array()))
    )
    return lookup_join(
        flagged, _find_exempt_lines(near_duplicates), _DOCUMENT, "left"
    ).select(*_DOCUMENT, removed.alias("removed"))


def _find_shared_lines(documents: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return lines found in two or more of a host's documents, with their ``count`` and an ``is_frequent`` flag."""
    lines = documents.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    shared_lines = lines.groupBy(*_LINE).count().filter(F.col("count") > 1)
    is_frequent = F.col("count") > limits.line_documents
    if limits.line_share:
        host_sizes = materialize(
            documents.groupBy("host").agg(F.count("*").alias("host_documents"))
        )
        shared_lines = lookup_join(materialize(shared_lines), host_sizes, ["host"])
        is_frequent &= F.col("count") > limits.line_share * F.col("host_documents")
    return materialize(
        shared_lines.select(*_LINE, "count", is_frequent.alias("is_frequent"))
    )


def _find_exempt_lines(near_duplicates: DataFrame) -> DataFrame:
    """Return the positions of the frequent lines to retain (``spared``) for each near-duplicate representative.

    A line that occurs mostly in near duplicates is content rather than host boilerplate. It is assigned to the near
    duplicate with the most shared words, with ties broken by the largest digest. A document retains its assigned
    lines only if they make up at least half of such content in it, so the rest of the group leaves no fragments.
    """
    lines = near_duplicates.select(*_DOCUMENT, "shared_size", F.inline("frequent"))
    owners = lines.groupBy(*_LINE, "count").agg(
        F.count_distinct("document").alias("near_copies"),
        F.max(F.struct("shared_size", "document"))["document"].alias("owner"),
    )
    owners = materialize(
        owners.filter(2 * F.col("near_copies") > F.col("count")).select(*_LINE, "owner")
    )
    is_owner = F.col("owner") == F.col("document")
    candidates = lookup_join(lines, owners, _LINE).groupBy(*_DOCUMENT)
    candidates = candidates.agg(
        F.collect_list(F.when(is_owner, F.col("at"))).alias("spared"),
        (2 * F.sum(F.when(is_owner, F.col("line_size"))) >= F.sum("line_size")).alias(
            "stands_for_group"
        ),
    )
    return materialize(
        candidates.filter("stands_for_group").select(*_DOCUMENT, "spared")
    )


def _positions_to_mask(positions: Column) -> Column:
    """Convert ascending positions to a boolean mask that ends at the last position."""

    def build_segment(position, index):
        gap = position - F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))
        return F.array_append(F.array_repeat(F.lit(False), gap), True)

    return F.flatten(F.transform(positions, build_segment))


def _normalise_lines(texts: TextBatch) -> list[bytes]:
    """Return all lines with ASCII letters lowercased, digits mapped to 0 and other ASCII characters removed."""
    return texts.raw.translate(_NORMALISATION_TABLE, _IGNORED_BYTES).split(b"\n")[:-1]


def _compute_digests(lines: list[bytes], offsets: np.ndarray) -> pa.Array:
    """Return a 16-byte digest of each text's lines."""
    joined = (b"\n".join(lines[start:end]) for start, end in pairwise(offsets.tolist()))
    return pa.array(map(xxh3_128_digest, joined), pa.binary())


def _hash_lines(texts: TextBatch) -> pa.Array:
    """Return each text's digest, normalised line hashes (null for empty lines) and per-line word counts."""
    normalised = _normalise_lines(texts)
    lines = LineSpans(texts)
    hashes = np.fromiter(map(xxh3_64_intdigest, normalised), np.uint64, len(normalised))
    return make_struct_array(
        document=_compute_digests(normalised, lines.bounds),
        lines=make_list_array(
            pa.array(hashes.view(np.int64), mask=hashes == xxh3_64_intdigest(b"")),
            lines.bounds,
        ),
        sizes=make_list_array(
            np.diff(lines.word_bounds(WordSpans(texts, WHITE_SPACE, lower=False))),
            lines.bounds,
        ),
    )


def _compute_metrics(texts: TextBatch) -> pa.Array:
    words = WordSpans(texts, WHITE_SPACE, lower=False)
    lines = LineSpans(texts)
    words_per_line = np.diff(lines.word_bounds(words))
    char_counts = np.diff(texts.characters_before(texts.bounds))
    return make_struct_array(
        n_words=words.counts,
        word_chars=char_counts
        - count_per_sequence(texts.is_any_of(WHITE_SPACE), texts.bounds),
        n_symbols=count_per_sequence(texts.is_any_of(SYMBOLS), texts.bounds),
        n_dup_lines=count_per_sequence(
            duplicate_mask(lines.codes) & (words_per_line > 0), lines.bounds
        ),
        n_repeat_words=count_per_sequence(
            words.in_repeated_window(REPEAT_WINDOW), words.bounds
        ),
        document=_compute_digests(_normalise_lines(texts), lines.bounds),
        line_words=make_list_array(words_per_line, lines.bounds),
    )
