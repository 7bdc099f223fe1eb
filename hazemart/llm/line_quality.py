"""Line-level quality classifier: a linear-chain CRF that labels lines good or bad using neighbouring lines as context."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    sizes_to_offsets,
    count_per_sequence,
    make_list_array,
    owners,
    factorize_rows,
    duplicate_mask,
    make_struct_array,
)
from hazemart.llm.columns import restore_columns, stash_columns, text_or_empty
from hazemart.llm.crf import ChainField
from hazemart.llm.examples import sample_labelled_texts
from hazemart.llm.texts import WHITE_SPACE, LineSpans, TextBatch, WordSpans, map_texts
from hazemart.scratch import scratch_scope

# Each class contributes one feature, based on the fraction of a line's bytes in that class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    " \t",
)
_SENTENCE_ENDS = np.frombuffer(b".!?\"')", np.uint8)
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 10
_SCORE_SCHEMA = (
    "score double, lines array<struct<line: int, p_good: double, good: boolean>>"
)


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 10_000,
    max_lines: int = 100_000,
    chain_length: int = 64,
    ridge: float = 0.05,
) -> ChainField:
    """Train a line quality model on the ``text`` of ``docs``, with ``labels`` (1 good, 0 bad) joined on ``doc_id``.

    Samples whole documents in hash order, up to ``max_examples`` documents and ``max_lines`` lines in total. Lines
    inherit their document's label, so no single document contains a label transition. To provide transitions, the
    documents are concatenated and split into sequences of ``chain_length`` lines.

    Texts are deduplicated, and null labels and ids are ignored. With no training examples, the model predicts 0.5
    for every line.
    """
    with scratch_scope(docs.sparkSession):
        examples_df = sample_labelled_texts(docs, labels, label, max_examples)
        examples_df = examples_df.withColumn(
            "lines", F.regexp_count("text", F.lit("\n")) + 1
        )
        examples_df = examples_df.filter(F.col("lines") <= max_lines)
        line_counts = sorted(examples_df.select("key", "lines").collect())
        n_selected = np.searchsorted(
            np.cumsum([row.lines for row in line_counts]), max_lines, "right"
        )
        train_df = (
            examples_df.filter(F.col("key") < line_counts[n_selected].key)
            if n_selected < len(line_counts)
            else examples_df
        )
        features_col = map_texts(
            _extract_flat_features, F.col("text"), "array<float>"
        ).alias("features")
        sample = train_df.select("key", "label", features_col).toArrow()

    sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    flat_features = sample["features"].combine_chunks()
    features = (
        flat_features.flatten().to_numpy().reshape(-1, _NUM_LINE_FEATURES).astype(float)
    )
    line_labels = np.repeat(
        sample["label"].to_numpy(),
        flat_features.value_lengths().to_numpy() // _NUM_LINE_FEATURES,
    )
    chain_bounds = np.append(np.arange(0, len(features), chain_length), len(features))
    return ChainField.fit(
        _add_neighbour_features(features, chain_bounds),
        chain_bounds,
        line_labels,
        ridge,
    )


def score_line_quality(
    docs: DataFrame, model: ChainField, *, text: str = "text"
) -> DataFrame:
    """Add per-line predictions (``lines``) and a quality ``score`` from 0 to 1 to every row of ``docs``.

    Each non-blank line gets its line number (0-based, including blank lines), its forward-backward marginal
    ``p_good``, and the label ``good``. The score is the mean marginal, weighted by line length in code points.

    Null or blank text yields no lines and a score of 0. Rows are scored independently from their text in a single
    pass with no shuffle, so duplicate rows are preserved and get identical results. Existing ``score`` and ``lines``
    columns are overwritten.
    """

    def score_batch(texts: TextBatch) -> pa.Array:
        features, bounds, line_numbers, lengths = _extract_line_features(texts)
        p_good = model.marginals(_add_neighbour_features(features, bounds), bounds)
        text_ids = owners(bounds)
        total_lengths = np.maximum(np.bincount(text_ids, lengths, len(texts)), 1)
        lines = make_struct_array(
            line=line_numbers.astype(np.int32), p_good=p_good, good=p_good >= 0.5
        )
        return make_struct_array(
            score=np.bincount(text_ids, lengths * p_good, len(texts)) / total_lengths,
            lines=make_list_array(lines, bounds),
        )

    work_df = stash_columns(
        docs, scored=map_texts(score_batch, text_or_empty(text), _SCORE_SCHEMA)
    )
    return restore_columns(work_df.select("*", "scored.*"), docs, "score", "lines")


def _extract_line_features(texts: TextBatch) -> tuple[np.ndarray, ...]:
    """Return the feature matrix, per-text offsets, line numbers and lengths of the non-blank lines."""
    words = WordSpans(texts, WHITE_SPACE, lower=False)
    lines = LineSpans(texts)
    word_bounds = lines.word_bounds(words)
    non_blank = np.flatnonzero(np.diff(word_bounds))
    n_bytes = np.diff(lines.byte_bounds)[non_blank] - 1
    n_words = np.diff(word_bounds)[non_blank]

    def byte_fraction(characters: str) -> np.ndarray:
        return (
            count_per_sequence(texts.is_any_of(characters.encode()), lines.byte_bounds)[
                non_blank
            ]
            / n_bytes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return count_per_sequence(mask, word_bounds)[non_blank] / n_words

    first_bytes = texts.data[words.starts]
    columns = [
        np.ones(len(non_blank)),
        np.log(n_bytes) / 8,
        1 / n_words,
        *(np.sqrt(byte_fraction(characters)) for characters in _BYTE_CLASSES),
        word_fraction(words.ends - words.starts <= 3),
        word_fraction(
            np.isin(first_bytes, np.frombuffer(string.punctuation.encode(), np.uint8))
        ),
        word_fraction(duplicate_mask(factorize_rows(owners(word_bounds), words.codes))),
        word_fraction(words.in_repeated_window(4)),
        duplicate_mask(lines.codes)[non_blank],
        np.isin(
            first_bytes[word_bounds[non_blank]],
            np.frombuffer(string.ascii_lowercase.encode(), np.uint8),
        ),
        np.isin(
            texts.data[words.ends[word_bounds[non_blank + 1] - 1] - 1], _SENTENCE_ENDS
        ),
    ]
    line_numbers = non_blank - lines.bounds[lines.text[non_blank]]
    lengths = np.diff(texts.characters_before(lines.byte_bounds))[non_blank] - 1
    return (
        np.stack(columns, axis=1, dtype=np.float32),
        np.searchsorted(non_blank, lines.bounds),
        line_numbers,
        lengths,
    )


def _extract_flat_features(texts: TextBatch) -> pa.Array:
    features, bounds, _, _ = _extract_line_features(texts)
    return make_list_array(
        features.ravel(), sizes_to_offsets(np.diff(bounds) * _NUM_LINE_FEATURES)
    )


def _add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each line, zero-padded at sequence boundaries."""
    is_boundary = np.isin(np.arange(len(features) + 1), bounds)[:, None]
    prev_features = np.roll(features, 1, axis=0) * ~is_boundary[:-1]
    next_features = np.roll(features, -1, axis=0) * ~is_boundary[1:]
    return np.hstack([features, prev_features, next_features])
