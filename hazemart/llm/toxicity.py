"""Toxicity detection: find passages that score significantly higher than expected in clean text of the same length."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from hazemart.llm.arrays import group_into_lists, make_struct_array
from hazemart.llm.columns import restore_columns, stash_columns, text_or_empty
from hazemart.llm.examples import sample_labelled_texts
from hazemart.llm.segments import ExtremeValueLaw, find_maximal_segments
from hazemart.llm.texts import (
    NOT_ALPHANUMERIC,
    TextBatch,
    WordSpans,
    map_texts,
    iter_text_slices,
)
from hazemart.scratch import scratch_scope

# Words and stems each get this many hash slots, which fixes the model size at 16 MB.
_HASH_BITS = 20
_SLOTS = 1 << _HASH_BITS
# Stems are a word's 3- to 8-byte prefixes, hashed with Fibonacci hashing (multiplier: 2 ** 64 / golden ratio).
_STEM_MASKS = np.array([256**size - 1 for size in range(3, 9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Scores are summed in fixed point so that results do not depend on how texts are batched.
_FIXED_POINT_UNIT = 2.0**-16
_DEFAULT_SURPRISAL_THRESHOLD = float(np.log(1000))
_SCORE_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class WordOdds:
    """Document frequencies of hashed words and stems in clean and toxic examples, as ``counts[label, slot]``.

    A word's toxic rate is smoothed with a hierarchical Dirichlet prior of ``prior_weight`` pseudo-counts: the word
    backs off to its longest stem, each stem to the next shorter one, and the shortest to the global rate. An example
    counts only towards the longest stem it shares with the word. Rare words therefore carry little weight, and unseen
    inflections can back off to a stem of any length.

    Only log-odds above ``min_log_odds`` contribute, because the common words of a language or topic share a bias that
    would otherwise accumulate. ``word_cost`` is then subtracted from every word so that neutral text ends a passage.
    """

    counts: np.ndarray
    toxic_share: float
    prior_weight: float
    min_log_odds: float
    word_cost: float

    def segments(
        self, words: WordSpans, leave_out_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the start and end word indices and the log-odds of all maximal segments.

        For training examples, pass ``leave_out_labels`` to exclude each example's own counts (leave-one-out).
        """
        slots, vocab_indices = _hash_stems_and_words(words)
        counts = [self.counts[:, level] for level in slots]
        toxic_rate = self.toxic_share
        for shorter, longer in pairwise(counts):
            toxic_rate = self._updated(toxic_rate, *np.maximum(shorter - longer, 0))
        clean, toxic = counts[-1][:, vocab_indices]
        if leave_out_labels is not None:
            clean = clean - (1 - leave_out_labels)[words.text]
            toxic = toxic - leave_out_labels[words.text]
        toxic_rate = self._updated(toxic_rate[vocab_indices], clean, toxic)
        scores = (
            np.maximum(
                _logit(toxic_rate) - _logit(self.toxic_share) - self.min_log_odds, 0
            )
            - self.word_cost
        )
        starts, ends, totals = find_maximal_segments(
            np.rint(scores / _FIXED_POINT_UNIT).astype(np.int64), words.bounds
        )
        return starts, ends, totals * _FIXED_POINT_UNIT

    def _updated(self, prior_rate, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return (toxic + self.prior_weight * prior_rate) / (
            clean + toxic + self.prior_weight
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word log-odds, the null distribution of segment scores in clean text, and the surprisal threshold for significance."""

    odds: WordOdds
    chance: ExtremeValueLaw
    significant_from: float

    def score(self, texts: TextBatch) -> pa.Array:
        words = _tokenize(texts)
        starts, ends, totals = self.odds.segments(words)
        text_indices = words.text[starts]
        surprisal = self.chance.surprise(totals, words.counts[text_indices])
        margin = surprisal - self.significant_from
        is_significant = margin >= 0

        logits = np.full(len(texts), -np.inf)
        np.maximum.at(logits, text_indices, np.minimum(margin, 0))
        np.add.at(logits, text_indices[is_significant], margin[is_significant])
        passages = make_struct_array(
            start=texts.positions(
                words.starts[starts[is_significant]], text_indices[is_significant]
            ),
            end=texts.positions(
                words.ends[ends[is_significant] - 1], text_indices[is_significant]
            ),
            log_odds=totals[is_significant],
            p_value=-np.expm1(-np.exp(-surprisal[is_significant])),
        )
        return make_struct_array(
            score=np.exp(-np.logaddexp(0, -logits)),
            passages=group_into_lists(
                passages, text_indices[is_significant], len(texts)
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 200_000,
    prior_weight: float = 4.0,
    min_log_odds: float = 1.75,
    word_cost: float = 0.03,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of at most ``max_examples`` labelled documents.

    ``labels`` marks documents as 1 (toxic) or 0 (clean) by ``doc_id``. After counting, each example is scored
    leave-one-out. The extreme-value distribution is fitted to the clean examples, and the significance threshold is
    chosen to best separate the two classes. Texts are deduplicated, and null labels and ids are ignored. If either
    class has no examples, the model detects nothing.
    """
    with scratch_scope(docs.sparkSession):
        examples = sample_labelled_texts(docs, labels, label_col, max_examples).select(
            "text", "label"
        )
        partial_counts = examples.mapInArrow(
            _count_hashed_features, "cell int, examples int"
        )
        counts_df = partial_counts.groupBy("cell").agg(F.sum("examples").cast("int"))
        flat_indices, totals = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts = np.zeros((2, 2 * _SLOTS), np.int32)
        counts.flat[flat_indices] = totals
        clean, toxic = counts[:, _SLOTS:].sum(axis=1)
        if not clean or not toxic:
            empty_odds = WordOdds(
                np.zeros_like(counts), 0.5, prior_weight, min_log_odds, word_cost
            )
            return ToxicityModel(
                empty_odds, ExtremeValueLaw(), _DEFAULT_SURPRISAL_THRESHOLD
            )
        odds = WordOdds(
            counts, toxic / (clean + toxic), prior_weight, min_log_odds, word_cost
        )
        is_toxic, lengths, max_scores = _score_best_segments(examples, odds)
    null_dist = ExtremeValueLaw.fit(max_scores[~is_toxic], lengths[~is_toxic])
    return ToxicityModel(
        odds,
        null_dist,
        _select_threshold(
            null_dist.surprise(max_scores, lengths)[max_scores > 0],
            is_toxic[max_scores > 0],
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the significant toxic ``passages`` and a ``score`` from 0 to 1 to every row of ``docs``.

    Each passage has ``start`` and ``end`` offsets in code points, its ``log_odds``, and the ``p_value`` of an equally
    strong passage in clean text of the same length. The score's logit is the sum of the passages' margins over the
    significance threshold, so the score is at least 0.5 if and only if there is a passage. Lower scores indicate how
    close the best segment came to the threshold.

    Null or empty text scores 0. Rows are scored independently by their text in one pass without a shuffle, so duplicate
    rows are kept and get the same result. Existing ``score`` and ``passages`` columns are overwritten.
    """
    scored_df = stash_columns(
        docs, scored=map_texts(model.score, text_or_empty(text_col), _SCORE_SCHEMA)
    )
    return restore_columns(scored_df.select("*", "scored.*"), docs, "score", "passages")


def _tokenize(texts: TextBatch) -> WordSpans:
    return WordSpans(texts, NOT_ALPHANUMERIC, lower=True)


def _logit(p):
    return np.log(p / (1 - p))


def _hash_stems_and_words(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return a slot matrix and each token's column index in it.

    The matrix has one column per distinct word, with rows ordered from the shortest stem to the full word.
    """
    encoded = words.strings.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    stem_slots = (
        vocab.astype("S8").view("<u8") & _STEM_MASKS[:, None]
    ) * _HASH_MULTIPLIER >> (64 - _HASH_BITS)
    word_slots = np.fromiter(map(xxh32_intdigest, vocab), np.int64, len(vocab)) % _SLOTS
    return (
        np.vstack([stem_slots.astype(np.int64), _SLOTS + word_slots]),
        encoded.indices.to_numpy(),
    )


def _iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[WordSpans, np.ndarray]]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            yield _tokenize(texts), batch["label"][rows].to_numpy()


def _count_hashed_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's examples per label and slot, keyed by index into the flattened count table."""
    counts = np.zeros(4 * _SLOTS, np.int64)
    for words, labels in _iter_labelled_words(batches):
        slots, vocab_indices = _hash_stems_and_words(words)
        text_slot_keys = np.sort(
            words.text * 2 * _SLOTS + slots[:, vocab_indices], axis=None
        )
        text_indices, slot_indices = np.divmod(
            text_slot_keys[np.diff(text_slot_keys, prepend=-1) > 0], 2 * _SLOTS
        )
        np.add.at(counts, labels[text_indices] * 2 * _SLOTS + slot_indices, 1)
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": flat_indices.astype(np.int32),
            "examples": counts[flat_indices].astype(np.int32),
        }
    )


def _score_best_segments(examples: DataFrame, odds: WordOdds) -> list[np.ndarray]:
    """Return each example's toxic flag, word count and highest leave-one-out segment log-odds."""

    def score_partition(batches):
        for words, labels in _iter_labelled_words(batches):
            starts, _, totals = odds.segments(words, labels)
            max_scores = np.zeros(len(labels))
            np.maximum.at(max_scores, words.text[starts], totals)
            yield pa.record_batch(
                {"toxic": labels == 1, "length": words.counts, "best": max_scores}
            )

    scores = examples.mapInArrow(
        score_partition, "toxic boolean, length long, best double"
    ).toArrow()
    sorted_scores = scores.sort_by(
        [(name, "ascending") for name in scores.column_names]
    )
    return [column.to_numpy() for column in sorted_scores.columns]


def _select_threshold(surprisal: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the surprisal threshold that minimises misclassifications.

    Uses the midpoint of the best gap between examples, capped at the larger of the default threshold and the gap's
    lower bound plus one, so that it is no stricter than needed to rule out chance matches.
    """
    if not is_toxic.any():
        return _DEFAULT_SURPRISAL_THRESHOLD
    order = np.argsort(surprisal, kind="stable")
    edges = np.concatenate(
        [
            [min(surprisal.min() - 1, _DEFAULT_SURPRISAL_THRESHOLD)],
            surprisal[order],
            [surprisal.max() + 1],
        ]
    )
    errors = np.concatenate([[0], np.cumsum(np.where(is_toxic[order], 1, -1))])
    split = np.argmin(errors)
    return float(
        min(
            edges[split : split + 2].mean(),
            max(edges[split] + 1, _DEFAULT_SURPRISAL_THRESHOLD),
        )
    )
