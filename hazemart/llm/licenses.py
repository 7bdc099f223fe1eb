"""License detection using prioritized signature rules, a keyword prefilter and overlap resolution."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import group_into_lists, make_struct_array
from hazemart.llm.columns import restore_columns, stash_columns, text_or_empty
from hazemart.llm.license_signatures import SIGNATURES, Priority, Signature
from hazemart.llm.texts import NOT_ALPHANUMERIC, TextBatch, WordSpans, map_texts

# Confidence that the text contains license terms, by evidence type.
CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.7,
    Priority.NOTICE: 0.9,
    Priority.LINK: 0.9,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}
_SCAN_SCHEMA = (
    "n_words long, detections array<struct<"
    "first_word: long, end_word: long, rule: long, label: string, confidence: double, suppressed: boolean>>"
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES, *, text: str = "text"
) -> DataFrame:
    """Detect licenses and add ``n_words``, ``detections``, ``licenses`` and ``score`` to every row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, indexed from 0. Each detection has a word span
    (``end_word`` is exclusive), the index of its ``rule`` in ``signatures``, and that rule's ``label`` and
    ``confidence``. It is ``suppressed`` if it overlaps an unsuppressed detection of higher priority or is contained
    in one of equal priority; for identical spans, the earlier rule wins. ``licenses`` lists the sorted, distinct
    labels of the unsuppressed detections, and ``score`` is their maximum confidence.

    Null or empty text yields no words, no detections and a score of 0. Rows are scanned independently in a single
    pass with no shuffle, so duplicate rows are preserved and get identical results. Existing columns with the four
    output names are overwritten.
    """
    work_df = stash_columns(
        docs,
        scanned=map_texts(
            SignatureScanner(signatures).scan, text_or_empty(text), _SCAN_SCHEMA
        ),
    )
    active_detections = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    return restore_columns(
        work_df.select("*", "scanned.*"),
        docs,
        "n_words",
        "detections",
        licenses=F.sort_array(F.array_distinct(active_detections["label"])),
        score=F.coalesce(F.array_max(active_detections["confidence"]), F.lit(0.0)),
    )


class SignatureScanner:
    """Match signatures against texts, evaluating only the rules with a keyword present in each text."""

    def __init__(self, signatures: Sequence[Signature]):
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )".encode())
            for signature in signatures
        ]
        self._priorities = [int(signature.priority) for signature in signatures]
        self._labels = pa.array(
            [signature.label for signature in signatures], pa.string()
        )
        self._confidences = np.array(
            [CONFIDENCE[signature.priority] for signature in signatures]
        )
        rules_by_keyword = defaultdict(list)
        for rule_id, signature in enumerate(signatures):
            for keyword in signature.keywords.split():
                rules_by_keyword[keyword].append(rule_id)
        self._keywords = pa.array(list(rules_by_keyword), pa.large_binary())
        self._gated = list(rules_by_keyword.values())

    def scan(self, texts: TextBatch) -> pa.Array:
        words = WordSpans(texts, NOT_ALPHANUMERIC, lower=True)
        normalized, offsets = words.spaced()
        normalized = b" " + normalized
        rows = []
        for text_id, candidate_rules in self._rules_by_text(words).items():
            word_offsets = offsets[
                words.bounds[text_id] : words.bounds[text_id + 1] + 1
            ]
            matches = [
                (*np.searchsorted(word_offsets, match.span()).tolist(), rule_id)
                for rule_id in candidate_rules
                for match in self._patterns[rule_id].finditer(
                    normalized, word_offsets[0], word_offsets[-1] + 1
                )
            ]
            rows += [
                (text_id, *detection)
                for detection in sorted(self._resolve(matches, len(word_offsets)))
            ]
        text_id, start, end, rule_id, suppressed = (
            np.array(rows, np.int64).reshape(-1, 5).T
        )
        detections = make_struct_array(
            first_word=start,
            end_word=end,
            rule=rule_id,
            label=self._labels.take(rule_id),
            confidence=self._confidences[rule_id],
            suppressed=suppressed == 1,
        )
        return make_struct_array(
            n_words=words.counts,
            detections=group_into_lists(detections, text_id, len(texts)),
        )

    def _rules_by_text(self, words: WordSpans) -> dict[int, set[int]]:
        keyword_ids = (
            pc.index_in(words.strings, value_set=self._keywords)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(keyword_ids >= 0)
        candidate_rules = defaultdict(set)
        for text_id, keyword_id in dict.fromkeys(
            zip(words.text[hits].tolist(), keyword_ids[hits].tolist())
        ):
            candidate_rules[text_id].update(self._gated[keyword_id])
        return candidate_rules

    def _resolve(
        self, matches: list[tuple[int, int, int]], n_positions: int
    ) -> Iterator[tuple[int, int, int, bool]]:
        """Resolve overlaps and yield ``(start, end, rule_id, suppressed)`` for each match.

        Tracks, per word, the maximum priority and end position of the unsuppressed detections covering it.
        """
        max_priority = [0] * n_positions
        max_end = [0] * n_positions
        for start, end, rule_id in sorted(
            matches, key=lambda m: (-self._priorities[m[2]], m[0] - m[1], m[2], m[0])
        ):
            priority = self._priorities[rule_id]
            suppressed = (
                max_end[start] >= end or max(max_priority[start:end]) > priority
            )
            yield start, end, rule_id, suppressed
            if not suppressed:
                for position in range(start, end):
                    max_priority[position], max_end[position] = priority, max(
                        max_end[position], end
                    )
