import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from hazemart.llm.license_signatures import SIGNATURES, Priority, Signature
from hazemart.llm.licenses import scan_licenses
from hazemart.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    plain_words,
    load_sample_rows,
)

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
LICENSE_NOTICE_CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\n * License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or "
    "(at your option) any later version.": ["gpl-3.0-or-later"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/ All Rights Reserved": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "Not released under the MIT license, but GPLv3.": ["gpl-3.0"],
    "mit license MIT_LICENSE apache-license": ["apache", "mit"],
    "Submit license plates; MIT licenses; émit license; mit": [],
    "license": [],
}


def test_reports_highest_priority_detections(spark):
    rows = collect_sorted(scan_licenses(documents(spark, LICENSE_NOTICE_CASES)))
    assert [row.licenses for row in rows] == list(LICENSE_NOTICE_CASES.values())
    assert [row.score for row in (rows[0], rows[1], rows[3], rows[-1])] == [
        1,
        0.9,
        0.5,
        0,
    ]


def test_resolves_overlaps_by_priority_containment_and_order(spark):
    signatures = [
        Signature(Priority.TAG, "high", "a", "a b"),
        Signature(Priority.NAME, "overlaps high", "c", "b c d"),
        Signature(Priority.NAME, "inner", "f", "f"),
        Signature(Priority.NAME, "outer", "f", "e f g"),
        Signature(Priority.NAME, "later twin", "f", "e f g"),
        Signature(Priority.NAME, "overlaps equal", "h", "g h"),
        Signature(Priority.MENTION, "under a fallen one", "d", "d"),
        Signature(Priority.TAG, "gated", "absent", "h"),
    ]
    row = scan_licenses(documents(spark, ["a b c d e f g h"]), signatures).first()
    assert row.licenses == ["high", "outer", "overlaps equal", "under a fallen one"]
    assert [
        detection.label for detection in row.detections if detection.suppressed
    ] == ["overlaps high", "later twin", "inner"]


def test_prefilter_has_no_false_negatives(spark):
    for row in scan_licenses(documents(spark, LICENSE_NOTICE_CASES)).collect():
        text = f" {' '.join(plain_words(row.text))} "
        expected = [
            (
                text.count(" ", 0, match.start()),
                text.count(" ", 0, match.end()),
                signature_index,
            )
            for signature_index, signature in enumerate(SIGNATURES)
            for match in re.finditer(f" (?:{signature.pattern})(?= )", text)
        ]
        assert [detection[:3] for detection in row.detections] == sorted(expected)


@pytest.mark.parametrize("priority", Priority)
def test_signatures_match_only_normalised_text_containing_a_keyword(priority):
    for signature in (
        signature for signature in SIGNATURES if signature.priority == priority
    ):

        @settings(
            max_examples=12, derandomize=True, deadline=None, phases=[Phase.generate]
        )
        @given(
            st.from_regex(
                signature.pattern.replace(r"\S+", "x").replace(r"\d", "4"),
                fullmatch=True,
            )
        )
        def check(signature, text):
            assert " ".join(plain_words(text)) == text and set(text.split()) & set(
                signature.keywords.split()
            )

        check(signature)


def test_query_counts_all_occurrences_of_common_phrases(spark, tables_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_NOTICE_CASES,
        *(row["text"] for row in load_sample_rows(tables_dir, "documents")),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, words in zip(
        collect_sorted(license_labels(spark, str(tmp_path))),
        map(plain_words, texts),
        strict=True,
    ):
        matches = {
            start: label
            for start in range(len(words))
            for phrase, label in LICENSE_PHRASES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        position_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
