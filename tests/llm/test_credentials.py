import hashlib
import random
import re

import pytest
import regex

from hazemart.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    redact_secrets,
    scan_secrets,
)
from hazemart.llm.queries import secret_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    load_sample_rows,
)
from tests.support import LARGE_DATA_SETTINGS, new_session_with_settings

# All credentials in this file are fake test data.
ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
RANDOM = "MadeUp0ForTheTest1Only2xyz"
FRAGMENTS = [
    *(
        "password",
        "API_KEY",
        "Token",
        "ſecret",
        "pwd",
        "user",
        "host",
        "=",
        "=",
        ": ",
        " = ",
        '"',
        "abc",
        "abcdefgh",
    ),
    *(
        ACCESS,
        "AKIA123",
        HEX,
        HEX[:23],
        RANDOM,
        "db://bob:hunter2@example.org:5432",
        "https://example.org/a",
    ),
    *(" ", " ", " ", "\n", "\n\n", "\n[other]\n", "é😀", "x" * 19),
]
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def generate_random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def find_base_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def brute_force_spans(text, max_distance):
    boundaries = [
        match.start()
        for match in re.finditer(r"\n(?=[ \t\r]*(\n|\[[^\]\n]+\][ \t\r]*\n))", text)
    ]
    candidates = sorted(
        (
            match.start(),
            rank,
            match.end(),
            sum(offset <= match.start() for offset in boundaries),
            rule,
        )
        for rank, rule in enumerate(CREDENTIAL_PATTERNS)
        for match in regex.finditer(rule.pattern, text, regex.ASCII)
        if regex.search(rule.check, match[0])
    )
    for start, _, end, scope, rule in candidates:
        is_linked = any(
            scope == other_scope
            and (rule.role == SECRET) != (other_rule.role == SECRET)
            and max(other_start - end, start - other_end) <= max_distance
            for other_start, _, other_end, other_scope, other_rule in candidates
        )
        if is_linked or rule.strong:
            yield start, end, rule.kind, rule.role, is_linked


def test_secret_spans_reports_all_base_spans(spark, tables_dir, tmp_path):
    samples = [row["text"] for row in load_sample_rows(tables_dir, "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        *generate_random_texts(600),
        *samples,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted(secret_spans(spark, str(tmp_path))), texts, strict=True
    ):
        spans = find_base_spans(text)
        assert [row[f"n_{kind}"] for kind in BASE_PATTERNS] == [
            sum(span.startswith(kind) for span in spans) for kind in BASE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in BASE_PATTERNS
        ] == spans


@pytest.mark.parametrize(
    ("reach", "settings"), [(0, {}), (7, {}), (200, LARGE_DATA_SETTINGS)]
)
def test_interval_join_matches_brute_force(spark, reach, settings):
    texts = generate_random_texts(400)
    rows = collect_sorted(
        scan_secrets(
            documents(new_session_with_settings(spark, settings), texts), reach=reach
        )
    )
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        list(brute_force_spans(text, reach)) for text in texts
    ]


def test_redacts_weak_matches_only_when_paired_in_same_scope(spark):
    unchanged_texts = [
        None,
        RANDOM,
        "user=bob@example.org host=db",
        "user=bob\n\npwd=1234",
        f"user=bob{' ' * 201}pwd=1234",
    ]
    expected_redactions = {
        "user=bob\npwd=1234 stays": "X\nX stays",
        "bob@example.org, pin: 1234": "X, X",
        f"😀 {ACCESS} and {RANDOM}.": "😀 X and X.",
        "see db://bob:hunter2@example.org:5432/data": "see X/data",
        f'\ufeffé token = "{HEX}\ufeff" {HEX}': '\ufeffé X\ufeff" X',
        f"{HEX} é " * 20_000: "X é " * 20_000,
    }
    redacted = collect_sorted(
        redact_secrets(
            documents(spark, [*unchanged_texts, *expected_redactions]), marker="X"
        )
    )
    assert [row.text for row in redacted] == [
        *unchanged_texts,
        *expected_redactions.values(),
    ]
