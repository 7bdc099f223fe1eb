import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh3_128_digest

from hazemart.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    judge_quality,
)
from hazemart.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    ascii_lower,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    rows_of,
    new_session_with_settings,
)


def normalised(line):
    return re.sub(
        "[0-9]", "0", re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]", "", ascii_lower(line))
    )


def get_exempt_lines(distinct_docs, thresholds):
    """Yield each document with the lines exempt from boilerplate removal because it represents its near-duplicates.

    `distinct_docs` maps the normalised lines of each distinct document on one host to its per-line word counts.
    """

    def count_words(lines, selected_lines):
        return sum(
            word_count
            for line, word_count in zip(lines, distinct_docs[lines])
            if line in selected_lines
        )

    doc_frequency = Counter(
        line for lines in distinct_docs for line in set(lines) if line
    )
    candidates_by_line = defaultdict(list)
    shared_lines = {line for line in doc_frequency if doc_frequency[line] > 1}
    for lines, word_counts in distinct_docs.items():
        shared_words = count_words(lines, shared_lines)
        if sum(word_counts) - shared_words < thresholds.min_share_left * sum(
            word_counts
        ):
            for line in set(lines):
                candidates_by_line[line].append(
                    (shared_words, xxh3_128_digest("\n".join(lines).encode()), lines)
                )
    max_frequency = max(
        thresholds.line_documents, thresholds.line_share * len(distinct_docs)
    )
    owners = {
        line: max(candidates)[-1]
        for line, candidates in candidates_by_line.items()
        if max_frequency < doc_frequency[line] < 2 * len(candidates)
    }
    for lines in distinct_docs:
        owned_lines = {line for line in lines if owners.get(line) == lines}
        yield lines, (
            owned_lines
            if 2 * count_words(lines, owned_lines) >= count_words(lines, owners)
            else set()
        )


def brute_force_quality_metrics(texts, hosts, thresholds=QualityThresholds()):
    docs_by_host = defaultdict(dict)
    for text, host in zip(texts, hosts):
        lines, words = zip(
            *[
                (normalised(line), len(split_words(line)))
                for line in (text or "").split("\n")
            ]
        )
        docs_by_host[host][lines] = max(words, docs_by_host[host].get(lines, ()))
    doc_frequency = Counter(
        (host, line)
        for host in docs_by_host
        for lines in docs_by_host[host]
        for line in set(lines)
        if line
    )
    exempt_by_host = {
        host: dict(get_exempt_lines(docs_by_host[host], thresholds))
        for host in docs_by_host
    }
    for text, host in zip(texts, hosts):
        words, lines = split_words(text), (text or "").split("\n")
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        non_blank_lines = [line for line in lines if split_words(line)]
        max_frequency = max(
            thresholds.line_documents, thresholds.line_share * len(docs_by_host[host])
        )
        exempt_lines = exempt_by_host[host][tuple(map(normalised, lines))]
        retained_lines = [
            line
            for line in lines
            if doc_frequency[host, normalised(line)] <= max_frequency
            or normalised(line) in exempt_lines
        ]
        remaining_words = len(split_words("\n".join(retained_lines)))
        failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        yield {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
            "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": failed,
            "kept": not failed
            and remaining_words >= 10
            and remaining_words >= thresholds.min_share_left * len(words),
            "n_removed_lines": len(lines) - len(retained_lines),
            "n_words_left": remaining_words,
        }


def assert_matches_brute_force(result_df, texts, hosts):
    expected = list(brute_force_quality_metrics(texts, hosts))
    assert [
        {name: row[name] for name in expected[0]} for row in collect_sorted(result_df)
    ] == expected


def test_query_matches_brute_force(spark, tables_dir):
    rows = load_sample_rows(tables_dir, "documents")
    result_df = quality_verdicts(spark, f"{tables_dir}/sf0.01")
    assert_matches_brute_force(
        result_df, [row["text"] for row in rows], [row["source"] for row in rows]
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_edge_case_texts_and_null_host_match_brute_force(spark, settings):
    texts = (
        EDGE_CASE_TEXTS
        + [
            f"Page {n}, all ours!\n{generate_text(n, 2 * n)}\n\nPAGE {9 - n} all  ours"
            for n in range(10)
        ]
        * 2
    )
    hosts = [None] * (len(texts) - 10) + ["a", "b"] * 5
    result_df = judge_quality(
        documents(new_session_with_settings(spark, settings), texts, sources=hosts)
    )
    assert_matches_brute_force(result_df, texts, hosts)


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    footer = generate_text(99, 50)
    texts = [f"{generate_text(n, 30)}\n{footer}" for n in range(7)] + [
        f"{footer}\n{generate_text(7, 12)}"
    ]
    filtered_df = apply_quality_rules(
        documents(spark, texts, sources=["b"] + ["a"] * 7)
    )
    assert rows_of(filtered_df, "doc_id", "text") == [
        (0, texts[0]),
        *[(n, generate_text(n, 30)) for n in range(1, 7)],
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)


def test_removes_tens_of_thousands_of_shared_lines_from_long_documents(spark):
    boilerplate = generate_text(99, 60_000, 10**12).replace(" ", "\n")
    filtered_df = apply_quality_rules(
        documents(
            spark, [f"{boilerplate}\n{generate_text(n, 25_000)}" for n in range(6)]
        )
    )
    assert rows_of(filtered_df, "doc_id", "text") == [
        (n, generate_text(n, 25_000)) for n in range(6)
    ]


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    assert (
        apply_quality_rules(documents(spark, [generate_text(1, 40)] * 30)).count() == 30
    )


def test_line_share_threshold_is_relative_to_host_size(spark):
    docs = documents(
        spark, [generate_text(n, 20) + "\nshared line" * (n < 8) for n in range(40)]
    )
    for share, expected_count in [(0, 8), (0.1, 8), (0.2, 0)]:
        assert (
            judge_quality(docs, QualityThresholds(line_share=share))
            .filter("n_removed_lines > 0")
            .count()
            == expected_count
        )
    with pytest.raises(ValueError, match="line_share"):
        QualityThresholds(line_share=-0.1)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_line_in_six_documents_is_boilerplate_on_large_host(spark, settings):
    bodies = [generate_text(n, 30) for n in range(4000)]
    footer = generate_text(5000, 50)
    quote = generate_text(5001, 8)
    expected = [
        f"{text}\n{quote}" if 10 <= n < 15 else text for n, text in enumerate(bodies)
    ]
    texts = [
        f"{text}\n{footer}" if n < 5 else text for n, text in enumerate(expected)
    ] + [f"{footer}\nread on"]
    filtered_df = apply_quality_rules(
        documents(new_session_with_settings(spark, settings), texts)
    )
    assert rows_of(filtered_df, "doc_id", "text") == list(enumerate(expected))


def test_keeps_one_full_text_without_boilerplate_per_near_duplicate_group(spark):
    passage_variants = [
        f"{generate_text(100, 80)}\n{generate_text(n, 3)}" for n in range(30)
    ]
    edited_variants = [
        "\n".join(
            generate_text(200 + line, 20) + " too" * (line == n) for line in range(12)
        )
        for n in range(12)
    ]
    unique_texts = [generate_text(300 + n, 30) for n in range(50)]
    filtered_df = apply_quality_rules(
        documents(
            spark,
            [
                f"Home | About\n{text}"
                for text in passage_variants + edited_variants + unique_texts
            ],
        )
    )
    first, second, *rest = [row.text for row in collect_sorted(filtered_df)]
    assert (
        first in passage_variants and second in edited_variants and rest == unique_texts
    )


def test_removes_correct_line_from_texts_differing_in_blank_lines(spark):
    body = generate_text(0, 20)
    texts = [
        f"Menu\n\n{body}",
        f"\nMenu\n{body}",
        *[f"Menu\n{generate_text(n, 20)}" for n in range(1, 7)],
    ]
    filtered_df = apply_quality_rules(documents(spark, texts))
    assert [row.text for row in collect_sorted(filtered_df)] == [
        text.replace("Menu\n", "") for text in texts
    ]
