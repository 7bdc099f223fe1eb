"""Check how every operator handles nulls, duplicates, long texts, empty tables and conflicting column names."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazemart.llm.credentials import scan_secrets
from hazemart.llm.decontamination import find_contamination
from hazemart.llm.licenses import scan_licenses
from hazemart.llm.line_quality import fit_line_quality, score_line_quality
from hazemart.llm.mixing import plan_mix
from hazemart.llm.quality_rules import judge_quality
from hazemart.llm.queries import TOKENIZER, TRAINING_MIX
from hazemart.llm.simhash import group_near_duplicates
from hazemart.llm.token_counts import count_tokens, tokenizer_path
from hazemart.llm.toxicity import fit_toxicity, score_toxicity
from hazemart.llm.urls import filter_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import checks_in_flight, get_physical_plan

CONFLICTING_COLUMNS = (
    "score SIZE key host kept n_words passages lines secrets taken fingerprint component_id detections matches "
    "n_tokens verdict block bits possible group range count label aside_0 aside_1 _salt _slot row_key a.b `c"
).split()


def labels(docs):
    return docs.select("doc_id", F.nullif(F.col("doc_id") % 3, F.lit(2)).alias("label"))


def items(docs):
    return docs.where("doc_id < 9").select(F.col("doc_id").alias("item_id"), "text")


OPERATORS = {
    "quality_rules": judge_quality,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, labels(docs), "label")
    ),
    "secrets": scan_secrets,
    "mixing": lambda docs: plan_mix(docs, TRAINING_MIX),
    "line_quality": lambda docs: score_line_quality(
        docs, fit_line_quality(docs, labels(docs), "label")
    ),
    "licenses": scan_licenses,
    "decontamination": lambda docs: find_contamination(docs, items(docs)),
    "simhash": group_near_duplicates,
    "urls": lambda docs: filter_urls(
        docs, docs.select(F.col("text").alias("url")), url="text"
    ),
    "tokens": lambda docs: count_tokens(docs, tokenizer_path(TOKENIZER)),
}
BUILT_IN_ONLY = ("secrets", "mixing", "urls")


def make_edge_case_documents(spark):
    long_texts = [
        generate_text(1, 200_000),
        "x" * 300_000,
        "a b.\n" * 20_000,
        "http://example.org/" + "a/" * 100_000,
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, "twice", "twice", "same id", "no id", None]
    ids = [*range(len(texts) - 5), 50, 50, 50, None, None]
    return documents(
        spark, texts, ids, [None if n % 3 == 0 else "web" for n in range(len(texts))]
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark):
    def check(name):
        docs = make_edge_case_documents(spark)
        baseline_df = OPERATORS[name](docs)
        conflicting_df = OPERATORS[name](
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
        )
        result_columns = [column for column in baseline_df.columns if column != "text"]
        rows = conflicting_df.drop("text").collect()
        assert Counter(row.doc_id for row in rows) == Counter(
            row.doc_id for row in docs.collect()
        )
        assert sorted(
            repr([row[column] for column in result_columns]) for row in rows
        ) == sorted(
            repr(list(row)) for row in baseline_df.select(result_columns).collect()
        )
        passthrough_columns = (
            []
            if name == "simhash"
            else [
                column
                for column in CONFLICTING_COLUMNS
                if column.lower() not in result_columns
            ]
        )
        assert all(
            row[column] == "mine" for row in rows for column in passthrough_columns
        )
        assert name not in BUILT_IN_ONLY or not re.search(
            "Python|Arrow|Pandas", get_physical_plan(baseline_df)
        )

    with checks_in_flight(request, check) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_hollow_tables(request, spark):
    def check(name):
        assert OPERATORS[name](documents(spark, [])).collect() == []
        assert (
            len(OPERATORS[name](documents(spark, [None], [None], [None])).collect())
            == 1
        )

    with checks_in_flight(request, check) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_column_names(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_and_all_null_input(on_hollow_tables, name):
    on_hollow_tables[name].result()
