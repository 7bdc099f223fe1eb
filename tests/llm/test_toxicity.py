import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazemart.llm.arrays import sizes_to_offsets
from hazemart.llm.queries import toxicity_scores
from hazemart.llm.segments import ExtremeValueLaw, find_maximal_segments
from hazemart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, collect_sorted, generate_text, load_sample_rows

# Synthetic test data: nonsense words used as placeholders for insults.
TOXIC_TEXT = "grrzap blorgs grrzap"


def find_segments_recursively(scores, low, high):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_segments_recursively(scores, low, start),
        (start, end, total),
        *find_segments_recursively(scores, end, high),
    ]


@given(st.lists(st.lists(st.integers(-5, 4), max_size=25), max_size=4))
def test_finds_all_maximal_segments(sequences):
    scores = sum(sequences, [])
    offsets = sizes_to_offsets(list(map(len, sequences)))
    expected = [
        segment
        for low, high in zip(offsets, offsets[1:])
        for segment in find_segments_recursively(scores, low, high)
    ]
    assert (
        list(zip(*find_maximal_segments(np.array(scores, np.int64), offsets)))
        == expected
    )


def test_extreme_value_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    true_distribution = ExtremeValueLaw(rate=1.5, log_k=-3.0)
    lengths = rng.integers(10, 5000, 20_000)
    max_scores = (
        rng.gumbel(size=len(lengths)) - true_distribution.surprise(0, lengths)
    ) / true_distribution.rate
    fitted = ExtremeValueLaw.fit(max_scores, lengths)
    assert (fitted.rate, fitted.log_k) == pytest.approx(
        (true_distribution.rate, true_distribution.log_k), rel=0.07
    )


def test_finds_all_toxic_passages_with_correct_offsets(spark):
    train_df = documents(
        spark,
        [
            f"{generate_text(n, 60, 300)} {TOXIC_TEXT * (n % 8 == 0)}"
            for n in range(400)
        ],
    )
    model = fit_toxicity(
        train_df,
        train_df.select(
            "doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic")
        ),
    )
    two_passage_text = f"Été 😀 {generate_text(1, 900, 300)} {TOXIC_TEXT.upper()}! {generate_text(2, 3000, 300)} {TOXIC_TEXT}"
    toxic, clean, empty = collect_sorted(
        score_toxicity(
            documents(spark, [two_passage_text, generate_text(3, 4000, 300), None]),
            model,
        )
    )
    assert [
        two_passage_text[passage.start : passage.end] for passage in toxic.passages
    ] == [TOXIC_TEXT.upper(), TOXIC_TEXT]
    assert toxic.score > 0.5 > clean.score
    assert (clean.passages, empty.passages, empty.score) == ([], [], 0)


@pytest.mark.parametrize("stem, harmless", [("zug", "zup"), ("grrzapzu", "grrzapzo")])
def test_generalises_to_unseen_inflections_of_short_and_long_stems(
    spark, stem, harmless
):
    def generate_inflections(prefix, seed):
        return " ".join(
            f"{prefix}{suffix}" for suffix in generate_text(seed, 3, 10**9).split()
        )

    texts = [
        f"{generate_text(n, 60, 300)} {generate_inflections(harmless if n % 8 else stem, n)}"
        for n in range(400)
    ]
    train_df = documents(spark, texts)
    model = fit_toxicity(
        train_df,
        train_df.select(
            "doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic")
        ),
    )
    unseen_df = documents(
        spark,
        [
            f"{generate_text(1, 60, 300)} {prefix}wy {prefix}xy {prefix}yy"
            for prefix in (stem, harmless)
        ],
    )
    toxic, clean = collect_sorted(score_toxicity(unseen_df, model))
    assert toxic.score > 0.5 > clean.score


def test_single_class_training_data_yields_zero_scores(spark):
    docs = documents(spark, [TOXIC_TEXT, generate_text(1, 20)])
    model = fit_toxicity(
        docs,
        spark.createDataFrame([(0, 1), (1, None), (None, 0)], "doc_id long, toxic int"),
    )
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0, 0]


def test_held_out_accuracy(spark, tables_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in load_sample_rows(tables_dir, "labels", "sf0.1")
    }
    rows = toxicity_scores(spark, f"{tables_dir}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5) == (row.n_passages > 0)
        for row in rows
    )
    clean, toxic = (
        [row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.01
