import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemart.llm.crf import ChainField
from hazemart.llm.line_quality import fit_line_quality, score_line_quality
from hazemart.llm.queries import quality_scores
from tests.llm.corpus import documents, collect_sorted, generate_text, load_sample_rows

RNG = np.random.default_rng(3)
FEATURES = RNG.normal(size=(10, 3))
LABELS = RNG.integers(0, 2, 10)
BOUNDS = np.array([0, 0, 1, 6, 6, 10])
PARAMETERS = RNG.normal(size=7)


def make_chain_field(parameters):
    return ChainField(parameters[:3], parameters[3:].reshape(2, 2))


def brute_force_marginals_and_nll(crf):
    """Compute the marginals and the negative log-likelihood of LABELS by enumerating all labellings of each chain."""
    marginals, loss = [], 0
    for chain in map(slice, BOUNDS, BOUNDS[1:]):
        emissions = FEATURES[chain] @ crf.weights
        weights = {
            labels: np.exp(
                emissions @ labels
                + sum(crf.transitions[pair] for pair in zip(labels, labels[1:]))
            )
            for labels in product((0, 1), repeat=len(emissions))
        }
        total = sum(weights.values())
        marginals += list(
            sum(np.array(labels) * weight for labels, weight in weights.items()) / total
        )
        loss -= np.log(weights[tuple(LABELS[chain])] / total)
    return marginals, loss


def test_marginals_loss_and_gradient_match_enumeration():
    crf = make_chain_field(PARAMETERS)
    marginals, loss = brute_force_marginals_and_nll(crf)
    numerical_gradient = [
        (
            brute_force_marginals_and_nll(make_chain_field(PARAMETERS + 1e-6 * step))[1]
            - loss
        )
        / 1e-6
        for step in np.eye(7)
    ]
    actual_loss, gradient = crf.loss(FEATURES, BOUNDS, LABELS)
    assert crf.marginals(FEATURES, BOUNDS) == pytest.approx(marginals)
    assert (actual_loss, gradient) == (
        pytest.approx(loss),
        pytest.approx(numerical_gradient, abs=1e-4),
    )


def test_fit_converges_to_optimum():
    crf = ChainField.fit(FEATURES, BOUNDS, LABELS, ridge=1.0)
    parameters = np.append(crf.weights, crf.transitions)
    assert crf.loss(FEATURES, BOUNDS, LABELS)[1] + parameters == pytest.approx(
        0, abs=0.02
    )


def good_line(seed):
    return generate_text(seed, 12).capitalize() + "."


def bad_line(seed):
    # Synthetic test data: deliberately corrupted text.
    return generate_text(seed, 12).replace(" ", "### ")


def make_training_set(spark):
    texts = [
        "\n".join((good_line if n % 3 else bad_line)(10 * n + k) for k in range(5))
        for n in range(200)
    ]
    docs = documents(spark, texts)
    return docs, docs.select(
        "doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    model = fit_line_quality(*make_training_set(spark), max_examples=150, max_lines=600)
    lines = [
        good_line(1),
        good_line(2),
        "",
        bad_line(3),
        bad_line(4),
        bad_line(5),
        " ",
        good_line(6),
        good_line(7),
    ]
    mixed, blank = collect_sorted(
        score_line_quality(documents(spark, ["\n".join(lines), " \n"]), model)
    )
    assert [(line.line, line.good) for line in mixed.lines] == [
        (n, "#" not in lines[n]) for n in (0, 1, 3, 4, 5, 7, 8)
    ]
    lengths = [len(lines[line.line]) for line in mixed.lines]
    assert mixed.score == pytest.approx(
        np.average([line.p_good for line in mixed.lines], weights=lengths)
    )
    assert (blank.score, blank.lines) == (0, [])


def test_scores_are_neutral_without_labelled_examples(spark):
    docs, labels = make_training_set(spark)
    model = fit_line_quality(docs, labels.withColumn("quality", F.lit(None)))
    assert {row.score for row in score_line_quality(docs, model).collect()} == {0.5}


def test_held_out_accuracy(spark, tables_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in load_sample_rows(tables_dir, "labels", "sf0.1")
    }
    rows = quality_scores(spark, f"{tables_dir}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    bad, good = (
        [row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.05
