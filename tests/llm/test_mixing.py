from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazemart.llm.mixing import (
    MixConfig,
    cycling_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from hazemart.llm.queries import TRAINING_MIX, source_mix_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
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


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_exact_mix(plan, texts, sources):
    sizes = Counter()
    sampled_sizes = Counter()
    truncated_counts = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes)
    for row, text, source in zip(collect_sorted(plan), texts, sources, strict=True):
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
        sampled_sizes[source] += row.taken
        truncated_counts[source] += row.taken % max(row.size, 1) > 0
    assert (
        sampled_sizes == pytest.approx(targets, abs=0.5)
        and max(truncated_counts.values()) == 1
    )


def test_query_meets_every_source_target(spark, tables_dir):
    rows = load_sample_rows(tables_dir, "documents")
    plan = source_mix_plan(spark, f"{tables_dir}/sf0.01")
    assert_exact_mix(
        plan, [row["text"] for row in rows], [row["source"] for row in rows]
    )


def test_edge_case_mix_is_exact_and_independent_of_partitioning(spark):
    texts = [None, *EDGE_CASE_TEXTS, *(generate_text(n, n % 50) for n in range(300))]
    sources = [
        "wordless",
        *(["hot", "hot", "hot", None, "", "Z", "é", "😀", "\uffff"] * 40),
    ][: len(texts)]
    plan = plan_mix(documents(spark, texts, sources=sources), TRAINING_MIX)
    assert_exact_mix(plan, texts, sources)
    session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 7}
    )
    assert collect_sorted(
        plan_mix(
            documents(session, texts, sources=sources).repartition(5), TRAINING_MIX
        )
    ) == collect_sorted(plan)


def test_mix_repeats_epochs_and_truncates_one_text(spark):
    docs = documents(
        spark,
        [" a  b\nc d"] * 2 + ["e f g h"],
        ids=[None] * 3,
        sources=["x", "x", "left out"],
    )
    mixed_df = mix_sources(
        docs, MixConfig(named_weights({"x": 1, "absent": 9}), volume=19 / 12)
    )
    assert rows_of(mixed_df, "epoch", "text") == [
        *[(0, " a  b\nc d")] * 2,
        *[(1, " a  b\nc d")] * 2,
        (2, " a  b\nc"),
    ]


def test_volume_is_capped_by_max_epochs(spark):
    docs = documents(spark, ["a", "b", "c"], sources=["x", "y", "y"])
    plan = plan_mix(
        docs,
        MixConfig(cycling_weights([1, 9]), volume=10, max_epochs=3),
        size=F.col("doc_id") * 7 - 1,
    )
    assert rows_of(plan, "doc_id", "taken") == [(0, 0), (1, 18), (2, 39)]


def test_seed_determines_sampled_documents(spark):
    docs = documents(spark, ["a b"] * 200)
    samples = [
        plan_mix(docs, MixConfig(cycling_weights([1]), volume=0.5, seed=seed)).filter(
            "taken > 0"
        )
        for seed in (1, 2)
    ]
    first, second = (set(rows_of(sample_df, "doc_id")) for sample_df in samples)
    assert len(first) == len(second) == 100 and 30 < len(first & second) < 70


def test_cutoff_matches_sequential_scan_in_hash_order(spark):
    docs = documents(spark, [generate_text(n, n % 9) for n in range(900)])
    plan = plan_mix(docs, MixConfig(named_weights({"web": 1}), volume=0.37, seed=3))
    rows = collect_sorted(
        plan.withColumn("key", F.xxhash64(F.lit(3), "doc_id", "text")), "key"
    )
    remaining_budget = round(0.37 * sum(row.size for row in rows))
    for row in rows:
        assert row.taken == min(row.size, remaining_budget)
        remaining_budget -= row.taken


def test_mix_does_not_shuffle_texts(spark):
    mixed_df = mix_sources(
        documents(spark, [generate_text(n, 9) for n in range(50)]),
        MixConfig(named_weights({"web": 1}), 1.5),
    )
    assert "hashpartitioning" not in get_physical_plan(
        mixed_df
    ) and "Window" not in get_physical_plan(mixed_df)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_duplicates_at_cutoff_span_partitions_and_meet_target_exactly(spark, settings):
    session = new_session_with_settings(
        spark, settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    docs = documents(
        session,
        ["a b c"] * 3300,
        ids=[7] * 3300,
        sources=[None] * 3000 + ["cold"] * 300,
    )
    plan = plan_mix(
        docs, MixConfig(named_weights({None: 10, "cold": 1}), volume=5500 / 9900)
    )
    rows = plan.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.taken for row in rows if row.source is None) == {
        3: 1666,
        2: 1,
        0: 1333,
    }
    assert Counter(row.taken for row in rows if row.source == "cold") == {
        3: 166,
        2: 1,
        0: 133,
    }
    assert len({row.task for row in rows if row.source is None}) > 1


def test_other_columns_break_ties_between_equal_ids_and_texts(spark):
    docs = documents(spark, ["a b"] * 40).withColumns(
        {"shelf": F.col("doc_id"), "doc_id": F.lit(1)}
    )
    config = MixConfig(named_weights({"web": 1}), volume=0.5)
    first, second = (
        rows_of(plan_mix(df, config), "shelf", "taken")
        for df in (docs, docs.orderBy(F.desc("shelf")))
    )
    assert first == second and sum(taken for _, taken in first) == 40
