"""Test the generic operators against brute-force results, with skewed keys and many partitions."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hazemart.operators.components import connected_components
from hazemart.operators.joins import fits_broadcast, lookup_join
from hazemart.operators.numbering import (
    compute_block_bounds,
    unpivot_with_ids,
    add_row_numbers,
    add_exclusive_cumsum,
)
from hazemart.operators.quantiles import QUARTILES, exact_quantiles
from hazemart.operators.ranking import (
    filter_rank_candidates,
    top_n_per_group,
    rank_lowest,
)
from hazemart.operators.runs import label_consecutive_runs
from hazemart.operators.sampling import stratified_sample
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    new_session_with_settings,
)


@pytest.fixture(scope="module")
def large(spark):
    return new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 7}
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_plain_join(large, how, null_safe):
    df = large.range(0, 300, 1, 6).selectExpr(
        "id", "CASE WHEN id < 150 THEN 1 WHEN id < 250 THEN id END AS key"
    )
    lookup_df = large.createDataFrame(
        [(1, "a"), (1, "b"), (200, "c"), (None, "d"), (-5, "e")],
        "key long, label string",
    )
    expected_df = df.join(
        lookup_df.toDF("other", "label"),
        F.expr("key <=> other" if null_safe else "key = other"),
        how,
    )
    assert rows_of(
        lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe)
    ) == rows_of(expected_df.drop("other"))


def test_salted_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 32}
    )
    skewed_df = session.range(0, 96_000, 1, 96).selectExpr(
        "if(id < 32000, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, session.range(96_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 96_000
    assert max(partition_sizes) < 96_000 / 10


def test_broadcasts_only_tables_within_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(spark.range(10**9), spark.range(1000), ["id"])
    )


def test_cumsum_spans_range_partitions_and_resets_per_group(large):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice("aaab"), f"key {index}", rng.randrange(5)) for index in range(400)
    )
    df = large.createDataFrame(
        rng.sample(rows, len(rows)), "group string, key string, weight int"
    )
    expected = []
    for group in "ab":
        group_rows = [row for row in rows if row[0] == group]
        expected += [
            (*row, total)
            for row, total in zip(
                group_rows, accumulate([row[2] for row in group_rows], initial=0)
            )
        ]
    assert (
        rows_of(add_exclusive_cumsum(df, ["key"], F.col("weight"), "before", ["group"]))
        == expected
    )


def test_row_numbers_are_stable_across_task_retries(large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost task, made up for the test")

    df = large.range(0, 500, 1, 3).mapInArrow(fail_first_attempt, "id long")
    numbered_df = add_row_numbers(df, [F.desc("id")], "number").mapInArrow(
        fail_first_attempt, "id long, number long"
    )
    assert rows_of(numbered_df) == [(index, 500 - index) for index in range(500)]


@pytest.mark.parametrize("partitions", [1, 9])
def test_unpivot_ids_are_column_major_for_any_keys_and_partitioning(large, partitions):
    rng = random.Random(2)
    keys = [-(2**63), *range(-9000, 20_000, 77), 2**63 - 1]
    rows = [
        (key, copy, *[rng.choice([None, 1.5]) for _ in "ab"], None)
        for key in keys
        for copy in (1, 2)
    ]
    df = large.createDataFrame(
        rows, "key long, copy int, a double, b double, empty double"
    ).repartition(partitions)
    expected_cells = [
        (*row[:2], position)
        for position, index in ((0, 2), (2, 3))
        for row in rows
        if row[index]
    ]
    unpivoted_df = unpivot_with_ids(df, ["a", "empty", "b"], "key", ["copy"])
    assert rows_of(unpivoted_df, "cell_number", "key", "copy", "cell_position") == [
        (number, *cell) for number, cell in enumerate(expected_cells, 1)
    ]


@pytest.mark.parametrize("sortable_rows", [2, 1_000_000])
def test_quantiles_are_exact_for_any_distribution(large, sortable_rows):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.normal(0, 1, 1001),
        "crowded": 1 + rng.random(1000) * 1e-9,
        "tied": np.repeat([0.0, -0.0, 0.25, 7.0], [300, 5, 2, 100]),
        "extreme": np.array([-1e300, -5e-324, 5e-324, 1e-310, 1e300]),
        "lone": np.array([3.0]),
        None: np.array([1.0, 2.0, 4.0, 10.0]),
    }
    df = large.createDataFrame(
        [(g, v) for g in groups for v in groups[g].tolist()], "g string, v double"
    )
    probabilities = {**QUARTILES, "least": 0.0, "p90": 0.9, "most": 1.0}
    actual = {
        row.g: row[1:]
        for row in exact_quantiles(
            df, ["g"], "v", probabilities, sortable_rows
        ).collect()
    }
    assert actual[None][1:4] == (1.75, 3.0, 5.5)
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            (len(values), *np.quantile(values, list(probabilities.values()))),
            1e-14,
            1e-300,
        )


def test_ranking_breaks_ties_within_tolerance_by_name(large):
    scores = [
        (1, "d", 1.0),
        (1, "b", 1.05),
        (1, "c", 1.3),
        (1, "a", 1.38),
        (1, "e", 9.0),
        (2, "z", 0.0),
    ]
    scores += [(3, f"copy {index:03}", 5.0) for index in range(200)]
    rank_args = (["g"], "score", 0.1, ["name"], 3)
    candidates_df = filter_rank_candidates(
        large.createDataFrame(scores, "g int, name string, score double"), *rank_args
    )
    assert candidates_df.count() == 8
    assert rows_of(
        rank_lowest(candidates_df, *rank_args).dropna(), "g", "position", "name"
    ) == [
        (1, 1, "b"),
        (1, 2, "d"),
        (1, 3, "a"),
        (2, 1, "z"),
        *[(3, index + 1, f"copy {index:03}") for index in range(3)],
    ]


def test_top_n_applies_partial_limit_before_shuffle(large):
    df = large.range(100).withColumn("g", F.col("id") > 50)
    assert "row_number(), 2, Partial" in get_physical_plan(
        top_n_per_group(df, ["g"], ["id"], 2)
    )


def test_adjacent_or_nested_intervals_share_a_run(spark):
    intervals_df = spark.createDataFrame(
        [(0, 9), (2, 3), (10, 10), (10, 10), (13, 14)], "a int, b int"
    )
    intervals_df = intervals_df.selectExpr(
        "1 AS g",
        "date_from_unix_date(a) AS first_day",
        "date_from_unix_date(b) AS last_day",
    )
    labelled_df = label_consecutive_runs(intervals_df, ["g"], "first_day", "last_day")
    assert rows_of(labelled_df, "run_no", "days_missed") == [
        (1, 0),
        (1, 0),
        (1, 0),
        (1, 0),
        (2, 2),
    ]


def test_stratified_sample_is_complete_and_deterministic_with_low_initial_threshold(
    spark,
):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 7, id) AS key", "if(id < 2990, 'many', 'few') AS class"
    )
    sample = rows_of(stratified_sample(df, "class", "key", 50))
    assert len(set(sample)) == len(sample) == 60
    assert (
        rows_of(
            stratified_sample(df.repartition(5), "class", "key", 50, oversampling=0.2)
        )
        == sample
    )


def test_connected_components_of_path_and_star_graphs(large):
    nodes = random.Random(4).sample(range(1000), 400)
    components = [nodes[:200], nodes[200:203], nodes[203:]]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(components[1], components[1][1:]),
        *[(components[2][0], node) for node in components[2]],
    ]
    result_df = connected_components(
        large.createDataFrame(edges * 2, "a long, b long").repartition(7)
    )
    assert_same_rows(
        result_df.collect(),
        [
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize(
    "spacing", ["id", "id * 1000000", "if(id < 4999, id, 1000000000000000L)"]
)
def test_unpivot_uses_few_balanced_blocks_for_any_key_distribution(spark, spacing):
    df = spark.range(5000).selectExpr("id", f"{spacing} AS key", "1 AS cell")
    assert (
        unpivot_with_ids(df, ["cell"], "key").filter("cell_number = id + 1").count()
        == 5000
    )
    block_sizes = np.bincount(
        np.searchsorted(
            compute_block_bounds(df, "key"), [row.key for row in df.collect()]
        )
    )
    assert len(block_sizes) <= 12 and max(block_sizes) < 1250
