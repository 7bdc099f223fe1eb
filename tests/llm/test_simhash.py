import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazemart.llm.anchors import find_spanning_edges
from hazemart.llm.queries import near_duplicate_groups
from hazemart.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, rows_of, new_session_with_settings


def plain_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted((labels[src], labels[dst]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_components(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return label_connected_components(len(fingerprints), edges)


def collect_edges(spark, fingerprints, *args):
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    node_ids = {value: index for index, value in enumerate(signed_fingerprints)}
    edges_df = find_spanning_edges(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"), *args
    )
    return [(node_ids[src], node_ids[dst]) for src, dst in edges_df.collect()]


def flip_random_bits(rng, value, count, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, count))


def test_query_matches_brute_force(spark, tables_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in load_sample_rows(tables_dir, "documents")),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_simhash, texts))
    expected = zip(
        range(len(texts)),
        (f"{value:016x}" for value in fingerprints),
        brute_force_components(fingerprints, 4),
    )
    assert rows_of(near_duplicate_groups(spark, str(tmp_path))) == list(expected)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    row = (
        documents(spark, [" Déjà\tVU "])
        .select(simhash(F.col("text")), F.xxhash64(F.lit("déjà vu")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_anchors_link_isolated_pairs_without_false_positives_or_negatives(
    spark, distance
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(500)]
    bit_position_sets = [
        range(64),
        range(32),
        range(32, 64),
        [0, 1, 30, 31, 32, 33, 62, 63],
    ]
    neighbours = [
        flip_random_bits(
            rng, centre, distance + rng.randrange(2), rng.choice(bit_position_sets)
        )
        for centre in centres
    ]
    fingerprints = sorted({*centres, *neighbours})
    edges = collect_edges(spark, fingerprints, distance)
    assert label_connected_components(
        len(fingerprints), edges
    ) == brute_force_components(fingerprints, distance)


def test_tiling_and_batching_skewed_anchors_preserves_components(spark):
    rng = random.Random(9)
    fingerprints = sorted(
        {
            flip_random_bits(
                rng, flip_random_bits(rng, 77, 5, range(32, 64)), n % 3, range(6)
            )
            for n in range(400)
        }
    )
    session = new_session_with_settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": 37},
    )
    expected = brute_force_components(fingerprints, 4)
    assert 20 < len(set(expected)) < 300
    assert (
        label_connected_components(
            len(fingerprints), collect_edges(session, fingerprints, 4, 50)
        )
        == expected
    )


def test_dense_component_does_not_emit_all_pairs(spark):
    fingerprints = [
        1 << first | 1 << second for first, second in combinations(range(64), 2)
    ]
    edges = collect_edges(spark, fingerprints, 4)
    assert len(edges) < 40 * len(fingerprints) and set(
        label_connected_components(len(fingerprints), edges)
    ) == {0}


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_keeps_exactly_one_row_per_group(spark, settings):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (3, short_text),
        (3, short_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    ids, texts = zip(*rows, (8, None), (7, " "), (9, "alone"))
    docs = documents(
        new_session_with_settings(spark, settings),
        texts,
        ids,
        sources=list("abcedfghij"),
    )
    deduplicated_rows = rows_of(drop_near_duplicates(docs), "doc_id", "source")
    assert deduplicated_rows == [(3, "b"), (3, "d"), (7, "i"), (9, "j"), (None, "f")]
    groups = rows_of(group_near_duplicates(docs), "doc_id", "component_id")
    assert groups == [
        *[(3, 3)] * 3,
        (5, 3),
        (7, 7),
        (8, 7),
        (9, 9),
        (None, 3),
        (None, None),
        (None, None),
    ]
