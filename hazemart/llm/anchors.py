"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2014).

The anchors are the codewords of the perfect Hamming code of length 31, whose covering radius is 1. A point's *home*
anchor is the one that covers it, and the point is replicated to every anchor within that radius plus the threshold.
Two points within the threshold of each other are therefore co-located at the home anchor of either.

Over all 64 bits, that Hamming ball would contain tens of thousands of anchors. Each half of a fingerprint therefore
has its own anchors and part of the threshold: fingerprints at most 4 bits apart differ in at most 2 bits of the first
half or at most 1 of the second. This takes about 172 replicas across 2 ** 27 anchors, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.llm.arrays import count_per_sequence, owners, expand_ranges
from hazemart.operators.components import union_components
from hazemart.operators.joins import lookup_join
from hazemart.operators.literals import literal_table
from hazemart.scratch import materialize

CODE_BITS, COVERING_RADIUS = 31, 1
# Above this distance, the offset table and the replication factor become too large.
MAX_DISTANCE = 7


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = 4096
) -> DataFrame:
    """Return edges that span each connected component of distinct ``fingerprint`` values within ``max_distance`` bits.

    To handle skew, an anchor with more than ``tile_size`` home points is split into a square grid of tiles. Tasks hold
    one tile's home points at a time and emit a spanning forest, so dense clusters never expand into all their pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    halves = F.array(
        *(
            F.shiftright("fingerprint", shift).bitwiseAND(2**CODE_BITS - 1)
            for shift in (0, 32)
        )
    )
    points_df = fingerprints_df.select(
        "fingerprint", F.posexplode(halves).alias("half", "point")
    )
    points_df = points_df.withColumn("syndrome", _syndrome(F.col("point")))
    offsets_df = literal_table(
        fingerprints_df.sparkSession,
        _enumerate_bit_flips(max_distance),
        "half int, syndrome int, offset long, at_home boolean",
    )

    def replicate(df: DataFrame, bit_flips_df: DataFrame) -> DataFrame:
        anchor = (2 * F.col("point").bitwiseXOR(F.col("offset")) + F.col("half")).alias(
            "anchor"
        )
        return df.join(F.broadcast(bit_flips_df), ["half", "syndrome"]).select(
            anchor, "at_home", "fingerprint"
        )

    by_anchor = replicate(points_df, offsets_df.filter("at_home")).groupBy("anchor")
    skewed_df = materialize(
        by_anchor.agg(F.ceil(F.count("*") / tile_size).alias("side")).filter(
            F.col("side") > 1
        )
    )
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    replicas_df = lookup_join(
        replicate(points_df.repartition(num_partitions, "fingerprint"), offsets_df),
        skewed_df,
        ["anchor"],
        "left",
    )
    tiled_df = (
        _assign_tiles(replicas_df)
        .repartition(F.shiftright("seat", 1))
        .sortWithinPartitions("seat")
    )
    return tiled_df.mapInArrow(
        partial(_compare_within_tiles, max_distance), "node long, other long"
    )


def _assign_tiles(replicas_df: DataFrame) -> DataFrame:
    """Add the sort key ``seat``, which packs the tile, the anchor and a low bit that sorts home points before probes.

    At an anchor with ``side`` by ``side`` tiles, every point probes one column of the grid. A home point is also
    replicated to the build side of one row, which intersects that column. Non-skewed anchors have a single tile.
    """
    grid_size = F.col("side")
    replica_idx = F.col("turn")
    replica_indices = F.explode_outer(
        F.sequence(F.when(F.col("at_home"), -grid_size).otherwise(0), grid_size - 1)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), grid_size)
    tile = F.zeroifnull(
        F.when(replica_idx < 0, (salt + 1) * grid_size + replica_idx).otherwise(
            replica_idx * grid_size + salt
        )
    )
    is_probe = F.coalesce(replica_idx >= 0, ~F.col("at_home")).cast("long")
    sort_key = 2 * (F.shiftleft(tile, CODE_BITS + 1) + F.col("anchor")) + is_probe
    return replicas_df.withColumn("turn", replica_indices).select(
        sort_key.alias("seat"), "fingerprint"
    )


def _syndrome(point: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is 0 for codewords."""
    rows = range(CODE_BITS.bit_length())
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> row & 1)
        for row in rows
    ]
    return sum(
        F.bit_count(point.bitwiseAND(mask)) % 2 * 2**row
        for row, mask in enumerate(parity_masks)
    )


def _enumerate_bit_flips(max_distance: int) -> Iterator[tuple[int, int, int, bool]]:
    """Yield every XOR mask within the replication radius. Each maps points with the same syndrome to an anchor."""
    for half, threshold in enumerate(
        [max_distance // 2, (max_distance - 1) // 2][: max_distance + 1]
    ):
        for num_flips in range(COVERING_RADIUS + threshold + 1):
            for bits in combinations(range(CODE_BITS), num_flips):
                syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
                yield half, syndrome, sum(
                    1 << bit for bit in bits
                ), num_flips <= COVERING_RADIUS


def _compare_within_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each point with its tile's home points. The last tile's home points carry over to the next batch."""
    sort_keys = points = np.empty(0, np.int64)
    for batch in batches:
        sort_keys = np.append(sort_keys, batch["seat"])
        points = np.append(points, batch["fingerprint"])
        tile_offsets = np.append(
            np.flatnonzero(np.diff(sort_keys >> 1, prepend=-1)), len(sort_keys)
        )
        home_starts = tile_offsets[:-1]
        home_ends = tile_offsets[:-1] + count_per_sequence(
            sort_keys & 1 == 0, tile_offsets
        )
        nodes, node_ids = np.unique(points, return_inverse=True)

        roots = np.arange(len(nodes))
        tile_ids = owners(tile_offsets)
        for probe_idx, home_idx in expand_ranges(
            home_starts[tile_ids], home_ends[tile_ids]
        ):
            distance = np.bitwise_count(
                (points[probe_idx] ^ points[home_idx]).view(np.uint64)
            )
            is_match = (distance <= max_distance) & (
                points[home_idx] < points[probe_idx]
            )
            roots = union_components(
                roots, node_ids[probe_idx[is_match]], node_ids[home_idx[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        if len(non_roots):
            yield pa.record_batch(
                {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}
            )
        sort_keys = sort_keys[home_starts[-1] : home_ends[-1]]
        points = points[home_starts[-1] : home_ends[-1]]
