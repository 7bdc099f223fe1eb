"""Connected components of a graph given as an edge list."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize, materialize_with_cleanup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the smallest node in it.

    The smallest node of each component is omitted from the output. Each Arrow batch is first contracted locally,
    so co-locating related edges improves performance. Large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) then alternate until every component is a star, which takes few
    iterations even for a long chain.
    """
    contracted_df = materialize(
        _contract_within_batches(edges_df.toDF("node", "component"))
    )
    return (
        contracted_df
        if _is_star_forest(contracted_df)
        else materialize_with_cleanup(
            edges_df.sparkSession, lambda: _contract_to_stars(contracted_df)
        )
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the ``left``-``right`` edges into the union-find ``roots`` and return each node's smallest connected node."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    while True:
        edges_df = materialize(
            _contract_within_batches(_small_star(materialize(_large_star(edges_df))))
        )
        if _is_star_forest(edges_df):
            return edges_df


def _add_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.least(F.min("component"), "node").alias("smallest")
    )
    return lookup_join(edges_df, materialize(min_neighbour_df), ["node"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_df = edges_df.union(edges_df.select("component", "node"))
    larger_neighbours_df = _add_min_neighbour(symmetric_df).where(
        F.col("component") > F.col("node")
    )
    return (
        larger_neighbours_df.select("component", "smallest")
        .toDF(*edges_df.columns)
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    source_node = F.when(
        F.col("component") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("component"))
    return (
        _add_min_neighbour(edges_df)
        .select(source_node, "smallest")
        .toDF(*edges_df.columns)
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "component")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == 0).alias("points")
    )
    return degrees_df.where(F.col("points") & (F.col("edges") > 1)).isEmpty()


def _contract_within_batches(edges_df: DataFrame) -> DataFrame:
    """Contract each Arrow batch of edges into stars rooted at their smallest node, preserving connectivity."""

    def contract_batches(batches):
        for pdf in batches:
            codes, nodes = pd.factorize(
                pd.concat([pdf["node"], pdf["component"]]), sort=True
            )
            node_ids = np.arange(len(nodes))
            roots = union_components(node_ids, *codes.reshape(2, -1))
            yield pd.DataFrame(
                {
                    "node": nodes[roots != node_ids],
                    "component": nodes[roots[roots != node_ids]],
                }
            )

    return edges_df.mapInPandas(contract_batches, edges_df.schema)
