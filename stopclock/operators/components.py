"""Connected components by randomised contraction.

Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration every node merges into the node with the smallest hash among itself and its neighbours,
and the graph shrinks by a constant factor on average. A chain of a million nodes takes a few dozen
iterations, where minimum label propagation would take a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.workspace import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for both endpoints of the undirected edges ``(node, neighbour)``.

    A component's ID is an arbitrary one of its nodes. ``edges_df`` is read twice.
    """
    leader_mappings: list[DataFrame] = []
    while True:
        leaders_df = materialize(_choose_leaders(edges_df, seed=len(leader_mappings)))
        leader_mappings.append(leaders_df)
        edges_df, metrics = materialize_with_metrics(
            _contract_edges(edges_df, leaders_df), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    # Join in reverse to limit skew: a join key is shared only by one node's neighbours, never by a whole component.
    components_df = leader_mappings.pop().toDF("node", "component")
    for leaders_df in reversed(leader_mappings):
        joined_df = leaders_df.join(
            components_df.toDF("leader", "component"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components_df


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def seeded_hash(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_node = F.when(
        seeded_hash("node") <= seeded_hash("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    candidates_df = edges_df.select(
        F.explode(F.array("node", "neighbour")).alias("node"),
        min_hash_node.alias("leader"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("leader", seeded_hash("leader")).alias("leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    joined_df = edges_df.join(leaders_df.toDF("node", "one"), "node").join(
        leaders_df.toDF("neighbour", "other"), "neighbour"
    )
    cross_edges_df = joined_df.filter(F.col("one") != F.col("other"))
    return cross_edges_df.select(
        F.least("one", "other").alias("node"),
        F.greatest("one", "other").alias("neighbour"),
    ).distinct()
