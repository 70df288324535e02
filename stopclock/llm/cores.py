"""Link the members of a large group of near-duplicates without pairwise comparison.

A small sample of members defines the group's *centroid*, the c shingles that most of them contain. If
one set is missing m centroid shingles and has e extra ones, and another is missing m' and has e', their
intersection is at least c - m - m' and their union at most c + e + e'. So any two sets with
m + t e <= (1 - t) c / 2 have Jaccard similarity at least t. These sets form the group's *core*, whose links
are counted with a single sum. The bound holds for any centroid, so the sample only affects the core's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.batches import RaggedArray, chunks
from stopclock.llm.minhash import SimilarityConfig, compute_shingle_sets
from stopclock.llm.scratch import materialize_and_clean_shuffles, temporary_table
from stopclock.llm.skew import salted_join
from stopclock.operators.lookup import LookupTable

CENTROID_SAMPLE_SIZE = 15

_MEMBERS_SCHEMA = "set_id binary, home bigint, n_rows bigint, shingles array<bigint>"


def join_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each shingle set to its document's text. The lookup avoids shuffling unmatched texts where possible."""
    lookup = LookupTable.of(sets.withColumnRenamed("doc_id", "first_id"), ["row_key"])
    return (
        lookup.join(texts)
        .filter("doc_id <=> first_id")
        .dropDuplicates(["row_key", "doc_id"])
        .drop("first_id")
    )


def with_null_core(grouped_sets: DataFrame) -> DataFrame:
    """Add a null ``core`` column, so that no set skips comparison."""
    return grouped_sets.withColumn("core", F.lit(None).cast("bigint"))


def assign_cores(
    grouped_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    size_threshold: int,
) -> DataFrame:
    """Add ``core``: the group id (``home``) for core members of groups with over ``size_threshold`` sets, otherwise null."""
    large_groups = (
        grouped_sets.groupBy("home")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > size_threshold)
    )
    if large_groups.isEmpty():
        return with_null_core(grouped_sets)
    candidates = materialize_and_clean_shuffles(
        salted_join(
            grouped_sets.select("doc_id", "row_key", "set_id", "home"),
            large_groups,
            "home",
            "set_id",
        )
    )
    shingled = join_texts(candidates, texts).mapInArrow(
        partial(_shingle_batches, words=similarity.shingle_words), _MEMBERS_SCHEMA
    )
    with temporary_table(shingled) as members:
        with_centroids = salted_join(
            members.drop("n_rows"),
            _compute_centroids(members),
            "home",
            spread_by="set_id",
        )
        core_members = materialize_and_clean_shuffles(
            with_centroids.filter(_is_near_centroid(similarity.threshold)).selectExpr(
                "set_id", "home AS core"
            )
        )
    return materialize_and_clean_shuffles(
        grouped_sets.join(core_members, "set_id", "left")
    )


def build_core_edges(assigned_sets: DataFrame) -> DataFrame:
    """Return edges (``node``, ``neighbour``) connecting each core, with each set's link count within it as ``partners``.

    Edges run from a set to its ``block`` and from the block to the core, which avoids skew from a single hub node.
    """

    def to_node_id(column: str) -> Column:
        # At most eight bytes, so it cannot collide with a set id.
        return F.unhex(F.hex(column))

    members = assigned_sets.filter("core IS NOT NULL").select(
        "set_id", "copies", "block", "core"
    )
    totals = members.groupBy("core").agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("documents")
    )
    with_totals = salted_join(members, totals, "core", spread_by="set_id")
    set_edges = with_totals.select(
        "set_id", to_node_id("block"), F.col("documents") - F.col("copies")
    )
    block_edges = members.select(
        to_node_id("block"), to_node_id("core"), F.lit(0)
    ).distinct()
    return set_edges.union(block_edges).toDF("node", "neighbour", "partners")


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each group's centroid (``centre``), which has fewer than twice the shingles of the largest sampled set."""
    sample = members.filter(
        F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n_rows") / CENTROID_SAMPLE_SIZE))
        == 0
    )
    sample_sizes = sample.groupBy("home", "n_rows").agg(F.count("*").alias("voters"))
    sampled_shingles = sample.select("home", F.explode("shingles").alias("shingle"))
    shingle_counts = sampled_shingles.groupBy("home", "shingle").agg(
        F.count("*").alias("votes")
    )
    majority_shingles = shingle_counts.join(sample_sizes, "home").filter(
        "2 * votes > voters"
    )
    return majority_shingles.groupBy("home", "n_rows").agg(
        F.collect_list("shingle").alias("centre")
    )


def _is_near_centroid(threshold: float) -> Column:
    """Check the bound from the module docstring, rearranged in terms of a set's overlap with the centroid."""
    overlap = F.size(F.array_intersect("shingles", "centre"))
    return overlap > F.size("centre") / 2 + F.size("shingles") * (
        threshold / (1 + threshold)
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = compute_shingle_sets(chunk["text"], words)
        shingles = RaggedArray(sets.values.view(np.int64), sets.offsets).to_arrow()
        yield chunk.select(["set_id", "home", "n_rows"]).append_column(
            "shingles", shingles
        )
