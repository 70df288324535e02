"""A Jaccard self-join on word shingles, with Bayesian pruning of candidates.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012): MinHash bands generate candidate
pairs, further MinHash values are compared a few at a time, pairs that are very unlikely to reach the
threshold are pruned, and the rest are verified on their shingle sets.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are deduplicated
before the join. Sets that share a band with another are packed into *blocks* of bounded size, with
similar sets colocated, and a task compares one *tile*: two blocks that share a band. Each pair belongs
to at most one tile. When a group of near-duplicates overflows a block, the tiles within its core (see
:mod:`stopclock.llm.cores`) are skipped, since all their pairs are already known to match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm import minhash
from stopclock.llm.batches import RaggedArray, chunks
from stopclock.llm.columns import select_keyed_texts, row_key, join_findings
from stopclock.llm.cores import (
    build_core_edges,
    join_texts,
    assign_cores,
    with_null_core,
)
from stopclock.llm.minhash import SimilarityConfig
from stopclock.llm.scratch import materialize_and_clean_shuffles
from stopclock.llm.skew import salted_join
from stopclock.operators.components import connected_components
from stopclock.operators.layout import repartition_by_keys
from stopclock.workspace import materialize

# Target block size: about this many sets, this many shingles, or a weighted mix of the two.
SETS_PER_BLOCK = 1_000
SHINGLES_PER_BLOCK = 1_000_000

_SKETCH_SCHEMA = (
    "doc_id bigint, row_key bigint, set_id binary, size int, bands array<bigint>"
)

Links = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays of the left row index, right row index and similarity of each link in a tile."""


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose word shingle sets have a similarity at or above the threshold.

    Words are compared without normalization, and shingles by their 64-bit hashes. A text with fewer
    words than the shingle size forms a single shingle. Null texts and texts without words are duplicates
    of each other and match nothing else. Every row counts as a document, even if its id is null or
    duplicated. Texts are compared in full, and columns other than id and text are ignored.
    """

    documents: DataFrame
    similarity: SimilarityConfig
    sketches: DataFrame
    sets: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> JaccardJoin:
        """Sketch every document, and materialize the distinct shingle sets with their first document and count."""
        sketches = materialize(
            select_keyed_texts(documents).mapInArrow(
                partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
            )
        )
        sets = sketches.groupBy("set_id").agg(
            F.min(_document_sort_key()).alias("first"), F.count("*").alias("copies")
        )
        return cls(documents, similarity, sketches, materialize(sets))

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each row.

        A class is a connected component of linked documents, identified by its smallest id. ``n_links``
        counts the other documents that a document is linked to, including duplicates. ``copy_of`` is the
        smallest id among the documents with the same shingle set.
        """
        set_classes = self._classified_sets().withColumnRenamed("copies", "n_rows")
        joined = salted_join(
            self.sketches.select("doc_id", "set_id"),
            set_classes,
            "set_id",
            spread_by="doc_id",
        )
        return joined.selectExpr(
            "doc_id",
            "head.doc_id AS class_id",
            "n_rows - 1 + partners AS n_links",
            "first.doc_id AS copy_of",
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``jaccard`` for each link between distinct shingle sets.

        Each set is identified by its ``copy_of`` id. Unlike :meth:`classes`, the output grows
        quadratically with the size of a group of near-duplicates.
        """

        def to_pair_table(tile: pa.Table, links: Links) -> pa.Table:
            left, right, jaccard = links
            return pa.table(
                {
                    "one": tile["doc_id"].take(left),
                    "other": tile["doc_id"].take(right),
                    "jaccard": jaccard,
                }
            )

        placed = _assign_blocks(with_null_core(self._housed()))
        matches = self._compare_tiles(
            placed, to_pair_table, "one bigint, other bigint, jaccard double"
        )
        sorted_ids = F.array_sort(F.array("one", "other"))
        return matches.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )

    def keep_one_per_class(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the smallest id in each class and all its columns."""
        representatives = self._classified_sets().filter(
            F.col("first").eqNullSafe(F.col("head"))
        )
        # A struct key matches null ids, and using a single key lets the join and deduplication share a shuffle.
        keyed = self.documents.select(
            F.struct("*").alias("document"), _document_key("doc_id", row_key())
        )
        matched = keyed.join(
            representatives.select(_document_key("head.doc_id", "head.row_key")),
            "identity",
            "left_semi",
        )
        return matched.dropDuplicates(["identity"]).select("document.*")

    def _classified_sets(self) -> DataFrame:
        """Return each set with ``head`` (first document of its class) and ``partners`` (linked documents in other sets)."""
        placed = _assign_blocks(
            assign_cores(
                self._housed(),
                select_keyed_texts(self.documents),
                self.similarity,
                SETS_PER_BLOCK,
            )
        )
        tile_edges = self._compare_tiles(
            placed, _summarise_links, "node binary, neighbour binary, partners bigint"
        )
        all_edges = materialize_and_clean_shuffles(
            tile_edges.unionByName(build_core_edges(placed))
        )
        link_counts = all_edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        edges = all_edges.filter("node != neighbour").select("node", "neighbour")
        components = connected_components(edges).join(link_counts, "node")
        members = materialize(
            self.sets.join(components.withColumnRenamed("node", "set_id"), "set_id")
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("head"), F.count("*").alias("n_rows")
        )
        labelled = salted_join(
            members, representatives, "component", spread_by="set_id"
        ).select("set_id", "head", "partners")
        return self.sets.join(labelled, "set_id", "left").withColumns(
            {
                "head": F.coalesce("head", "first"),
                "partners": F.coalesce("partners", F.lit(0)),
            }
        )

    def _housed(self) -> DataFrame:
        """Return each set that shares a band, with its shared ``buckets`` and ``home``, the smallest row key in them.

        A group of near-duplicates maps to one or a few ``home`` values. Links across different values are
        still found, in additional tiles.
        """
        first_docs = self.sets.select("first.doc_id", "first.row_key", "copies")
        sets = materialize(
            join_findings(self.sketches, first_docs, "inner").dropDuplicates(
                ["row_key", "doc_id"]
            )
        )
        entries = sets.select("row_key", F.explode("bands").alias("bucket"))
        buckets = entries.groupBy("bucket").agg(
            F.count("*").alias("n_rows"), F.min("row_key").alias("home")
        )
        collisions = salted_join(
            entries, buckets.filter("n_rows > 1"), "bucket", spread_by="row_key"
        )
        assignments = collisions.groupBy("row_key").agg(
            F.min("home").alias("home"), F.collect_set("bucket").alias("buckets")
        )
        return materialize(sets.drop("bands").join(assignments, "row_key"))

    def _compare_tiles(
        self,
        placed: DataFrame,
        format_links: Callable[[pa.Table, Links], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self.similarity
        hash_counts = (
            test * similarity.hashes_per_test for test in range(1, similarity.tests + 1)
        )
        min_matches = [similarity.least_matches(n_hashes) for n_hashes in hash_counts]

        def compare_tile(tile: pa.Table) -> pa.Table:
            return format_links(
                tile, _find_similar_pairs(tile, min_matches, similarity.threshold)
            )

        shingled = join_texts(
            _with_partner_blocks(placed), select_keyed_texts(self.documents)
        ).mapInArrow(
            partial(_with_shingles, similarity=similarity),
            "doc_id bigint, set_id binary, copies bigint, block bigint, partner_blocks array<bigint>, "
            "shingles binary, signature binary",
        )
        tiles = F.transform(
            "partner_blocks",
            lambda other_block: F.array_sort(F.array("block", other_block)),
        )
        tiled = shingled.withColumn("tile", F.explode(tiles)).drop("partner_blocks")
        return (
            repartition_by_keys(tiled, "tile")
            .groupBy("tile")
            .applyInArrow(compare_tile, schema)
        )


def _document_key(doc_id: str, key: Column | str) -> Column:
    return (
        F.struct(doc_id, key)
        .cast("struct<doc_id: bigint, row_key: bigint>")
        .alias("identity")
    )


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each set to a ``block``. Core and non-core sets with the same ``home`` are partitioned separately."""
    partitioned = candidates.withColumn(
        "part", F.xxhash64("home", F.col("core").isNull())
    )
    load = F.count("*") / SETS_PER_BLOCK + F.sum("size") / SHINGLES_PER_BLOCK
    partition_sizes = partitioned.groupBy("part").agg(
        F.count("*").alias("n_rows"), F.ceil(load).alias("blocks")
    )
    block = F.xxhash64("part", F.pmod("row_key", "blocks")).alias("block")
    with_sizes = salted_join(partitioned, partition_sizes, "part", spread_by="row_key")
    return materialize(
        with_sizes.select(
            "doc_id", "row_key", "set_id", "copies", "core", block, "buckets"
        )
    )


def _with_partner_blocks(placed: DataFrame) -> DataFrame:
    """Add ``partner_blocks``, the blocks outside a set's core that share a band with it. Drop sets that have none."""
    entries = placed.select(
        "row_key", "core", "block", F.explode("buckets").alias("bucket")
    )
    by_core = entries.groupBy("bucket", "core").agg(
        F.count("*").alias("sets"), F.collect_set("block").alias("blocks")
    )
    by_bucket = by_core.groupBy("bucket").agg(
        F.sum("sets").alias("n_rows"),
        F.collect_list(F.struct("core", "blocks")).alias("present"),
    )
    outside_core = F.filter(
        "present",
        lambda other: F.col("core").isNull() | ~other["core"].eqNullSafe(F.col("core")),
    )
    by_set = salted_join(
        entries.drop("block"), by_bucket, "bucket", spread_by="row_key"
    ).groupBy("row_key")
    blocks = F.array_distinct(
        F.flatten(F.collect_set(F.flatten(outside_core["blocks"])))
    )
    partners = by_set.agg(blocks.alias("partner_blocks")).filter(
        F.size("partner_blocks") > 0
    )
    return materialize_and_clean_shuffles(
        placed.drop("core", "buckets").join(partners, "row_key")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = minhash.compute_shingle_sets(chunk["text"], similarity.shingle_words)
        band_keys = minhash.compute_band_keys(sets, similarity).ravel().view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "set_id": [
                    hashlib.sha256(hashes).digest()[:16]
                    for hashes in np.split(sets.values, sets.offsets[1:-1])
                ],
                "size": sets.lengths.astype(np.int32),
                "bands": RaggedArray(
                    band_keys, np.arange(len(chunk) + 1) * similarity.bands
                ).to_arrow(),
            }
        )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = minhash.compute_shingle_sets(chunk["text"], similarity.shingle_words)
        shingles = [
            hashes.tobytes() for hashes in np.split(sets.values, sets.offsets[1:-1])
        ]
        signatures = [
            signature.tobytes()
            for signature in minhash.compute_signatures(sets, similarity)
        ]
        projected = chunk.select(
            ["doc_id", "set_id", "copies", "block", "partner_blocks"]
        )
        yield projected.append_column("shingles", pa.array(shingles)).append_column(
            "signature", pa.array(signatures)
        )


def _find_similar_pairs(
    tile: pa.Table, min_matches: list[int], threshold: float
) -> Links:
    """Return the pairs in a tile that pass Bayesian pruning and meet the Jaccard threshold."""
    left_block, right_block = tile["tile"][0].as_py()
    blocks = tile["block"].to_numpy()
    rows = np.flatnonzero(blocks == left_block)
    columns = np.flatnonzero(blocks == right_block)
    signatures = (
        RaggedArray.of_bytes(tile["signature"].combine_chunks())
        .values.view(np.int16)
        .reshape(len(tile), -1)
    )
    pair_mask = (rows[:, None] < columns) | (left_block != right_block)
    pair_mask = minhash.prune_candidate_pairs(
        pair_mask, signatures[rows], signatures[columns], min_matches
    )
    if not pair_mask.any():
        return rows[:0], columns[:0], np.empty(0)

    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    pair_mask = pair_mask[np.ix_(row_mask, column_mask)]
    packed = RaggedArray.of_bytes(tile["shingles"].combine_chunks())
    jaccard = minhash.compute_jaccard_matrix(
        RaggedArray(packed.values.view(np.uint64), packed.offsets // 8), rows, columns
    )
    left, right = np.nonzero(pair_mask & (jaccard >= threshold))
    return rows[left], columns[right], jaccard[left, right]


def _summarise_links(tile: pa.Table, links: Links) -> pa.Table:
    """Return each linked set with its component root and its number of linked documents, both within this tile."""
    left, right, _ = links
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = np.arange(len(tile))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    linked_rows = np.flatnonzero(link_counts)
    set_ids = tile["set_id"]
    columns = [
        set_ids.take(linked_rows),
        set_ids.take(roots[linked_rows]),
        link_counts[linked_rows].astype(np.int64),
    ]
    return pa.table(columns, ["node", "neighbour", "partners"])
