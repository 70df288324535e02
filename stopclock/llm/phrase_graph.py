"""Exact n-gram counts from a weighted, word-level de Bruijn graph.

An *edge* is an n-gram of the maximum length, weighted by its occurrence count. It connects its prefix
*node* (all words but the last) to its suffix node (all words but the first). Shorter n-grams are never
enumerated: each occurrence is either followed by another word or ends its text segment, so the count is
the outgoing flow plus the number of segments that end with that n-gram.

Edges and segment suffixes are sharded by their leading bigram, so flow can be aggregated down to bigrams
within a shard. N-grams with a skewed (hot) bigram are spread over all shards, and Spark sums the partial counts.

A *gram* is an n-gram prefixed with its language tag, all joined by spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.batches import RaggedArray, concat_ranges
from stopclock.llm.hashing import hash_spans
from stopclock.llm.packs import map_reduce_by_shard
from stopclock.llm.scratch import materialize_and_clean_shuffles, small_arrow_batches
from stopclock.llm.skew import get_shuffle_partitions
from stopclock.llm.tokens import (
    SPACE,
    Tokens,
    blocks,
    extract_byte_spans,
    terminated_text,
)
from stopclock.operators.layout import union_by_name

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
UNDETERMINED_LANGUAGE = "und"

# Bytes of text that a task counts at a time, and the target amount of input text per shard.
BLOCK_BYTES = 4 * 1024**2

# A bigram is a hot key if it prefixes more of a block's distinct grams than both this and half the per-shard average.
MIN_CROWD = 16


@dataclass(frozen=True)
class PhraseGraph:
    """De Bruijn graph of frequent n-grams, with unary paths compacted.

    A node is unary if all its flow arrives on one edge and leaves on one edge. ``paths`` has one row
    per maximal path through unary nodes: ``tag``, ``words`` and the ``count`` shared by all its edges
    and inner nodes. ``nodes`` has ``gram``, ``n_words`` and ``count`` for all other shorter n-grams.
    The empty n-gram holds the total word count of its language.
    """

    paths: DataFrame
    nodes: DataFrame
    longest: int

    @classmethod
    def of(
        cls, documents: DataFrame, longest: int = 4, min_count: int = 30
    ) -> PhraseGraph:
        """Build the graph per ``lang`` from n-grams of up to ``longest`` words with at least ``min_count`` occurrences.

        ASCII letters are lowercased. N-grams may overlap but never cross punctuation or line breaks.
        Null text is treated as empty and a null language as ``und``. Texts may be of any length, and
        duplicate rows are each counted. Only ``text`` and ``lang`` are read; empty input gives an empty graph.
        """
        if longest < 2:
            raise ValueError("An edge needs at least two words.")
        with small_arrow_batches(documents.sparkSession):
            counts_df = materialize_and_clean_shuffles(
                _count_frequent_ngrams(documents, longest, min_count)
            )
        edges = counts_df.filter(F.col("n_words") == longest)
        n_words = F.col("n_words")
        nodes = materialize_and_clean_shuffles(
            _with_unique_edges(counts_df.filter(n_words == longest - 1), edges, longest)
        )
        is_unary = F.isnotnull("arriving") & F.isnotnull("leaving")
        junctions = nodes.filter(~is_unary).select(
            "gram", F.lit(longest - 1).alias("n_words"), "count"
        )
        paths = materialize_and_clean_shuffles(
            _compact_unary_paths(edges, nodes.filter(is_unary))
        )
        return cls(
            paths,
            junctions.unionByName(counts_df.filter(n_words < longest - 1)),
            longest,
        )

    def counts(self) -> DataFrame:
        """Return ``gram``, ``n_words`` and ``count`` for every n-gram in the graph."""

        def explode_paths(n_words: int, first_position: int) -> DataFrame:
            starts = F.sequence(
                F.lit(first_position), F.size("words") - self.longest + 1
            )
            grams = F.transform(
                starts,
                lambda start: F.concat_ws(" ", "tag", F.slice("words", start, n_words)),
            )
            eligible_paths = self.paths.filter(
                F.size("words") - self.longest + 1 >= first_position
            )
            return eligible_paths.select(
                F.explode(grams).alias("gram"), F.lit(n_words).alias("n_words"), "count"
            )

        return union_by_name(
            [
                self.nodes,
                explode_paths(self.longest, 1),
                explode_paths(self.longest - 1, 2),
            ]
        )


def extract_language(gram: str) -> Column:
    """Decode the language from a gram or tag column."""
    return F.unhex(F.substring_index(gram, " ", 1)).cast("string")


def ngram_prefix(gram: str, count: int | str) -> Column:
    """Return the tag and first ``count`` words of a gram. ``count`` is an integer or a SQL expression."""
    return F.expr(f"substring_index({gram}, ' ', {count} + 1)")


def ngram_suffix(gram: str, count: int | str) -> Column:
    """Return the tag and last ``count`` words of a gram. ``count`` is an integer or a SQL expression."""
    return F.concat_ws(
        " ", ngram_prefix(gram, 0), F.expr(f"substring_index({gram}, ' ', -({count}))")
    )


def _count_frequent_ngrams(
    documents: DataFrame, longest: int, min_count: int
) -> DataFrame:
    """Count n-grams of up to ``longest`` words, keeping those that occur at least ``min_count`` times."""
    texts = documents.select(
        F.hex(F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE))).alias("tag"),
        terminated_text(),
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    shards = num_partitions * (
        1
        + (texts.agg(F.sum(F.length("text"))).first()[0] or 0)
        // (num_partitions * BLOCK_BYTES)
    )
    # Sort within partitions so that a retried task produces identical blocks regardless of input row order.
    partial_counts_df = map_reduce_by_shard(
        texts.sortWithinPartitions(F.xxhash64("tag", "text")),
        partial(_count_edges_and_suffixes, longest=longest, shards=shards),
        partial(_aggregate_shard, longest=longest, shards=shards, min_count=min_count),
        shards,
        "gram binary, n_words int, count bigint",
    )
    counts_df = (
        partial_counts_df.groupBy("gram", "n_words")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    return counts_df.withColumn(
        "gram", F.expr("string(substring(gram, 1, length(gram) - 1))")
    )


def _with_unique_edges(nodes: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """Add the ``arriving`` and ``leaving`` edge that carries all of each node's flow, or null if there is none."""
    node_and_edge_dfs = [
        nodes.select("gram", "count", F.lit(True).alias("is_node")),
        edges.select(
            ngram_suffix("gram", longest - 1).alias("gram"),
            "count",
            F.col("gram").alias("arriving"),
        ),
        edges.select(
            ngram_prefix("gram", longest - 1).alias("gram"),
            "count",
            F.col("gram").alias("leaving"),
        ),
    ]
    agg_exprs = (F.max(name).alias(name) for name in ("is_node", "arriving", "leaving"))
    return (
        union_by_name(node_and_edge_dfs)
        .groupBy("gram", "count")
        .agg(*agg_exprs)
        .filter("is_node")
        .drop("is_node")
    )


def _compact_unary_paths(edges: DataFrame, unary_nodes: DataFrame) -> DataFrame:
    """Merge edges into paths, using pointer jumping to find the head of each edge's path.

    Every segment that enters a path traverses all of it, so paths are acyclic and no longer than a segment.
    """
    pending_df = unary_nodes.selectExpr(
        "leaving AS gram", "arriving AS head", "1 AS steps", "false AS arrived"
    )
    resolved_dfs = [pending_df.filter("arrived")]
    while not pending_df.isEmpty():
        pointers_df = union_by_name([pending_df, *resolved_dfs]).toDF(
            "head", "next_head", "next_steps", "next_arrived"
        )
        updated_df = materialize_and_clean_shuffles(
            pending_df.join(pointers_df.hint("merge"), "head", "left").selectExpr(
                "gram",
                "coalesce(next_head, head) AS head",
                "steps + coalesce(next_steps, 0) AS steps",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        resolved_dfs.append(updated_df.filter("arrived"))
        pending_df = updated_df.filter("NOT arrived")
    ranked_edges = edges.join(union_by_name(resolved_dfs).hint("merge"), "gram", "left")
    ranked_word = F.when(
        F.isnotnull("steps"),
        F.struct("steps", F.substring_index("gram", " ", -1).alias("word")),
    )
    paths = ranked_edges.groupBy(
        F.coalesce("head", "gram").alias("head"), "n_words", "count"
    ).agg(F.sort_array(F.collect_list(ranked_word))["word"].alias("tail"))
    words = F.concat(F.slice(F.split("head", " "), 2, "n_words"), "tail")
    return paths.select(
        ngram_prefix("head", 0).alias("tag"), words.alias("words"), "count"
    )


@dataclass(frozen=True)
class _WeightedNgrams:
    """Weighted grams of a single length. ``texts`` have a trailing space; ``pairs`` holds leading-bigram hashes."""

    n_words: int
    texts: pa.Array
    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, n_words: int, texts: pa.Array, weights: np.ndarray) -> _WeightedNgrams:
        return cls(
            n_words,
            texts,
            weights,
            _hash_texts(_truncate_ngrams(texts, n_words, min(n_words, 2))),
        )

    def summed(self) -> _WeightedNgrams:
        encoded = self.texts.dictionary_encode()
        indices = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        weights = np.zeros(num_distinct, np.int64)
        bigram_hashes = np.zeros(num_distinct, np.uint64)
        np.add.at(weights, indices, self.weights)
        bigram_hashes[indices] = self.pairs
        return _WeightedNgrams(self.n_words, encoded.dictionary, weights, bigram_hashes)

    def plus_flow_of(self, longer: _WeightedNgrams) -> _WeightedNgrams:
        texts = pa.concat_arrays(
            [self.texts, _truncate_ngrams(longer.texts, longer.n_words, self.n_words)]
        )
        return _WeightedNgrams(
            self.n_words,
            texts,
            np.append(self.weights, longer.weights),
            np.append(self.pairs, longer.pairs),
        )

    def rows(
        self, indices: np.ndarray, weights: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.Table:
        sizes = np.full(len(indices), self.n_words, np.int32)
        return pa.table(
            {
                "gram": self.texts.take(indices).cast(pa.binary()),
                "n_words": sizes,
                "count": weights,
                **extra_columns,
            }
        )


def _count_edges_and_suffixes(
    batches: Iterator[pa.RecordBatch], longest: int, shards: int
) -> Iterator[pa.Table]:
    """Yield each block's distinct edges and segment suffixes, with their counts and shard assignments."""
    for block in blocks(batches, BLOCK_BYTES):
        words = Tokens.of(block["text"], WORD_SEPARATORS, SEGMENT_DELIMITERS)
        tags = block["tag"].cast(pa.large_binary()).take(words.text_numbers())
        stops, lengths = words.piece_offsets[1:], np.diff(words.piece_offsets)
        starts_by_size = {
            size: stops[lengths >= size] - size for size in range(1, longest)
        }
        starts_by_size[longest] = concat_ranges(
            stops - lengths, np.maximum(lengths - longest + 1, 0)
        )
        sharded_tables = []
        for size, starts in starts_by_size.items():
            columns = [
                tags.take(starts),
                *(words.values.take(starts + offset) for offset in range(size)),
            ]
            texts = pc.binary_join_element_wise(
                *columns, pa.scalar(b"", tags.type), pa.scalar(b" ", tags.type)
            )
            sharded_tables.append(
                _assign_shards(
                    _WeightedNgrams.of(
                        size, texts, np.ones(len(starts), np.int64)
                    ).summed(),
                    shards,
                )
            )
        yield pa.concat_tables(sharded_tables)


def _assign_shards(grams: _WeightedNgrams, shards: int) -> pa.Table:
    """Assign each gram to a shard by the hash of its leading bigram.

    Grams with a hot bigram are sharded by their full text instead. A zero-weight marker row tells the
    bigram's own shard that its counts are partial.
    """
    bigram_hashes, gram_counts = np.unique(grams.pairs, return_counts=True)
    hot_keys = bigram_hashes[
        gram_counts > max(MIN_CROWD, len(grams.pairs) / shards / 2)
    ]
    hot_indices = np.flatnonzero(np.isin(grams.pairs, hot_keys))
    marker_indices = hot_indices[
        np.unique(grams.pairs[hot_indices], return_index=True)[1]
    ]
    indices = np.append(np.arange(len(grams.pairs)), marker_indices)
    shard_keys = grams.pairs[indices]
    shard_keys[hot_indices] = _hash_texts(grams.texts.take(hot_indices))
    return grams.rows(
        indices,
        np.append(grams.weights, 0 * marker_indices),
        shard=(shard_keys % shards).astype(np.int32),
    )


def _aggregate_shard(
    records: pa.Table, longest: int, shards: int, min_count: int
) -> pa.Table:
    """Aggregate a shard's counts for every n-gram length, applying ``min_count`` only to complete counts."""
    shard = records["shard"][0].as_py()
    count_tables = []
    longer = None
    hot_keys = np.empty(0, np.uint64)
    for size in range(longest, -1, -1):
        subset = records.filter(pc.equal(records["n_words"], size))
        grams = _WeightedNgrams.of(
            size,
            subset["gram"].cast(pa.large_binary()).combine_chunks(),
            subset["count"].to_numpy(),
        )
        hot_keys = np.union1d(hot_keys, grams.pairs[grams.weights == 0])
        longer = grams = (grams.plus_flow_of(longer) if longer else grams).summed()
        is_partial = (
            (size < 2)
            | (grams.pairs % shards != shard)
            | np.isin(grams.pairs, hot_keys)
        )
        output_indices = np.flatnonzero(
            grams.weights >= np.where(is_partial, 1, min_count)
        )
        count_tables.append(grams.rows(output_indices, grams.weights[output_indices]))
        pa.default_memory_pool().release_unused()
    return pa.concat_tables(count_tables)


def _truncate_ngrams(texts: pa.Array, n_words: int, prefix_words: int) -> pa.Array:
    grams = RaggedArray.of_bytes(texts)
    stops = np.flatnonzero(grams.values == SPACE)[prefix_words :: n_words + 1] + 1
    return extract_byte_spans(grams.values, grams.offsets[:-1], stops)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text, working in chunks small enough to fit in the CPU cache."""
    chunks = (
        RaggedArray.of_bytes(texts[start : start + 8192])
        for start in range(0, len(texts), 8192)
    )
    hashes = [
        hash_spans(chunk.values, chunk.offsets[:-1], chunk.lengths) for chunk in chunks
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes])
