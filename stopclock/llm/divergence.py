"""Measure how each source's term distribution diverges from other sources and from its language overall."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.iceberg import (
    BLOCK_BYTES,
    TERM_SEPARATORS,
    find_frequent_terms,
    label,
)
from stopclock.llm.scratch import materialize_and_clean_shuffles, small_arrow_batches
from stopclock.llm.tokens import Tokens, blocks, terminated_text
from stopclock.operators.layout import repartition_by_keys, union_by_name
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import top_n_per_key

# Shares (relative term frequencies) are fixed-point integers, in billionths.
SHARE_SCALE = 1_000_000_000

# Approximate tile dimensions. Each tile compares two bands of sources on one strip of terms.
SOURCES_PER_BAND = 64
TERMS_PER_TILE = 1024

_SOURCE_KEY = ["lang", "source"]


def audit_sources(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Return two rankings per language and source, as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents. Among N occurrences
    of those, a term that occurs c times has the share ``1 + floor(SHARE_SCALE * (c + smoothing) / (N + smoothing * V))``.
    The ``pair`` part ranks all other sources in the language by the L1 distance between their shares.
    The ``term`` part ranks the ``top_terms`` terms used by the source whose share there most exceeds
    their share in the language. Ties are broken by item in byte order. Arithmetic is exact.

    Null text, language and source are treated as empty, and texts may be of any length. A source without terms
    is compared like any other, and all distances are 0 in a language with an empty vocabulary. Duplicate rows
    are each counted, other columns are ignored, and empty input gives empty output.
    """

    def compute_share(count_col: str, total_col: str) -> Column:
        denominator = f"nullif({total_col} + {smoothing:d}BD * n_terms, 0)"
        return F.expr(
            f"1 + coalesce({SHARE_SCALE}BD * ({count_col} + {smoothing:d}BD) DIV {denominator}, 0)"
        )

    vocabulary = find_frequent_terms(documents, min_documents)
    with small_arrow_batches(documents.sparkSession):
        counts = materialize_and_clean_shuffles(
            _count_terms_by_source(documents, vocabulary)
        )
    source_totals = LookupTable.of_computed(
        _compute_source_totals(documents, vocabulary, counts).withColumn(
            "base", compute_share("0", "total")
        ),
        _SOURCE_KEY,
    )
    shares = source_totals.join(counts).withColumn(
        "share", compute_share("count", "total")
    )

    excess = F.col("share") - compute_share("occurrences", "lang_total")
    term_scores = shares.select(
        *_SOURCE_KEY, F.col("term").cast("string").alias("item"), excess.alias("value")
    )
    order = [F.desc("value"), "item"]
    rank = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    parts = [
        _compute_pairwise_distances(source_totals.table, shares).selectExpr(
            "*", rank, "'pair' AS part"
        ),
        top_n_per_key(
            term_scores.filter("value > 0"), _SOURCE_KEY, order, top_terms, "rank"
        ).withColumn("part", F.lit("term")),
    ]
    return union_by_name(parts).select(*_SOURCE_KEY, "part", "item", "value", "rank")


def _count_terms_by_source(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each vocabulary term's ``count`` in every source that uses it, with its language-wide ``occurrences``."""
    partial_counts = documents.select(
        *map(label, _SOURCE_KEY), terminated_text()
    ).mapInArrow(
        _count_source_terms_in_batches,
        "lang string, source string, term binary, count bigint",
    )
    in_vocabulary = LookupTable.of(
        vocabulary.drop("n_documents"), ["lang", "term"]
    ).join(partial_counts)
    return in_vocabulary.groupBy(*_SOURCE_KEY, "term").agg(
        F.sum("count").alias("count"), F.max("occurrences").alias("occurrences")
    )


def _compute_source_totals(
    documents: DataFrame, vocabulary: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each source's ``total`` term count, with its language's total, vocabulary size and number of sources."""
    zero_counts = documents.select(*map(label, _SOURCE_KEY), F.lit(0).alias("count"))
    totals = materialize_and_clean_shuffles(
        union_by_name([zero_counts, counts])
        .groupBy(*_SOURCE_KEY)
        .agg(F.sum("count").alias("total"))
    )
    language_stats = (
        union_by_name([totals, vocabulary])
        .groupBy("lang")
        .agg(
            F.sum("total").alias("lang_total"),
            F.count("term").alias("n_terms"),
            F.count("source").alias("n_sources"),
        )
    )
    return LookupTable.of_computed(language_stats, ["lang"]).join(totals)


def _compute_pairwise_distances(
    source_totals: DataFrame, shares: DataFrame
) -> DataFrame:
    """Compute the L1 distance over all vocabulary terms between each source and every other source (``item``).

    A term missing from a source defaults to that source's ``base`` share, so only observed terms are shuffled.
    Each tile also gets one row per source, since a source may have none of the tile's terms.
    """
    num_bands = F.ceil(F.col("n_sources") / SOURCES_PER_BAND)
    num_strips = F.greatest(F.ceil(F.col("n_terms") / TERMS_PER_TILE), F.lit(1))
    source_rows = source_totals.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), num_strips - 1))
    )
    term_rows = shares.withColumn("strip", F.pmod(F.xxhash64("term"), num_strips))
    banded = union_by_name([source_rows, term_rows]).withColumn(
        "band", F.pmod(F.xxhash64("source"), num_bands)
    )
    tiled = banded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_bands - 1))
    ).select(
        *_SOURCE_KEY,
        *("strip", "band", "n_terms", "base", "term", "share"),
        F.least("band", "other").alias("low_band"),
        F.greatest("band", "other").alias("high_band"),
    )
    tile_key = ["lang", "strip", "low_band", "high_band"]
    schema = "lang string, source string, item string, value bigint"
    partial_distances = (
        repartition_by_keys(tiled, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_compute_tile_distances, schema)
    )
    return partial_distances.groupBy(*_SOURCE_KEY, "item").agg(
        F.sum("value").alias("value")
    )


def _count_source_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, BLOCK_BYTES):
        tokens = Tokens.of(block["text"], TERM_SEPARATORS)
        text_indices = tokens.text_numbers()
        encoded = {
            name: block[name].dictionary_encode().take(text_indices)
            for name in _SOURCE_KEY
        }
        encoded["term"] = tokens.values.cast(pa.binary()).dictionary_encode()
        codes = pa.table({name: column.indices for name, column in encoded.items()})
        counts = codes.group_by(list(encoded), use_threads=False).aggregate(
            [([], "count_all")]
        )
        decoded = {
            name: column.dictionary.take(counts[name])
            for name, column in encoded.items()
        }
        yield from pa.table(decoded | {"count": counts["count_all"]}).to_batches()


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to the distance between each pair of its sources.

    A language's first strip adds a baseline distance that assumes both sources are missing every term.
    Each strip then corrects that baseline for its own terms.
    """
    source_rows = tile.filter(pc.is_null(tile["term"]))
    term_rows = tile.filter(pc.is_valid(tile["term"]))
    (tile_info,) = source_rows.slice(0, 1).to_pylist()
    sources = source_rows["source"].combine_chunks()
    bands = source_rows["band"].to_numpy()
    base_shares = source_rows["base"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(base_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["share"].to_numpy()

    baseline_weight = (tile_info["n_terms"] if tile_info["strip"] == 0 else 0) - len(
        terms.dictionary
    )
    distances = np.stack(
        [np.abs(shares - row).sum(axis=1) for row in shares]
    ) + baseline_weight * np.abs(base_shares[:, None] - base_shares)
    pair_in_tile = (
        bands[:, None] + bands == tile_info["low_band"] + tile_info["high_band"]
    ) & ~np.eye(len(bands), dtype=bool)
    left, right = np.nonzero(pair_in_tile)
    key_columns = {
        "lang": source_rows["lang"].take(left),
        "source": sources.take(left),
        "item": sources.take(right),
    }
    return pa.table(key_columns | {"value": distances[left, right]})
