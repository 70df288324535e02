"""Collocation extraction: rank phrases by the minimum Dice coefficient over their two-way splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.phrase_graph import (
    PhraseGraph,
    ngram_prefix,
    extract_language,
    ngram_suffix,
)
from stopclock.llm.scratch import materialize_and_clean_shuffles
from stopclock.llm.skew import salted_join
from stopclock.operators.layout import union_by_name
from stopclock.operators.ranking import top_n_per_key

# The maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000

# Hash buckets per language in each stage of the top-N. Each stage ranks the rows kept by the previous one.
_HEATS = (1024, 8, 1)


def find_collocations(
    documents: DataFrame,
    longest: int = 4,
    min_count: int = 30,
    absorbed_percent: int = 80,
    per_language: int = 2000,
) -> DataFrame:
    """Return the top phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A candidate has 2 to ``longest`` words and occurs ``a`` times, at least ``min_count``, among the
    ``n`` words of its language. A split whose left and right parts occur ``l`` and ``r`` times scores
    ``2a / (l + r)`` in millionths, rounded down. The lowest-scoring split is used, the earliest on ties.
    A candidate is dropped if a longer one containing it accounts for at least ``absorbed_percent`` of its occurrences.

    Ties in score are broken by ``a`` descending, then by phrase in byte order. Arithmetic is exact at
    any count. Languages without candidates produce no rows. See :meth:`PhraseGraph.of` for tokenization
    and the handling of nulls, long texts, duplicate rows and extra columns.
    """
    return rank_phrases(
        PhraseGraph.of(documents, longest, min_count).counts(),
        absorbed_percent,
        per_language,
    )


def rank_phrases(
    counts: DataFrame, absorbed_percent: int, per_language: int
) -> DataFrame:
    """Compute the result of :func:`find_collocations` from the output of :meth:`PhraseGraph.counts`."""
    parent_counts = _explode_splits(counts).selectExpr("part AS gram", "a AS around")
    max_aggs = (F.max(name).alias(name) for name in ("n_words", "count", "around"))
    phrases = materialize_and_clean_shuffles(
        union_by_name([counts, parent_counts])
        .groupBy("gram")
        .agg(*max_aggs, F.count("around").alias("n_rows"))
    )

    # Checking prefixes and suffixes is enough: an infix also starts or ends a shorter candidate that is at least as frequent.
    candidates = phrases.filter(
        f"100BD * coalesce(around, 0) < {absorbed_percent:d}BD * count"
    )
    parts = phrases.filter("n_rows > 0").selectExpr(
        "gram AS part", "count AS part_count", "n_rows"
    )
    top_phrases = _select_weakest_splits(
        salted_join(_explode_splits(candidates), parts, "part", "gram")
    )
    for num_buckets in _HEATS:
        bucketed = top_phrases.withColumn(
            "heat", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        top_phrases = top_n_per_key(
            bucketed,
            ["lang", "heat"],
            [F.desc("score"), F.desc("a"), "phrase"],
            per_language,
            "rank",
        )

    totals = phrases.filter("n_words = 0").select(
        extract_language("gram").alias("lang"), F.col("count").alias("n")
    )
    return top_phrases.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )


def _explode_splits(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into two rows per split position (``cut``), one for the ``part`` on each ``side``."""
    splits = phrases.filter("n_words > 1").selectExpr(
        "*", "count AS a", "explode(sequence(1, n_words - 1)) AS cut"
    )
    sides = F.array(ngram_prefix("gram", "cut"), ngram_suffix("gram", "n_words - cut"))
    return splits.select("gram", "a", "cut", F.posexplode(sides).alias("side", "part"))


def _select_weakest_splits(part_counts: DataFrame) -> DataFrame:
    side_counts = (
        F.expr(f"max(part_count) FILTER (WHERE side = {side}) AS {name}")
        for side, name in enumerate("lr")
    )
    score = F.expr(f"{2 * SCORE_SCALE}BD * a DIV (0BD + l + r) AS score")
    splits = part_counts.groupBy("gram", "a", "cut").agg(*side_counts)
    weakest = splits.groupBy("gram", "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("cut")
    )
    phrase = F.expr("substring(gram, instr(gram, ' ') + 1) AS phrase")
    return weakest.select(
        extract_language("gram").alias("lang"),
        phrase,
        "a",
        "cut.l",
        "cut.r",
        "cut.score",
    )
