"""Tests for the quality rules: heuristic filters against brute force, and the likelihood ratio against its formula."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stopclock.llm.quality_rules import PSEUDO_COUNT, QualityRules
from tests.comparing import assert_same_rows
from tests.llm.brute_force import compute_text_stats
from tests.llm.made_up import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    table,
)

NEUTRAL_RULES = QualityRules([0.0])


def test_text_stats_match_brute_force(spark):
    rng = random.Random(2)
    random_docs = [
        (length, "".join(rng.choices(["a ", "b ", "a\n", "#", "\n", " "], k=length)))
        for length in range(120)
    ]
    repeated_phrase = "a b c d e"
    filler_words = [f"x{i}" for i in range(40)]
    repetition_boundary_docs = [
        (
            200 + offset,
            " ".join([repeated_phrase, *filler_words[offset:], repeated_phrase]),
        )
        for offset in (0, 1)
    ]
    documents = [
        *make_edge_case_documents(),
        *random_docs,
        *repetition_boundary_docs,
        *((n, " ".join(filler_words[:n])) for n in (9, 10)),
    ]
    result_df = NEUTRAL_RULES.judge(make_corpus(spark, documents))
    expected = [
        (doc_id, *compute_text_stats(text), not compute_text_stats(text)[-1], 0.0)
        for doc_id, text in documents
    ]
    assert_same_rows(result_df, expected)
    assert [compute_text_stats(text)[-1] for _, text in repetition_boundary_docs] == [
        False,
        True,
    ]


@pytest.mark.parametrize("size", [7, 8])
def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark, size):
    documents_df = make_corpus(
        spark, [(1, "a b, a"), (2, "b  cÉ1\n#!"), (2, "b  cÉ1\n#!"), (3, "")]
    )
    rules = QualityRules.fit(
        documents_df, documents_df.filter("doc_id = 1"), buckets=size
    )

    def hash_ngrams(*tokens: str) -> list[int]:
        ngrams = [*zip(tokens), *zip(("", *tokens), tokens)]
        return list(
            spark.range(1)
            .select(*(F.pmod(F.hash(*map(F.lit, ngram)), size) for ngram in ngrams))
            .first()
        )

    doc_buckets = [
        (1, hash_ngrams("a", "b", ",", "a")),
        *[(2, hash_ngrams("b", "cÉ1", "#!"))] * 2,
        (3, []),
    ]
    raw_counts = Counter(bucket for _, buckets in doc_buckets for bucket in buckets)
    trusted_counts = Counter(dict(doc_buckets)[1])
    log_ratios = [
        math.log(
            (trusted_counts[bucket] + PSEUDO_COUNT)
            / (raw_counts[bucket] * 8 / 20 + PSEUDO_COUNT)
        )
        for bucket in range(size)
    ]
    expected = {
        doc_id: sum(log_ratios[bucket] for bucket in buckets) / max(len(buckets), 1)
        for doc_id, buckets in doc_buckets
    }
    assert dict(
        rules.judge(documents_df).select("doc_id", "log_ratio").collect()
    ) == pytest.approx(expected, abs=1e-6)


def test_drops_low_quality_text_that_passes_heuristics_and_keeps_unlabelled_prose(
    spark,
):
    clean_docs = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)]
    # Synthetic low-quality documents.
    low_quality_docs = [
        (100 + i, generate_text(100 + i, 300).replace(" ", "### ")) for i in range(6)
    ]
    documents_df = make_corpus(spark, [*clean_docs, *low_quality_docs, (200, None)])
    labels = [
        *((doc_id, 1) for doc_id in range(20)),
        (0, 1),
        (100, 0),
        (101, None),
        (None, 1),
    ]
    rules = QualityRules.fit_labelled(
        documents_df, table(spark, labels, doc_id="int64", quality="int32")
    )
    assert rules == QualityRules.fit(documents_df, make_corpus(spark, clean_docs[:20]))
    assert_same_rows(rules.keep(documents_df), make_corpus(spark, clean_docs))


def test_score_threshold_is_inclusive(spark):
    documents_df = make_corpus(spark, [(1, generate_text(1, 50))])
    assert [
        QualityRules([-0.5], threshold).keep(documents_df).count()
        for threshold in (-0.5, -0.499)
    ] == [1, 0]


def test_empty_training_data_falls_back_to_heuristics_only(spark):
    empty_df = make_corpus(spark, [])
    documents_df = make_corpus(spark, [(1, generate_text(1, 50))])
    assert (
        QualityRules.fit(documents_df, empty_df, buckets=1)
        == QualityRules.fit(empty_df, empty_df, buckets=1)
        == NEUTRAL_RULES
    )
    assert NEUTRAL_RULES.judge(empty_df).isEmpty()
