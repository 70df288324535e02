"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import numpy as np
import pytest

from stopclock.llm import jaccard_join, minhash
from stopclock.llm.batches import RaggedArray
from stopclock.llm.hashing import mixed
from stopclock.llm.jaccard_join import JaccardJoin
from stopclock.llm.minhash import SimilarityConfig
from tests.comparing import assert_same_rows
from tests.llm.brute_force import cluster_near_duplicates, find_similar_pairs
from tests.llm.made_up import (
    make_corpus,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"n{i}" for i in range(start, stop))


def test_clusters_and_edges_match_brute_force_when_group_spans_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 16)
    base_text = generate_text(1, 200)
    documents = [
        *make_edge_case_documents(),
        *(
            (doc_id, apply_random_edits(base_text, doc_id, doc_id % 6))
            for doc_id in range(120)
        ),
        *((200 + i, make_numbered_text(8 * i, 100 + 8 * i)) for i in range(12)),
        # Threshold boundary: 36 of 45 shared shingles is exactly 0.8, and 35 of 44 is just below it.
        (300, make_numbered_text(1000, 1040)),
        (301, make_numbered_text(1000, 1049)),
        (302, make_numbered_text(2000, 2039)),
        (303, make_numbered_text(2000, 2048)),
        (304, "one"),
        (305, apply_random_edits(generate_text(903, 30_000), 1, 300)),
    ]
    clusters = (
        JaccardJoin.of(make_corpus(spark, documents))
        .classes()
        .drop("copy_of")
        .collect()
    )
    assert_same_rows(clusters, cluster_near_duplicates(documents))
    assert {(211, 200, 1), (301, 300, 1), (303, 303, 0)} < set(map(tuple, clusters))


@pytest.mark.parametrize("strays", [0, 3])
def test_dense_cluster_core_is_linked_without_pairwise_comparison(
    spark, monkeypatch, strays
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 10)
    captured_dfs = []
    with_partner_blocks = jaccard_join._with_partner_blocks

    def capture_partner_blocks(df):
        captured_dfs.append(with_partner_blocks(df))
        return captured_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_with_partner_blocks", capture_partner_blocks)
    base_text = generate_text(1, 300)
    documents = [
        (doc_id, apply_random_edits(base_text, doc_id % 280, 1))
        for doc_id in range(300)
    ]
    documents += [
        (1000 + i, apply_random_edits(base_text, 1000 + i, 6)) for i in range(strays)
    ]
    assert_same_rows(
        JaccardJoin.of(make_corpus(spark, documents)).classes().drop("copy_of"),
        cluster_near_duplicates(documents),
    )
    # An all-pairs comparison of the 28 blocks would replicate each set to 28 tiles.
    assert sum(
        len(row.partner_blocks) for row in captured_dfs[0].collect()
    ) <= strays * (280 + 29 + strays)


def test_pairs_match_brute_force_at_custom_threshold(spark):
    documents = [
        (
            doc_id,
            apply_random_edits(generate_text(doc_id % 3, 100), doc_id, 1 + doc_id % 7),
        )
        for doc_id in range(40)
    ]
    pairs_df = JaccardJoin.of(
        make_corpus(spark, documents), SimilarityConfig(threshold=0.5)
    ).pairs()
    assert_same_rows(
        pairs_df,
        [
            (*pair, jaccard)
            for pair, jaccard in find_similar_pairs(documents, "0.5").items()
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 200)
    expected = [
        (1, apply_random_edits(text, 1, 1), "a"),
        (4, generate_text(2, 50), None),
        (None, generate_text(3, 50), "b"),
        (5, None, "c"),
    ]
    documents_df = make_corpus(
        spark, [(2, text), (3, text), (None, text), (6, ""), *expected, *expected]
    )
    assert_same_rows(
        JaccardJoin.of(documents_df).keep_one_per_class(), make_corpus(spark, expected)
    )


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_clustering_handles_empty_corpus_and_null_text(spark, documents):
    assert_same_rows(
        JaccardJoin.of(make_corpus(spark, documents)).classes().drop("copy_of"),
        cluster_near_duplicates(documents),
    )


def test_pair_is_pruned_when_posterior_is_below_tolerance():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= config.threshold].sum() / density.sum()

    min_matches = config.least_matches(64)
    assert (
        compute_posterior(min_matches - 1)
        < config.tolerance
        <= compute_posterior(min_matches)
    )


@pytest.mark.parametrize(
    ("shift", "least_share", "greatest_share"), [(10, 1, 1), (35, 0, 0.001)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shift, least_share, greatest_share
):
    config, num_pairs = SimilarityConfig(), 1500
    elements = np.arange(num_pairs, dtype=np.uint64)[:, None] * 1000 + np.arange(
        90, dtype=np.uint64
    )
    left, right = (
        RaggedArray.of_lengths(mixed(elements + offset).ravel(), np.full(num_pairs, 90))
        for offset in (0, shift)
    )
    is_candidate = (
        minhash.compute_band_keys(left, config)
        == minhash.compute_band_keys(right, config)
    ).any(axis=1)
    min_matches = [config.least_matches(32 * step) for step in range(1, 7)]
    signatures = (minhash.compute_signatures(sets, config) for sets in (left, right))
    keep_mask = minhash.prune_candidate_pairs(
        np.diag(is_candidate), *signatures, min_matches
    )
    assert least_share <= keep_mask.sum() / num_pairs <= greatest_share
