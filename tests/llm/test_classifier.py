"""Tests for the quality classifier, covering the published FTRL-Proximal update rule and edge cases."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stopclock.llm.classifier import QualityClassifier, TrainingConfig, hash_features
from stopclock.llm.queries import quality_scores
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    table,
)


def make_labels(spark, rows):
    return table(spark, rows, doc_id="int64", label="int32")


def test_features_are_l2_normalised_unigram_and_bigram_counts():
    indices, values = hash_features(pa.array(["a a!!", "", "a"]), 18)
    assert indices.lengths.tolist() == [5, 1, 2]
    assert sorted(values[:4] * math.sqrt(7)) == pytest.approx([1, 1, 1, 2]) and values[
        4:
    ].tolist() == [1, 1, 1, 1]


def test_weight_updates_match_ftrl_proximal(spark):
    config, z, n = TrainingConfig(epochs=3), 0.0, 0.0

    def compute_weight() -> float:
        thresholded_z = z - math.copysign(config.l1, z) if abs(z) > config.l1 else 0.0
        return -thresholded_z / (
            (config.beta + math.sqrt(n)) / config.alpha + config.l2
        )

    for _ in range(config.epochs):
        gradient = 1 / (1 + math.exp(-2 * compute_weight())) - 1
        z += (
            gradient
            - (math.sqrt(n + gradient**2) - math.sqrt(n))
            / config.alpha
            * compute_weight()
        )
        n += gradient**2
    # Only the first document has a usable label. Its single word gets the same updates as the intercept.
    documents_df = make_corpus(
        spark,
        [(1, "word"), (1, "word"), (2, "contested"), (3, "unknown"), (None, "unnamed")],
    )
    labels_df = make_labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 7), (None, 0), (4, 0)]
    )
    weights = QualityClassifier.train(documents_df, labels_df, config).weights
    assert weights[weights != 0] == pytest.approx([compute_weight()] * 2)


def test_sharded_training_is_deterministic_and_handles_unseen_and_edge_case_texts(
    spark,
):
    # Every fourth document is synthetic low-quality text.
    rows = [
        (doc_id, generate_text(doc_id, 100).replace(" ", " " if doc_id % 4 else " | "))
        for doc_id in range(400)
    ]
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )
    config = TrainingConfig(max_examples=150, examples_per_shard=40, epochs=2)
    model, reversed_model = (
        QualityClassifier.train(make_corpus(spark, docs), labels_df, config)
        for docs in (rows, rows[::-1])
    )
    assert np.array_equal(model.weights, reversed_model.weights)
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, score in model.score(make_corpus(spark, rows[200:])).collect()
    )

    scores_df = model.score(make_corpus(spark, make_edge_case_documents())).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scores_df, [(doc_id, True) for doc_id, _ in make_edge_case_documents()]
    )


def test_empty_training_set_gives_neutral_scores(spark):
    model = QualityClassifier.train(make_corpus(spark, []), make_labels(spark, []))
    assert_same_rows(model.score(make_corpus(spark, [(1, None)])), [(1, 0.5)])
    assert model.score(make_corpus(spark, [])).isEmpty()


def test_holdout_labels_are_excluded_from_training_and_threshold_is_inclusive(
    spark, tmp_path
):
    is_holdout = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(-10, 20)
    }
    make_corpus(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in is_holdout]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(
        spark,
        [(doc_id, 0) for doc_id in is_holdout if is_holdout[doc_id]],
        doc_id="int64",
        quality="int32",
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)),
        [(*row, 0.5, 1) for row in is_holdout.items()],
    )
