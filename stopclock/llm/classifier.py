"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013).
Training is distributed with iterative parameter mixing: in each epoch, every shard runs online
updates starting from the same broadcast state, and the per-shard deltas are averaged.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.batches import RaggedArray, chunks
from stopclock.llm.columns import select_keyed_texts
from stopclock.llm.hashing import hash_pairs, hash_words
from stopclock.llm.scratch import eager_shuffle_cleanup, temporary_table

_EXAMPLES_SCHEMA = "draw bigint, label int, slots array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids. The
    per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    feature_bits: int = 18
    max_examples: int = 20_000
    examples_per_shard: int = 2_500
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. The L1 term keeps most at exactly 0."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model with one weight for each of ``2 ** feature_bits`` hashed features, followed by the intercept."""

    weights: np.ndarray
    feature_bits: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on ``labels``, a table of ``doc_id`` and ``label``. Features come from the text only.

        Labels other than 0 and 1, null ids, and ids with conflicting labels are dropped. Documents
        that share an id are deduplicated to one example. If there are no examples, all weights are 0.
        """
        state = np.zeros((2, (1 << config.feature_bits) + 1))
        with temporary_table(_build_examples(documents, labels, config)) as examples:
            shards = math.ceil(examples.count() / config.examples_per_shard)
            for epoch in range(config.epochs if shards else 0):
                state = _run_epoch(examples, state, shards, epoch, config)
        return cls(config.weights(*state), config.feature_bits)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row.

        Texts are not truncated. Null or empty text is scored by the intercept alone. Rows are processed
        independently, so duplicate rows and null ids are preserved. Other columns are ignored.
        """
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        bits = self.feature_bits

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                indices, values = hash_features(chunk["text"], bits)
                margins = np.add.reduceat(
                    weights.value[indices.values] * values, indices.offsets[:-1]
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": _sigmoid(margins)}
                )

        return (
            select_keyed_texts(documents)
            .drop("row_key")
            .mapInArrow(score_batches, "doc_id bigint, score double")
        )


def hash_features(texts: pa.Array, bits: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's feature indices and values: L2-normalised n-gram counts, then 1 for the intercept.

    The n-grams are word unigrams and bigrams. A run of punctuation counts as a word.
    """
    words = hash_words(RaggedArray.of_bytes(texts), apart=string.punctuation.encode())
    rows = words.rows()
    bigram_starts = words.window_starts(2)
    ngrams = np.concatenate(
        [
            words.values,
            hash_pairs(words.values[bigram_starts], words.values[bigram_starts + 1]),
        ]
    )
    intercept_index = 1 << bits
    indices = np.concatenate(
        [(ngrams >> (64 - bits)).astype(np.int64), np.full(len(texts), intercept_index)]
    )
    rows = np.concatenate([rows, rows[bigram_starts], np.arange(len(texts))])
    flat_indices, counts = np.unique(
        rows * (intercept_index + 1) + indices, return_counts=True
    )
    rows, indices = np.divmod(flat_indices, intercept_index + 1)
    norms = np.sqrt(np.maximum(np.bincount(rows, counts**2) - 1, 1))
    values = np.where(indices == intercept_index, 1.0, counts / norms[rows])
    return RaggedArray.of_lengths(
        indices.astype(np.int32), np.bincount(rows)
    ), values.astype(np.float32)


def _build_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sample = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    labelled = select_keyed_texts(documents).join(F.broadcast(sample), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "label").agg(
        F.min_by("text", "row_key").alias("text")
    )
    texts = deduplicated.select(
        F.xxhash64("doc_id").alias("draw"), F.col("label").cast("int"), "text"
    )
    return texts.mapInArrow(
        partial(_featurise, bits=config.feature_bits), _EXAMPLES_SCHEMA
    )


def _featurise(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        indices, values = hash_features(chunk["text"], bits)
        columns = [
            chunk["draw"],
            chunk["label"],
            indices.to_arrow(),
            RaggedArray(values, indices.offsets).to_arrow(),
        ]
        yield pa.record_batch(columns, ["draw", "label", "slots", "values"])


def _run_epoch(
    examples: DataFrame,
    state: np.ndarray,
    shards: int,
    epoch: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Run one epoch and return the updated state. The driver collects at most one row per feature."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        delta = (
            _apply_online_updates(shard.sort_by("draw"), broadcast_state.value, config)
            - broadcast_state.value
        )
        indices = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {"slot": indices, "z": delta[0, indices], "n": delta[1, indices]}
        )

    rehashed = examples.withColumn("draw", F.xxhash64("draw", F.lit(epoch)))
    sharded = rehashed.withColumn(
        "shard", F.pmod("draw", F.lit(shards)).cast("int")
    ).repartitionById(shards, "shard")
    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "slot bigint, z double, n double"
    )
    # Decimal sums are order-independent, which keeps training deterministic.
    sums = [
        F.sum(F.col(name).cast("decimal(28, 15)")).cast("double").alias(name)
        for name in ("z", "n")
    ]
    with eager_shuffle_cleanup(examples.sparkSession):
        total = deltas.groupBy("slot").agg(*sums).toArrow()
    broadcast_state.destroy()
    new_state = state.copy()
    new_state[:, total["slot"].to_numpy()] += (
        np.stack([total["z"].to_numpy(), total["n"].to_numpy()]) / shards
    )
    return new_state


def _apply_online_updates(
    examples: pa.Table, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Apply one FTRL update per example, in order, and return the new state."""
    z, n = state = state.copy()
    indices = RaggedArray.of_lists(examples["slots"])
    values = RaggedArray.of_lists(examples["values"]).values
    for label, (start, stop) in zip(
        examples["label"].to_pylist(), pairwise(indices.offsets)
    ):
        active = indices.values[start:stop]
        features = values[start:stop]
        old_n = n[active]
        weights = config.weights(z[active], old_n)
        gradient = (_sigmoid(weights @ features) - label) * features
        n[active] = new_n = old_n + gradient**2
        z[active] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
        )
    return state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
