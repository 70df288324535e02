"""Tests for source mixing, using a plain Python loop over sources and documents as the reference."""

from __future__ import annotations

import random
from itertools import cycle, groupby

import pytest
from pyspark.sql import functions as F

from stopclock.llm.mixing import DataMixture, assign_cyclic_weights
from stopclock.llm.queries import source_mix
from stopclock.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, settings
from tests.llm.brute_force import split_words
from tests.llm.made_up import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    table,
)


def expected_mixing_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    sources = ["hot"] * 8 + ["", "Z", "a", "Ａ", "\U0001f68f", None]
    regular_rows = [
        (doc_id, "w# " * rng.randrange(40), rng.choice(sources))
        for doc_id in range(800)
    ]
    return [
        *regular_rows,
        *((*row, "odd") for row in make_edge_case_documents()),
        (999, "", "wordless"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_allocates_full_epochs_then_lowest_sampling_keys_per_source(
    spark, rows, broadcast_limit
):
    documents_df = make_corpus(spark, rows)
    mixture = DataMixture(assign_cyclic_weights(documents_df))
    sorted_rows = sorted(
        documents_df.select(
            mixture.draw().alias("drawn"), "doc_id", "text", "source"
        ).collect()
    )
    sizes = {
        source: sum(len(split_words(row[1])) for row in rows if row[2] == source)
        for *_, source in rows
    }

    expected = []
    for source, target in expected_mixing_targets(sizes).items():
        epochs, budget = divmod(target, sizes[source] or 1)
        for _, tied_rows in groupby(
            (row for row in sorted_rows if row.source == source),
            key=lambda row: row.drawn,
        ):
            group = [(row.doc_id, len(split_words(row.text))) for row in tied_rows]
            total = sum(size for _, size in group)
            copies = int(epochs) + (total / 2 <= budget)
            budget -= total
            expected += [
                (doc_id, size, sizes[source], float(target), copies * size, source)
                for doc_id, size in group
            ]
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert_same_rows(mixture.allocate(documents_df).drop("copies"), expected)


def test_mixed_corpus_matches_allocation_regardless_of_partitioning(spark, rows):
    documents_df = make_corpus(spark, [*rows, (1000, "long " * 50_000, "long")])
    mixture = DataMixture(assign_cyclic_weights(documents_df))
    mixed_df = mixture.apply(documents_df.repartition(5))
    assert (
        mixed_df.columns == documents_df.columns
        and mixed_df.subtract(documents_df).isEmpty()
    )
    allocated_df = mixture.allocate(documents_df).selectExpr(
        "explode(array_repeat(doc_id, copies))"
    )
    assert_same_rows(mixed_df.select("doc_id"), allocated_df)


def test_sampling_is_proportional_to_quality_and_excludes_zero_weight_sources(spark):
    documents_df = make_corpus(
        spark, [*((doc_id, "word", "a") for doc_id in range(30_000)), (-1, "word", "b")]
    )
    weights_df = table(
        spark, [("a", 1.0), ("b", 0.0), ("c", 4.0)], source="string", weight="double"
    )
    quality = F.array(F.lit(None), F.lit(1.0), F.lit(3.0))[
        F.pmod("doc_id", F.lit(3)).cast("int")
    ]
    mixed_df = DataMixture(weights_df, volume=0.05, quality=lambda _: quality).apply(
        documents_df
    )
    counts = dict(mixed_df.groupBy(F.col("doc_id") % 3).count().collect())
    assert (
        counts.keys() == {1, 2}
        and counts[1] + counts[2] == 1500
        and 2.4 < counts[2] / counts[1] < 3.4
    )


def test_partial_epoch_favours_texts_similar_to_positive_examples(spark, tmp_path):
    # Odd-numbered documents are synthetic low-quality text: all uppercase, but with no markup.
    texts = [generate_text(seed, 40, vocabulary=30) for seed in range(400)]
    rows = [
        (doc_id, text.upper() if doc_id % 2 else text, "a")
        for doc_id, text in enumerate(texts)
    ]
    make_corpus(spark, [*rows, (400, None, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = table(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(100)],
        doc_id="int64",
        quality="int32",
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    upsampled_ids = [
        row.doc_id
        for row in source_mix(spark, str(tmp_path)).filter("taken = 80").collect()
    ]
    assert (
        len(upsampled_ids) == 200 and sum(doc_id % 2 for doc_id in upsampled_ids) < 50
    )


def test_empty_corpus_returns_no_rows(spark):
    empty_df = make_corpus(spark, [])
    assert DataMixture(assign_cyclic_weights(empty_df)).allocate(empty_df).isEmpty()
