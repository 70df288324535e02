"""Tests for the results and shuffle behaviour of joins with a lookup table that is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from stopclock.operators import bloom
from stopclock.operators.bloom import BloomFilter
from stopclock.operators.lookup import BROADCAST_LIMIT_SETTING, NUM_SALTS, LookupTable
from tests.comparing import assert_same_rows, settings
from tests.watching import watched_writes

NO_BROADCAST_SETTINGS = {BROADCAST_LIMIT_SETTING: "0"}


@pytest.mark.parametrize(
    ("most_bytes", "most_strangers"), [(bloom.MAX_FILTER_BYTES, 500), (32 * 1024, 8000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, most_bytes, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", most_bytes)
    hashes_df = spark.range(100_000).selectExpr(
        "id % 2 = 0 AS listed", "xxhash64(id) AS hash"
    )
    bloom_filter = BloomFilter.of(hashes_df.filter("listed"), "hash", 50_000)
    match_counts = dict(
        hashes_df.filter(bloom_filter.might_contain("hash"))
        .groupBy("listed")
        .count()
        .collect()
    )
    assert match_counts[True] == 50_000 and match_counts[False] < most_strangers
    assert 8 * len(bloom_filter.words.first().words) <= most_bytes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_shuffles_only_candidate_matches_and_replicates_only_hot_keys(
    spark, monkeypatch, how
):
    matched_hot_key, unmatched_hot_key = 5, -1
    key_expr = f"CASE id % 6 WHEN 0 THEN {matched_hot_key} WHEN 1 THEN {unmatched_hot_key} WHEN 2 THEN NULL ELSE int(id) END AS key"
    df = spark.range(30_000, numPartitions=20).selectExpr(
        "id", key_expr, "string(id % 2) AS kind"
    )
    lookup = LookupTable.of(
        spark.range(1000).selectExpr("id AS key", "'0' AS kind", "-id AS value"),
        ["key", "kind"],
    )
    broadcast_join_df = lookup.join(df, how)
    join_inputs = []
    original_join = type(df).join

    def spy_join(left: DataFrame, right: DataFrame, *args) -> DataFrame:
        join_inputs.extend([left, right])
        return original_join(left, right, *args)

    monkeypatch.setattr(type(df), "join", spy_join)
    with settings(spark, NO_BROADCAST_SETTINGS):
        shuffle_join_df = lookup.join(df, how)
    assert shuffle_join_df.dtypes == broadcast_join_df.dtypes
    assert_same_rows(shuffle_join_df, broadcast_join_df)
    shuffled_row_count, shuffled_lookup_count = (
        input_df.count() for input_df in join_inputs
    )
    assert (
        5166 <= shuffled_row_count < 5300
        and shuffled_lookup_count == 1000 + NUM_SALTS - 1
    )


@pytest.mark.parametrize(
    ("limit", "rows_are_shuffled"), [("50000", False), ("0", True)]
)
def test_matched_in_place_removes_bloom_filter_false_positives(
    spark, monkeypatch, limit, rows_are_shuffled
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 512)
    df = spark.range(9000).selectExpr(
        "nullif(int(id % 3000), 7) AS key", "id % 6000 AS value", "'a' AS kind"
    )
    lookup = LookupTable.of(
        spark.range(2000).selectExpr("id AS key", "'a' AS kind"), ["kind", "key"]
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}), watched_writes() as writes:
        in_place_df = lookup.matched_in_place(df)
    assert in_place_df.dtypes == lookup.matched(df).dtypes
    assert_same_rows(in_place_df, lookup.matched(df))
    assert (
        "SortMergeJoin" in in_place_df._jdf.queryExecution().simpleString()
    ) == rows_are_shuffled
    false_positives_write = writes[1]
    assert spark.read.parquet(false_positives_write.path).count() > 100
    assert false_positives_write.plan.index(
        "SortMergeJoin"
    ) < false_positives_write.plan.index("HashAggregate")


def test_bloom_filter_is_skipped_when_lookup_would_saturate_it(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 512)
    monkeypatch.delattr(BloomFilter, "of")
    df = spark.range(-2, 4000).selectExpr("nullif(id, 7) AS id")
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_same_rows(
            LookupTable.of_keys(spark.range(5000), ["id"]).unmatched(df),
            [(-2,), (-1,), (None,)],
        )


def test_anti_join_supports_streaming_input(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "rows"))
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "rows"))
    output_rows = []
    with settings(spark, NO_BROADCAST_SETTINGS):
        unmatched_df = LookupTable.of_keys(spark.range(3, 200), ["id"]).unmatched(
            stream_df
        )
    writer = unmatched_df.writeStream.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(output_rows, [(0,), (1,), (2,)])
