"""Tests for the physical plan properties that the library relies on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.analysis.estimates import build_estimate_pairs, find_vanished_departures
from stopclock.collection.compaction import (
    filter_retained_polls,
    latest_polls,
    recent_polls,
    filter_in_scope_polls,
)
from stopclock.collection.responses import (
    validate_responses,
    extract_poll_errors,
    extract_poll_outcomes,
    extract_sightings,
)
from stopclock.collection.snapshot_files import filter_valid_lines, parse_snapshot_files
from stopclock.history.merging import apply_upserts
from stopclock.inputs import read_tracked_services, read_whitelist
from stopclock.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from stopclock.registry import get_all_queries, get_package_queries
from stopclock.sources.tables import read_table
from tests.comparing import settings
from tests.made_up import departure, frame, add_row_ids

MARTS_AND_FRAMES = get_package_queries("marts") | get_package_queries("dashboard")

LARGE_SCALE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive (AQE) plan if the DataFrame has been executed."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", MARTS_AND_FRAMES)
def test_mart_scans_history_once_and_partially_aggregates_before_shuffle(
    spark, small_tables, name
):
    plan = get_physical_plan(MARTS_AND_FRAMES[name](spark, small_tables))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    (scan,) = re.finditer(
        r"FileScan parquet \[([^\]]*planned_departure_date[^\]]*)\]", plan
    )
    assert "query_date_unix" not in scan[1] and "lines_query_group" not in scan[1]
    *downstream_stages, first_stage = re.split(r"\bExchange ", plan[: scan.start()])
    assert not downstream_stages or "partial_" in first_stage


@pytest.mark.parametrize(
    "choose",
    [lambda polls_df: filter_retained_polls(recent_polls(polls_df)), latest_polls],
    ids=["five", "one"],
)
def test_poll_compaction_applies_window_group_limit_before_single_shuffle(
    spark, small_tables, choose
):
    in_scope_df = filter_in_scope_polls(
        read_table(spark, small_tables, "poll_snapshots"),
        read_tracked_services(spark, small_tables),
    )
    plan = get_physical_plan(choose(in_scope_df))
    assert shuffles(plan) == 1 and re.search(r"WindowGroupLimit .* Partial", plan)


def test_text_is_parsed_once_regardless_of_downstream_filters(spark, small_tables):
    responses_df = read_table(spark, small_tables, "api_responses")
    assert (
        get_physical_plan(
            extract_poll_errors(extract_poll_outcomes(responses_df))
        ).count("from_json(")
        == 1
    )
    assert (
        get_physical_plan(
            extract_sightings(validate_responses(responses_df)).filter(
                "service_name > ''"
            )
        ).count("from_json(")
        == 1
    )
    lines_df = filter_valid_lines(
        parse_snapshot_files(read_table(spark, small_tables, "snapshot_files"))
    ).filter("origin_id > 0")
    assert get_physical_plan(lines_df).count("regexp_extract_all(") == len(
        ["header", "line"]
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("estimate_error_by_lead", 1),
        ("worst_stops_by_line", 1),
        ("collection_report", 1),
        ("vanished_departures", 2),
    ],
)
def test_analysis_query_branches_reuse_exchange(spark, small_tables, name, scans):
    result_df = get_all_queries()[name](spark, small_tables)
    result_df.collect()
    plan_lines = get_physical_plan(result_df).splitlines()
    assert (
        sum("FileScan" in line and "origin_id" in line for line in plan_lines) == scans
    )


def test_whitelist_is_broadcast_only_within_size_limit(spark, small_tables):
    whitelist = read_whitelist(spark, small_tables)
    history_df = read_table(spark, small_tables, "departures")
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(whitelist.size_in_bytes)}):
        assert "BroadcastHashJoin" in get_physical_plan(whitelist.matched(history_df))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(whitelist.size_in_bytes - 1)}):
        assert "Broadcast" not in get_physical_plan(whitelist.matched(history_df))


def test_aqe_splits_skewed_partitions_in_salted_join(spark):
    df = spark.range(200_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "sha1(string(id)) AS text"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        unmatched_df = LookupTable.of_keys(
            spark.range(199_000).toDF("key"), ["key"]
        ).unmatched(df)
        assert len(unmatched_df.collect()) == 333
        assert "skew=true" in get_physical_plan(unmatched_df)


@pytest.fixture
def one_hot_departure(spark) -> DataFrame:
    """Return 90,000 polls, a third of which share one departure key (the hot key)."""
    template_df = frame(spark, "daily_extracts", [departure("2025-04-01 12:00")])
    polls_df = template_df.withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(90_000)))
    ).repartition(16)
    skewed_origin_id = F.expr("if(id % 3 = 0, 0L, id)")
    return polls_df.withColumns(
        {
            "extract_row_id": F.col("id"),
            "query_date_unix": F.col("id"),
            "origin_id": skewed_origin_id,
        }
    )


def test_estimate_pairs_use_skew_join_for_hot_key(spark, one_hot_departure):
    with settings(spark, LARGE_SCALE_SETTINGS):
        pairs_df = build_estimate_pairs(one_hot_departure)
        assert len(pairs_df.collect()) == 29_999
        assert "skew=true" in get_physical_plan(pairs_df)


def test_upsert_uses_skew_join_for_hot_key(spark, one_hot_departure):
    changes_df = one_hot_departure.filter("id = 3").withColumn(
        "merge_action", F.lit("updated")
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        merged_df = apply_upserts(one_hot_departure, changes_df)
        assert len(merged_df.collect()) == 60_001
        assert "skew=true" in get_physical_plan(merged_df)


def test_window_sorts_only_distinct_poll_times_for_skewed_stop(spark):
    departures = [
        departure("2025-04-05 12:00", destination_name=str(i)) for i in range(500)
    ]
    polls = [
        row | {"query_date_unix": poll_time}
        for row in departures
        for poll_time in range(3)
    ]
    rows = add_row_ids(
        [*polls, departure("2025-04-05 13:00", query_date_unix=3)], "snapshot_id"
    )
    result_df = find_vanished_departures(frame(spark, "poll_snapshots", rows))
    assert len(result_df.collect()) == 500
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result_df.explain("formatted")
    window_inputs = re.findall(r"\) Window\nInput.*", stdout.getvalue())
    assert window_inputs and not any(
        "destination_name" in columns for columns in window_inputs
    )
