"""Tests for shuffle counts and task sizes of Spark jobs. All data is synthetic."""

from __future__ import annotations

import bz2
from datetime import timedelta

import pytest

from stopclock.analysis.estimates import build_estimate_versions
from stopclock.analysis.journeys import journey_calls
from stopclock.commands import follow_answers
from stopclock.functions.moments import local_timestamp
from stopclock.inputs import open_history
from stopclock.operators import layout
from stopclock.operators.lookup import BROADCAST_LIMIT_SETTING
from stopclock.plans import queries
from stopclock.plans.day_runs import PollFolders
from stopclock.plans.expiry import expire, get_unreferenced_bytes
from stopclock.plans.export import DOWNLOAD_HEADER
from stopclock.plans.restore import restore
from stopclock.session import PARTITION_SIZE_SETTINGS, small_tasks
from stopclock.sources import bzip2_parts
from stopclock.sources.csv_files import read_csv_files
from stopclock.streaming import queries as streams
from tests.comparing import assert_matches_sql_definition, assert_same_rows, settings
from tests.made_up import (
    deliver,
    departure,
    frame,
    add_row_ids,
    route,
    tracked_services,
)
from tests.watching import watched_writes


@pytest.fixture
def network(tmp_path) -> str:
    polls = [
        departure(f"2025-04-0{day} 12:00", delay)
        for day in (1, 2)
        for delay in (1, 1, 2)
    ]
    return deliver(
        tmp_path / "tables",
        departures=polls,
        daily_extracts=add_row_ids(polls, "extract_row_id"),
        poll_snapshots=add_row_ids(polls, "snapshot_id"),
        tracked_services=tracked_services(),
        route_stops=route(1, "Urban 2n", [1]),
        stop_listings=[
            {
                "origin_id": 1,
                "register_name": "a",
                "stop_name": 'The "Quay", east',
                "latitude": 5.0,
            }
        ],
    )


def test_initial_restore_shuffles_once(spark, warehouse, tmp_path):
    row = "2025-04-01 13:00:00,1,Urban 2n,Quay,01/04/2025,13:00,,,"
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(DOWNLOAD_HEADER.values()), row, row])
    )
    with watched_writes() as writes:
        restored_df = restore(
            warehouse,
            str(tmp_path / "a.csv"),
            frame(spark, "tracked_services", tracked_services()),
        )
    assert_same_rows(
        restored_df,
        [
            (
                1743508800,
                1,
                "Urban 2n",
                "Quay",
                "01/04/2025",
                "13:00",
                None,
                None,
                None,
                "2_5",
            )
        ],
    )
    assert [write.shuffles for write in writes.to("history/")] == [1]
    assert all(write.in_small_tasks for write in writes)


def test_bzip2_parts_are_size_bounded_and_splittable_after_concatenation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bzip2_parts, "MAX_WAITING_BYTES", 500_000)
    df = spark.range(90_000, numPartitions=1).selectExpr(
        "id % 2 AS half", "string(id) n", "sha1(string(id)) text"
    )
    bzip2_parts.write_bzip2_csv(df, str(tmp_path / "parts"), ["half"], header=False)
    parts = [part.read_bytes() for part in tmp_path.glob("parts/half=*/part-*.csv.bz2")]
    assert max(len(bz2.decompress(part)) for part in parts) < 1_000_000
    (tmp_path / "joined.csv.bz2").write_bytes(
        b"".join([bz2.compress(b"n,text\n"), *parts])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "70k"}):
        records_df = read_csv_files(
            spark, str(tmp_path / "joined.csv.bz2"), {"n": ["n"], "text": ["text"]}
        )
    assert sorted(records_df.select("n", "text").collect()) == sorted(
        df.drop("half").collect()
    )


def test_skewed_partition_is_split_into_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 1000)
    df = spark.range(12_000).selectExpr("if(id < 9000, NULL, id % 30) AS day", "id")
    assignments_df = layout.repartition_for_write(df, ["day"], ["id"]).selectExpr(
        "spark_partition_id() AS task", "day"
    )
    task_sizes = [size for _, size in assignments_df.groupBy("task").count().collect()]
    assert (
        sum(task_sizes) == 12_000
        and max(task_sizes) < 1200
        and assignments_df.distinct().count() < 31 + 12
    )


def test_small_tasks_keeps_lower_limits_and_restores_session_config(spark):
    scan_key, shuffle_key = PARTITION_SIZE_SETTINGS
    with settings(spark, {scan_key: "1g", shuffle_key: "1k"}):
        with small_tasks(spark), small_tasks(spark):
            assert (spark.conf.get(scan_key), spark.conf.get(shuffle_key)) == (
                str(PARTITION_SIZE_SETTINGS[scan_key]),
                "1k",
            )
        assert (spark.conf.get(scan_key), spark.conf.get(shuffle_key)) == ("1g", "1k")


def test_compaction_compresses_output_within_tasks(spark, network, warehouse):
    with watched_writes() as writes:
        compacted_df = queries.compact_daily_snapshots(spark, network, warehouse.root)
    assert_matches_sql_definition(compacted_df, "compact_daily_snapshots", network)
    assert all(
        "MapInArrow" in write.plan and write.in_small_tasks
        for write in writes.to("compacted_days/")
    )


def test_public_file_stats_do_not_materialise_lines(spark, network, warehouse):
    with watched_writes() as writes:
        actions_df = queries.publish_download_folder(spark, network, warehouse.root)
    assert_matches_sql_definition(actions_df, "publish_download_folder", network)
    assert not any("line" in write.columns for write in writes)


def test_response_stream_uses_small_tasks(spark, network, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    # Synthetic API response for a failed poll.
    response_json = '{"response_id": 1, "origin_id": 1, "query_date_unix": 1744100000, "lines_query_group": "2_5"}'
    (tmp_path / "landing" / "a.json").write_text(response_json)
    with watched_writes() as writes:
        follow_answers(
            spark, network, str(tmp_path / "landing"), warehouse.root, last_input=True
        )
    assert all(write.in_small_tasks for write in writes.to("poll_errors/"))
    assert [write.shuffles for write in writes.to("history/")] == [1]


def test_streaming_merge_shuffles_history_once(spark, network, warehouse):
    with watched_writes() as writes:
        totals_df = streams.stream_fold_history(spark, network, warehouse.root)
    assert_matches_sql_definition(totals_df, "stream_fold_history", network)
    assert writes.to("history/")[0].shuffles == 1


def test_nightly_run_aggregates_history_in_small_tasks(spark, network, warehouse):
    with watched_writes() as writes:
        kpis_df = queries.nightly_run(spark, network, warehouse.root)
    assert_matches_sql_definition(kpis_df, "nightly_run", network)
    assert all(
        write.in_small_tasks
        for write in (*writes.to("daily_summaries/"), *writes.to("marts/"))
    )


def test_poll_snapshots_are_written_without_shuffle(spark, tmp_path):
    polls = add_row_ids(
        [departure("2025-04-01 12:00"), departure("2025-04-02 12:00")], "snapshot_id"
    )
    source = PollFolders(spark, str(tmp_path / "polls"))
    with watched_writes() as writes:
        source.deliver(frame(spark, "poll_snapshots", polls))
    assert [source.of_days([day]).read().count() for day in source.days()] == [1, 1]
    assert [(write.shuffles, write.in_small_tasks) for write in writes] == [(0, True)]


def test_journey_calls_shuffle_once_when_routes_exceed_broadcast_limit(spark):
    departures_df = frame(
        spark,
        "departures",
        [departure(f"2025-04-01 12:0{stop}", origin_id=stop) for stop in (1, 2, 2, 3)],
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}), watched_writes() as writes:
        calls_df = journey_calls(
            departures_df, frame(spark, "route_stops", route(7, "Urban 2n", [1, 2]))
        )
    assert_same_rows(
        calls_df.select("origin_id", "route_id", "call_no"),
        [(1, 7, 1), (2, 7, 2), (3, None, None)],
    )
    assert [
        write.shuffles for write in writes if "planned_moment" in write.columns
    ] == [1]


def test_local_timestamp_handles_dst_without_per_row_timezone_lookup(spark):
    dst_boundaries_expr = "explode(array(1743296399 + id, 1761440399 + id)) AS polled"
    instants_df = spark.range(2).selectExpr(dst_boundaries_expr)
    local_times_df = instants_df.select(
        local_timestamp(instants_df.polled).cast("string").alias("local")
    )
    expected = [
        "2025-03-30 00:59:59",
        "2025-03-30 02:00:00",
        "2025-10-26 01:59:59",
        "2025-10-26 01:00:00",
    ]
    assert_same_rows(local_times_df, zip(expected))
    assert "convert_timezone" not in local_times_df._jdf.queryExecution().simpleString()


def test_build_estimate_versions_shuffles_once(spark):
    observations = [
        (0, 1),
        (0, 9),
        (1, 2),
        (2, 3),
        (30_000, 3),
        (60_000, 3),
        (60_001, 4),
        (60_002, 1),
    ]
    polls = [
        departure("2025-04-01 12:00", delay, query_date_unix=poll_time)
        for poll_time, delay in observations
    ]
    with watched_writes() as writes:
        versions_df = build_estimate_versions(
            frame(spark, "poll_snapshots", add_row_ids(polls, "snapshot_id"))
        )
    assert_same_rows(
        versions_df.select(
            "version_no", "actual_departure_time", "poll_count", "replaced_unix"
        ),
        [
            (1, "12:01", 1, 1),
            (2, "12:02", 1, 2),
            (3, "12:03", 3, 60001),
            (4, "12:04", 1, 60002),
            (5, "12:01", 1, None),
        ],
    )
    assert [write.shuffles for write in writes] == [1]


def test_seed_is_imported_and_overwritten_in_small_tasks(spark, network, warehouse):
    with watched_writes() as writes:
        open_history(spark, network, warehouse.root).take_over_seed()
        queries.accumulate_departures(spark, network, warehouse.root)
    assert [
        (write.shuffles, write.in_small_tasks) for write in writes.to("history/")
    ] == [(1, True)] * 2
    expire(warehouse, timedelta(0))
    assert get_unreferenced_bytes(warehouse) == 0


def test_accumulate_deduplicates_in_one_shuffle_when_day_spans_tasks(
    spark, network, warehouse, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 1)
    with watched_writes() as writes:
        history_df = queries.accumulate_departures(spark, network, warehouse.root)
    assert_matches_sql_definition(history_df, "accumulate_departures", network)
    assert [write.shuffles for write in writes.to("history/")] == [1]


@pytest.mark.parametrize(
    "job", [queries.accumulate_departures, streams.stream_fold_history]
)
def test_large_whitelist_does_not_trigger_sort_merge_join(
    spark, network, warehouse, job
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}), watched_writes() as writes:
        result_df = job(spark, network, warehouse.root)
    assert_matches_sql_definition(result_df, job.__name__, network)
    assert "SortMergeJoin" not in writes.to("history/")[0].plan


def test_day_split_across_tasks_stays_clustered_by_route(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 100)
    rows = [
        departure(f"2025-04-01 12:0{minute}", destination_name=str(destination))
        for minute in range(10)
        for destination in range(39)
    ]
    extracts = add_row_ids(rows[:10], "extract_row_id")
    stops = route(1, "Urban 2n", [1])
    input_dir = deliver(
        tmp_path / "tables", departures=rows, daily_extracts=extracts, route_stops=stops
    )
    history_df = queries.accumulate_departures(spark, input_dir, warehouse.root)
    assert_matches_sql_definition(history_df, "accumulate_departures", input_dir)
    assert len(history_df.inputFiles()) == 4
    assert (
        history_df.selectExpr("input_file_name()", "destination_name")
        .distinct()
        .count()
        < 50
    )


def test_skewed_clustering_key_is_split_into_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 1000)
    df = spark.range(12_000).selectExpr(
        "id % 2 AS day", "if(id < 9000, NULL, id % 301) AS route", "id"
    )
    repartitioned_df = layout.repartition_for_write(
        df, ["day"], ["route", "id"], alike=["route"]
    )
    assignments_df = repartitioned_df.selectExpr("spark_partition_id() AS task", "day")
    task_sizes = [size for _, size in assignments_df.groupBy("task").count().collect()]
    assert (
        sum(task_sizes) == 12_000
        and max(task_sizes) < 1200
        and assignments_df.distinct().count() < 2 + 12
    )


def test_snapshot_log_shuffles_once_per_batch(spark, network, warehouse):
    with watched_writes() as writes:
        log_df = streams.stream_dedupe_snapshots(spark, network, warehouse.root)
    assert_matches_sql_definition(log_df, "stream_dedupe_snapshots", network)
    assert [write.shuffles for write in writes.to("snapshot_log/")] == [1]


def test_export_sorts_only_compressed_parts(spark, network, warehouse):
    with watched_writes() as writes:
        downloads_df = queries.download_sizes(spark, network, warehouse.root)
    assert_same_rows(downloads_df.select("file_month", "row_count"), [("2025_04", 6)])
    (export_write,) = writes.to("downloads/monthly/")
    assert (
        export_write.columns == ["file_month", "_content"]
        and export_write.in_small_tasks
    )
