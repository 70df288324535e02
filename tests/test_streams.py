"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from stopclock.inputs import read_tracked_services
from stopclock.sources.tables import stream_table
from stopclock.streaming import queries
from stopclock.streaming.departures import DelayWindowsJob
from stopclock.streaming.job import StreamJob, read_overlapping_rows
from stopclock.streaming.responses import CollectResponsesJob
from stopclock.streaming.snapshots import DayCloseJob, LatestDeparturesJob
from tests.comparing import assert_matches_sql_definition, assert_same_rows
from tests.interrupting import get_file_mtimes, stopped_before
from tests.made_up import (
    deliver,
    departure,
    add_row_ids,
    response,
    make_response_body,
    tracked_services,
    to_unix_seconds,
)

# Stream name -> (source table, sink table whose write the test interrupts).
STREAMS = {
    "stream_collect_responses": ("api_responses", "poll_errors"),
    "stream_poll_health": ("api_responses", "figures"),
    "stream_latest_departures": ("poll_snapshots", "departures"),
    "stream_snapshot_slots": ("poll_snapshots", "polls"),
    "stream_day_close": ("poll_snapshots", "departures"),
    "stream_dedupe_snapshots": ("poll_snapshots", "snapshots"),
    "stream_delay_alerts": ("poll_snapshots", "alerts"),
    "stream_delay_windows": ("departures", "windows"),
    "stream_fold_history": ("daily_extracts", "history"),
}


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make jobs fail after a micro-batch is fully written but before Spark commits it to the checkpoint."""
    original_start = StreamJob.start

    def start_with_failure(job, stream, every=None):
        original_store = job.store

        def store_and_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        job.store = store_and_fail
        return original_start(job, stream, every)

    patch.setattr(StreamJob, "start", start_with_failure)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_rows, warehouse, tmp_path, name
):
    source, interrupted_table = STREAMS[name]
    rows = awkward_rows[source][::-1]
    data_dir = deliver(tmp_path, **(awkward_rows | {source: rows[0::2]}))

    def run_stream():
        return getattr(queries, name)(spark, data_dir, warehouse.root)

    assert_matches_sql_definition(run_stream(), name, data_dir)
    initial_mtimes = get_file_mtimes(f"{data_dir}/{source}.parquet")
    deliver(data_dir, **{source: rows[1::2]})
    # Backdate the second file to simulate one restored from an archive with its original modification time.
    (late_file,) = (
        get_file_mtimes(f"{data_dir}/{source}.parquet").keys() - initial_mtimes
    )
    os.utime(late_file, (0, (datetime.now() - timedelta(days=31)).timestamp()))
    with stopped_before(interrupted_table):
        run_stream()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        inject_failure_before_commit(patch)
        run_stream()
    assert_matches_sql_definition(run_stream(), name, data_dir)


def test_backlog_is_processed_in_multiple_batches(spark, awkward_tables, warehouse):
    job = LatestDeparturesJob(warehouse, read_tracked_services(spark, awkward_tables))
    result_df = job.run(
        stream_table(spark, awkward_tables, "poll_snapshots", max_bytes_per_batch=1)
    )
    assert job.latest.version().number == 3
    assert_matches_sql_definition(result_df, "stream_latest_departures", awkward_tables)


def test_running_stream_rewrites_only_affected_hour_partitions(
    spark, warehouse, tmp_path
):
    polls = [departure(f"2025-04-05 {hour}:00", snapshot_id=hour) for hour in (11, 12)]
    data_dir = deliver(
        tmp_path, poll_snapshots=polls, tracked_services=tracked_services()
    )
    job = LatestDeparturesJob(warehouse, read_tracked_services(spark, data_dir))
    query = job.start(
        stream_table(spark, data_dir, "poll_snapshots"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        unaffected_folders = job.latest.folders([("2025-04-05", 11)])
        deliver(
            data_dir,
            poll_snapshots=[
                departure("2025-04-05 12:00", 9, snapshot_id=13, query_date_unix=2**31)
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        unaffected_folders
        and job.latest.folders([("2025-04-05", 11)]) == unaffected_folders
    )
    assert_same_rows(
        job.result().select("actual_departure_time"), [("11:00",), ("12:09",)]
    )


def test_day_is_published_at_cutoff(spark, warehouse, tmp_path):
    cutoff_unix = to_unix_seconds(datetime(2025, 4, 6, 3))
    polls = [
        departure("2025-04-05 12:00", snapshot_id=1, landed_unix=cutoff_unix - 1),
        departure(
            "2025-04-05 12:00",
            snapshot_id=2,
            landed_unix=cutoff_unix,
            query_date_unix=cutoff_unix,
        ),
    ]
    data_dir = deliver(
        tmp_path, poll_snapshots=polls, tracked_services=tracked_services()
    )
    job = DayCloseJob(warehouse, read_tracked_services(spark, data_dir))
    result_df = job.run(stream_table(spark, data_dir, "poll_snapshots"))
    assert_same_rows(
        result_df.select("snapshot_id", "outcome"), [(1, "final"), (2, "late")]
    )
    assert (
        job.closed_by(cutoff_unix - 1).isEmpty()
        and job.closed_by(cutoff_unix).count() == 1
    )


def test_windows_are_finalized_after_allowed_lateness(spark, warehouse, tmp_path):
    job = DelayWindowsJob(warehouse, allowed_lateness="1 day")
    for days in ([1, 5], [5], [1, 5]):
        data_dir = deliver(
            tmp_path, departures=[departure(f"2025-04-0{day} 12:10") for day in days]
        )
        result_df = job.run(stream_table(spark, data_dir, "departures"))
    expected = [(datetime(2025, 4, 1, 12), 1), (datetime(2025, 4, 5, 12), 3)]
    assert_same_rows(result_df.select("window_start", "row_count"), expected)


def test_batch_is_compared_only_with_polls_in_its_time_range(
    spark, warehouse, tmp_path
):
    noon_unix = to_unix_seconds(datetime(2025, 4, 8, 12))
    body = make_response_body([departure("2025-04-08 14:00")])
    responses = add_row_ids(
        [
            response(body, query_date_unix=noon_unix + offset)
            for offset in (-3600, 0, 120)
        ],
        "response_id",
    )
    job = CollectResponsesJob(warehouse)
    job.run(
        stream_table(spark, deliver(tmp_path, api_responses=responses), "api_responses")
    )
    _, overlapping_df = read_overlapping_rows(
        job.snapshots, job.snapshots.read().filter("response_id = 2")
    )
    assert all("poll_hour=12" in file for file in overlapping_df.inputFiles())
    assert_same_rows(overlapping_df.select("response_id"), [(2,)])
