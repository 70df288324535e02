"""Test that the state store avoids redundant table writes and that state eviction loses no data."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stopclock.inputs import open_history, read_tracked_services, read_whitelist
from stopclock.marts.queries import kpi_summary
from stopclock.sources import store
from stopclock.sources.tables import stream_table
from stopclock.streaming import job as stream_job
from stopclock.streaming.departures import DelayWindowsJob, MergeHistoryJob
from stopclock.streaming.job import StreamJob
from stopclock.streaming.snapshots import LatestDeparturesJob, SnapshotCompactionJob
from stopclock.streaming.state import ROCKSDB_STATE_SETTINGS
from tests.comparing import assert_matches_sql_definition, assert_same_rows, settings
from tests.made_up import deliver, departure, route, tracked_services

MINIMAL_STATE_RETENTION = "1 millisecond"


@pytest.fixture
def network(tmp_path) -> str:
    lookup_tables = {
        "tracked_services": tracked_services(),
        "route_stops": route(1, "Urban 2n", [1]),
    }
    return deliver(
        tmp_path / "tables", departures=[departure("2025-04-01 12:00")], **lookup_tables
    )


def make_poll(snapshot_id: int, planned_time: str, polled_at: int) -> dict:
    return departure(
        f"2025-04-05 {planned_time}", snapshot_id=snapshot_id, query_date_unix=polled_at
    )


def run_batch(job: StreamJob, data_dir: str, table: str, *rows: dict):
    """Append rows to the source table, run the job to completion, and return its state operator metrics, if any."""
    query = job.start(
        stream_table(job.warehouse.spark, deliver(data_dir, **{table: rows}), table)
    )
    query.awaitTermination()
    return next(iter(query.lastProgress.stateOperators), None)


def test_batch_writes_only_changed_departures(spark, network, warehouse):
    job = LatestDeparturesJob(
        warehouse, read_tracked_services(spark, network), memory="36500 days"
    )
    run_batch(
        job,
        network,
        "poll_snapshots",
        make_poll(1, "12:00", 100),
        make_poll(2, "12:10", 100),
        make_poll(3, "12:20", 100),
    )
    run_batch(
        job,
        network,
        "poll_snapshots",
        make_poll(4, "12:00", 99),
        make_poll(5, "12:10", 101),
        make_poll(6, "12:20", 100),
    )
    assert_same_rows(job.latest.read().select("snapshot_id"), [(1,), (2,), (3,), (5,)])
    assert_matches_sql_definition(job.result(), "stream_latest_departures", network)
    assert list(Path(warehouse.root).rglob("2.changelog"))
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_SETTINGS)


@pytest.mark.parametrize("name", ["stream_latest_departures", "stream_snapshot_slots"])
def test_late_polls_are_applied_after_state_eviction_and_partition_compaction(
    spark, network, warehouse, monkeypatch, name
):
    monkeypatch.setattr(store, "MAX_PIECES", 1)
    tracked_df = read_tracked_services(spark, network)
    job = (
        SnapshotCompactionJob(warehouse, tracked_df)
        if "slots" in name
        else LatestDeparturesJob(warehouse, tracked_df, MINIMAL_STATE_RETENTION)
    )
    for start_id in (0, 15):
        run_batch(
            job,
            network,
            "poll_snapshots",
            *(make_poll(n, "12:00", 100 + n) for n in range(start_id, start_id + 15)),
        )
    for hour in (13, 14):
        state_metrics = run_batch(
            job, network, "poll_snapshots", make_poll(100 + hour, f"{hour}:00", 100)
        )
    sink_table = job.polls if "slots" in name else job.latest
    assert sink_table.read([("2025-04-05", 12)]).count() == (
        21 if "slots" in name else 1
    )
    assert state_metrics is None or state_metrics.numRowsTotal <= 2

    run_batch(
        job,
        network,
        "poll_snapshots",
        make_poll(200, "12:00", 120),
        make_poll(201, "12:30", 1),
    )
    assert_matches_sql_definition(job.result(), name, network)


@pytest.mark.parametrize("memory", ["1 day", MINIMAL_STATE_RETENTION])
def test_redelivered_extract_does_not_rewrite_shared_history_partitions(
    spark, network, warehouse, memory
):
    job = MergeHistoryJob(warehouse, read_whitelist(spark, network), memory)
    job.start_from(open_history(spark, network, warehouse.root))
    extracts = [
        departure(f"2025-04-0{day} 12:00", day, extract_row_id=day) for day in (2, 3, 4)
    ]
    state_row_counts = [
        run_batch(job, network, "daily_extracts", row).numRowsTotal for row in extracts
    ]
    assert state_row_counts == (
        [1, 2, 2] if memory == MINIMAL_STATE_RETENTION else [1, 2, 3]
    )

    original_folders = warehouse.history.folders()
    invalid_date_row = departure(
        "2025-04-05 12:00", extract_row_id=9, planned_departure_date="soon"
    )
    run_batch(
        job,
        network,
        "daily_extracts",
        extracts[0],
        extracts[1] | {"extract_row_id": 8},
        invalid_date_row,
    )
    assert warehouse.history.folders() == original_folders + warehouse.history.folders(
        [(None,)]
    )
    assert_matches_sql_definition(job.result(), "stream_fold_history", network)
    assert kpi_summary(spark, network, root=warehouse.root).first().row_count == 4


def test_running_stream_expires_superseded_files(
    spark, network, warehouse, monkeypatch
):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    monkeypatch.setattr(stream_job, "EXPIRY_INTERVAL_SECONDS", 1)
    job = DelayWindowsJob(warehouse)
    with settings(
        spark, {stream_job.EXPIRY_SETTING: "0"}
    ), ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            job.run, stream_table(spark, network, "departures"), "100 milliseconds"
        )
        try:
            wait_until(lambda: job.windows.version().number == 1)
            deliver(network, departures=[departure("2025-04-01 12:10")])
            wait_until(
                lambda: job.windows.version().number == 2
                and not job.windows.superseded_folders()
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job_future.result().first().row_count == 2
