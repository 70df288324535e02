"""Tests for incremental processing of changed files, in both unpartitioned and date-partitioned inputs."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from stopclock.cli import main
from stopclock.commands import run_days
from stopclock.inputs import open_history
from stopclock.operators.timetable import with_date
from stopclock.plans import incremental, queries
from stopclock.plans.day_runs import PollFolders, lineage_table
from stopclock.sources.stamps import find_changed_keys
from stopclock.sources.store import partition_name
from stopclock.sources.tables import InputTable
from tests.comparing import assert_matches_sql_definition, assert_same_rows
from tests.interrupting import get_file_mtimes, corrupt_files, stopped_before
from tests.made_up import (
    deliver,
    departure,
    frame,
    add_row_ids,
    route,
    tracked_services,
    to_unix_seconds,
)

FIFTH, SIXTH, SEVENTH = (date(2025, 4, day) for day in (5, 6, 7))


@pytest.fixture
def network(tmp_path) -> str:
    reference_tables = {
        "tracked_services": tracked_services(),
        "route_stops": route(1, "Urban 2n", [1]),
        "stop_listings": [],
    }
    seed_rows = [departure("2025-04-01 12:00", 1), departure("2025-04-05 08:00", 2)]
    return deliver(
        tmp_path / "tables", departures=seed_rows, daily_extracts=[], **reference_tables
    )


def test_manifest_scans_each_file_once_and_fingerprints_each_day_by_its_files(
    spark, warehouse, tmp_path
):
    data_dir = deliver(
        tmp_path / "a b+c",
        departures=[departure("2025-04-05 12:00"), departure("2025-04-06 12:00")],
    )
    source = InputTable.within(spark, data_dir, "departures")
    manifest = warehouse.manifest(
        source, lambda df: with_date(df, "planned_departure_date", "day")
    )
    first_fingerprints = manifest.refresh()
    (old_file,) = get_file_mtimes(data_dir)
    corrupt_files(old_file)

    invalid_date_row = departure("2025-04-07 12:00", planned_departure_date="soon")
    deliver(
        data_dir,
        departures=[
            departure("2025-04-06 13:00"),
            departure("2025-04-07 12:00"),
            invalid_date_row,
        ],
    )
    second_fingerprints = manifest.refresh()
    assert find_changed_keys(second_fingerprints, first_fingerprints) == [
        "2025-04-06",
        "2025-04-07",
        partition_name(None),
    ]
    assert (
        manifest.read([SEVENTH]).count() == 3
        and manifest.read([date(2000, 1, 1)]).isEmpty()
    )

    old_file.rename(tmp_path / "retired")
    assert find_changed_keys(manifest.refresh(), second_fingerprints) == [
        "2025-04-05",
        "2025-04-06",
    ]


def test_new_seed_file_refreshes_only_affected_days_and_matches_full_rebuild(
    spark, network, warehouse
):
    queries.refresh_marts_incrementally(spark, network, warehouse.root)
    histogram_table = incremental.daily_histogram_table(warehouse)
    unchanged_day_dirs = histogram_table.folders([(date(2025, 4, 1),)])
    deliver(
        network,
        departures=[departure("2025-04-05 09:00", 7), departure("2025-04-02 09:00", 9)],
    )
    refreshed_df = queries.refresh_marts_incrementally(spark, network, warehouse.root)
    assert_matches_sql_definition(refreshed_df, "refresh_marts_incrementally", network)
    assert (
        unchanged_day_dirs
        and histogram_table.folders([(date(2025, 4, 1),)]) == unchanged_day_dirs
    )


def test_nightly_run_reprocesses_day_only_when_its_files_change(
    spark, network, warehouse, monkeypatch
):
    def run_nightly_and_get_version(*polls: dict) -> int:
        deliver(network, poll_snapshots=polls)
        queries.nightly_run(spark, network, warehouse.root, days=[SIXTH])
        return warehouse.compacted_days.version().number

    monkeypatch.setattr("stopclock.plans.nightly.build_marts", lambda *args: None)
    assert (
        run_nightly_and_get_version(departure("2025-04-06 12:00", snapshot_id=1)) == 1
    )
    assert (
        run_nightly_and_get_version(departure("2025-04-07 12:00", snapshot_id=2)) == 1
    )
    assert (
        run_nightly_and_get_version(departure("2025-04-06 13:00", snapshot_id=3)) == 2
    )
    assert warehouse.history.read([(SIXTH,)]).count() == 2


def test_run_days_reprocesses_only_days_with_new_files(
    spark, network, warehouse, tmp_path
):
    def run_job():
        return run_days(spark, network, poll_source.path, warehouse.root)

    def write_polls(first_id: int, *polls: dict) -> None:
        rows = [
            poll | {"snapshot_id": first_id + offset}
            for offset, poll in enumerate(polls)
        ]
        poll_source.deliver(frame(spark, "poll_snapshots", rows))

    poll_source = PollFolders(spark, str(tmp_path / "polls"))
    cutoff_unix = to_unix_seconds(datetime(2025, 4, 6, 3))
    unchanged_poll, original_poll, invalid_date_poll = (
        departure(f"2025-04-05 {hour}:00", landed_unix=cutoff_unix - 1)
        for hour in (10, 11, 12)
    )
    invalid_date_poll["file_path"] = "2025/04/20250431/2_5/a.csv"
    write_polls(
        0,
        unchanged_poll,
        original_poll,
        invalid_date_poll,
        departure("2025-04-06 10:00"),
    )
    assert_same_rows(
        run_job(), [(FIFTH, 2, 0, True, 2, 0, 2, 0), (SIXTH, 1, 0, True, 1, 0, 1, 0)]
    )
    unchanged_day_dirs = [
        table.folders([(SIXTH,)])
        for table in (warehouse.history, warehouse.compacted_days)
    ]

    updated_poll = original_poll | {
        "query_date_unix": original_poll["query_date_unix"] + 1,
        "is_cancelled": "True",
    }
    late_polls = [
        poll | {"landed_unix": cutoff_unix}
        for poll in (unchanged_poll, updated_poll, departure("2025-04-05 13:00", 3))
    ]
    write_polls(
        10, *late_polls, departure("2025-04-07 10:00", origin_id=99, landed_unix=2**40)
    )
    with stopped_before("history"):
        run_job()
    assert warehouse.history.read().count() == 3
    expected_summary = [
        (FIFTH, 3, 3, True, 3, 1, 1, 1),
        (SIXTH, 1, 0, False, 1, 0, 0, 0),
        (SEVENTH, 1, 1, True, 0, 0, 0, 0),
    ]
    assert_same_rows(run_job(), expected_summary)
    assert [
        table.folders([(SIXTH,)])
        for table in (warehouse.history, warehouse.compacted_days)
    ] == unchanged_day_dirs
    history_df = (
        open_history(spark, network, warehouse.root)
        .read()
        .select("actual_departure_time")
    )
    assert_same_rows(
        history_df, [("12:01",), ("10:00",), ("11:00",), ("13:03",), ("10:00",)]
    )

    mtimes_before = get_file_mtimes(warehouse.root)
    assert (
        run_job().filter("redone").isEmpty()
        and get_file_mtimes(warehouse.root) == mtimes_before
    )


def test_run_days_reads_only_requested_partitions_and_skips_days_without_files(
    spark, network, warehouse, tmp_path
):
    poll_source = PollFolders(spark, str(tmp_path / "polls"))
    polls = add_row_ids(
        [departure("2025-04-06 10:00"), departure("2025-04-07 10:00")], "snapshot_id"
    )
    poll_source.deliver(frame(spark, "poll_snapshots", polls))
    for file in Path(poll_source.path).glob("*2025-04-07/*.parquet"):
        corrupt_files(file)
    main(
        [
            "run_days",
            poll_source.path,
            "--tables",
            network,
            "--root",
            warehouse.root,
            "--days",
            str(FIFTH),
            str(SIXTH),
        ]
    )
    assert open_history(spark, network, warehouse.root).read().count() == 3
    assert_same_rows(
        lineage_table(warehouse).read().drop("file"),
        [(SIXTH, polls[0]["file_path"], False)],
    )
