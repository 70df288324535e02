"""Tests that monthly exports and the public download folder are updated only for changed months."""

from __future__ import annotations

import bz2
import csv
import io
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from stopclock.commands import restore
from stopclock.inputs import open_history
from stopclock.operators.timetable import with_service_date
from stopclock.plans import export, queries
from stopclock.plans.download_folder import (
    STOP_FILE,
    STOP_HEADER,
    WITHDRAWN_MARKER,
    published_files_table,
)
from stopclock.sources.filesystem import Folder
from stopclock.sources.stamps import find_changed_keys
from tests.comparing import assert_matches_sql_definition, assert_same_rows
from tests.interrupting import get_file_mtimes, corrupt_files, stopped_before
from tests.made_up import (
    deliver,
    departure,
    frame,
    route,
    tracked_services,
    to_unix_seconds,
)

SPECIAL_CHARS_NAME = ' "Café",\n quay '
SEED_ROWS = [
    departure("2025-01-10 12:00", destination_name=SPECIAL_CHARS_NAME),
    *[departure("2025-03-10 12:00")] * 2,
    # Polled months before its planned departure; the only row in its export month.
    departure(
        "2025-03-20 12:00", query_date_unix=to_unix_seconds(datetime(2024, 11, 5))
    ),
    departure("2025-04-02 12:00", planned_departure_date="soon"),
]


@pytest.fixture
def network(tmp_path) -> str:
    stops = [
        {"origin_id": 1, "register_name": "a", "stop_name": name, "latitude": 5.0}
        for name in (SPECIAL_CHARS_NAME, "Quay")
    ]
    extracts = [
        departure("2025-03-20 12:00", 4, extract_row_id=1),
        departure("2025-05-01 12:00", extract_row_id=2),
    ]
    reference_tables = {
        "tracked_services": tracked_services(),
        "route_stops": route(1, "Urban 2n", [1]),
        "stop_listings": stops,
    }
    return deliver(
        tmp_path / "tables",
        departures=SEED_ROWS,
        daily_extracts=extracts,
        **reference_tables,
    )


def read_csv_rows(file: Path) -> list[list[str]]:
    content = (
        bz2.decompress(file.read_bytes())
        if file.suffix == ".bz2"
        else file.read_bytes()
    )
    return list(csv.reader(io.StringIO(content.decode(), newline="")))


def test_export_reads_and_rewrites_only_changed_partitions(spark, network, warehouse):
    def export_and_get_changed_months() -> list[str]:
        writes_before = downloads.version().writes_by_partition()
        export.export_months(history)
        return [
            month
            for (month,) in find_changed_keys(
                downloads.version().writes_by_partition(), writes_before
            )
        ]

    history = open_history(spark, network, warehouse.root)
    downloads = export.download_table(warehouse)
    assert export_and_get_changed_months() == [
        "2024_11",
        "2025_01",
        "2025_03",
        "2025_04",
    ]
    # 23:00 UTC on 31 March is already April in local time.
    deliver(network, departures=[departure("2025-03-31 23:00")])
    assert export_and_get_changed_months() == ["2025_04"]
    assert_matches_sql_definition(downloads.read(), "export_monthly_files", network)

    history.take_over_seed()
    assert export_and_get_changed_months() == []
    for folder in history.table.folders([(date(2025, 1, 10),)]):
        corrupt_files(*Path(folder).glob("*.parquet"))
    history.table.replace(
        with_service_date(frame(spark, "departures", [departure("2025-03-20 12:00")]))
    )
    assert export_and_get_changed_months() == ["2024_11", "2025_03"]
    assert_same_rows(
        downloads.read().groupBy("file_month").count(),
        [("2025_01", 1), ("2025_03", 3), ("2025_04", 2)],
    )


def test_publishes_complete_files_that_can_restore_history(
    spark, network, warehouse, tmp_path
):
    def publish(**options):
        return queries.publish_download_folder(
            spark, network, warehouse.root, str(public_dir), **options
        )

    public_dir = tmp_path / "public files"
    january_file = public_dir / "monthlyData_2025_01.csv.bz2"
    with stopped_before("published"):
        publish(publish_only=True)
    assert_same_rows(
        publish(publish_only=True).select("action").distinct(), [("added",)]
    )
    initial_mtimes = get_file_mtimes(public_dir)

    actions_df = publish()
    assert_matches_sql_definition(actions_df, "publish_download_folder", network)
    assert {row.action for row in actions_df.collect()} == {
        "added",
        "removed",
        "rewritten",
        "unchanged",
    }
    assert all(
        get_file_mtimes(public_dir)[file] == initial_mtimes[file]
        for file in (january_file, public_dir / STOP_FILE)
    )
    assert [
        file.name for file in (public_dir / WITHDRAWN_MARKER).glob("*/monthly*")
    ] == ["monthlyData_2024_11.csv.bz2"]

    header, (poll_time, _, _, destination, *_) = read_csv_rows(january_file)
    assert (header, poll_time, destination) == (
        list(export.DOWNLOAD_HEADER.values()),
        "2025-01-10 12:00:00",
        SPECIAL_CHARS_NAME,
    )
    assert read_csv_rows(public_dir / STOP_FILE) == [
        list(STOP_HEADER),
        ["1", "5.0", "", SPECIAL_CHARS_NAME],
        ["1", "5.0", "", "Quay"],
    ]
    expected_entries = [
        (file.name, len(read_csv_rows(file)) - 1, file.stat().st_size)
        for file in public_dir.glob("[!._]*")
    ]
    assert_same_rows(
        published_files_table(warehouse, str(public_dir))
        .read()
        .drop("last_query_date"),
        expected_entries,
    )
    restored_df = restore(spark, network, str(public_dir), str(tmp_path / "restored"))
    assert_same_rows(
        restored_df, open_history(spark, network, warehouse.root).read().distinct()
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        publish(publish_only=True).filter("action <> 'unchanged'").isEmpty()
        and get_file_mtimes(tmp_path) == mtimes_before
    )
    january_file.rename(tmp_path / "mislaid")
    assert (
        publish(publish_only=True).filter("action = 'rewritten'").first().file_name
        == january_file.name
    )
    assert january_file.read_bytes() == (tmp_path / "mislaid").read_bytes()


def test_move_overwrites_target_when_plain_rename_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for name in ("old", "new"):
        folder.create(name, name)
    folder._files = Mock(wraps=folder._files, rename=Mock(return_value=False))
    folder.move("new", folder, "old")
    assert folder.read("old") == "new" and not folder.has("new")
