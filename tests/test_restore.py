"""Tests for restoring the departure history from monthly CSV downloads."""

from __future__ import annotations

import bz2

import pytest

from stopclock.cli import main
from stopclock.marts.queries import kpi_summary
from stopclock.plans import queries
from stopclock.plans.export import DOWNLOAD_HEADER
from stopclock.plans.live_history import History
from stopclock.plans.restore import restore, restore_quarantine_table
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.csv_files import read_csv_files
from stopclock.sources.schemas import DEPARTURE_KEY, DEPARTURES_SCHEMA
from tests.comparing import assert_same_rows, settings
from tests.interrupting import get_file_mtimes
from tests.made_up import TRACKED_SERVICE_GROUPS, deliver, frame, tracked_services
from tests.test_jobs import concatenate_download_parts

HEADER = ",".join(DOWNLOAD_HEADER.values())
ROW = "2025-04-01 13:00:00,1,Urban 2n,Quay,01/04/2025,13:00,01/04/2025,13:02,NaN"


@pytest.fixture
def downloads(tmp_path):
    (tmp_path / "downloads").mkdir()
    return tmp_path / "downloads"


def test_export_and_restore_round_trips_tracked_history(
    spark, awkward_rows, awkward_tables, warehouse, downloads
):
    queries.download_sizes(spark, awkward_tables, warehouse.root)
    for month, content in concatenate_download_parts(warehouse).items():
        (downloads / f"{month}.csv.bz2").write_bytes(content)
    restored_df = restore(
        Warehouse.at(spark, None),
        str(downloads),
        frame(spark, "tracked_services", tracked_services()),
    )

    rows = (
        row | {"lines_query_group": TRACKED_SERVICE_GROUPS.get(row["service_name"])}
        for row in awkward_rows["departures"]
    )
    valid_rows = (
        row
        for row in rows
        if all(row[column] for column in (*DEPARTURE_KEY, "lines_query_group"))
    )
    assert_same_rows(
        restored_df,
        {
            tuple(row[column] or None for column in DEPARTURES_SCHEMA)
            for row in valid_rows
        },
    )


def test_restore_quarantines_invalid_records_and_is_idempotent(
    spark, warehouse, downloads, tmp_path
):
    # Synthetic bad input: two lines with unclosed quotes around a valid row, then one row per remaining error type.
    corruptions = {",1,": ",x,", "Quay": "", "13:00:00": "noon", "Urban": "Rural"}
    lines = [
        HEADER,
        '1,"cut',
        ROW,
        ROW + ',"cut',
        *(ROW.replace(valid, invalid) for valid, invalid in corruptions.items()),
    ]
    (downloads / "a.csv.bz2").write_bytes(bz2.compress("\n".join(lines).encode()))
    reversed_column_lines = (
        ",".join(reversed(line.split(",")))
        for line in (HEADER, ROW, ROW.replace("Quay", '"Q\r\n"'))
    )
    (downloads / "b.csv").write_bytes(
        "\r\n".join([*reversed_column_lines, ""]).encode()
    )
    data_dir = deliver(tmp_path / "tables", tracked_services=tracked_services())
    command = [
        "restore",
        str(downloads),
        "--tables",
        data_dir,
        "--root",
        warehouse.root,
    ]

    main(command)
    restored_df = (
        History(warehouse)
        .read()
        .select(
            "query_date_unix", "destination_name", "is_cancelled", "lines_query_group"
        )
    )
    assert_same_rows(
        restored_df, [(1743508800, name, None, "2_5") for name in ("Quay", "Q\r\n")]
    )
    expected_errors = [
        "bad_fields",
        "bad_fields",
        "bad_number",
        "missing_value",
        "bad_time",
        "untracked_service",
    ]
    quarantined_df = (
        restore_quarantine_table(warehouse)
        .read()
        .filter("file_path LIKE '%/a.csv.bz2'")
    )
    assert_same_rows(
        quarantined_df.select("line_no", "problem"),
        zip([2, 4, 5, 6, 7, 8], expected_errors),
    )
    assert kpi_summary(spark, data_dir, root=warehouse.root).first().row_count == 2

    mtimes_before = get_file_mtimes(warehouse.root)
    main(command)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_restore_handles_long_multiline_field(spark, warehouse, downloads):
    destination = "Quay\n" * 5000
    (downloads / "a.csv").write_text(
        HEADER + "\n" + ROW.replace("Quay", f'"{destination}"')
    )
    restored_df = restore(
        warehouse, str(downloads), frame(spark, "tracked_services", tracked_services())
    )
    assert_same_rows(restored_df.select("destination_name"), [(destination,)])


def test_restore_raises_on_missing_required_column(spark, warehouse, downloads):
    (downloads / "a.csv").write_text(HEADER.replace("OriginId", "Stop") + "\n" + ROW)
    with pytest.raises(ValueError, match="a.csv has no column for origin_id"):
        restore(
            warehouse,
            str(downloads),
            frame(spark, "tracked_services", tracked_services()),
        )


def test_csv_split_across_partitions_preserves_line_numbers_and_records(
    spark, downloads
):
    (downloads / "a.csv").write_text(
        "n,text\n" + "".join(f'{2 + 2 * n},"two\nlines"\n' for n in range(500))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        records_df = read_csv_files(
            spark, str(downloads), {"n": ["n"], "text": ["text"]}
        )
    assert (
        records_df.filter("line_no = int(n) AND text = 'two\\nlines'").count()
        == records_df.count()
        == 500
    )
