"""End-to-end CLI tests, from raw file import to report output."""

from __future__ import annotations

import bz2
import json
from datetime import date
from pathlib import Path

import pytest

from stopclock.cli import build_parser, main
from stopclock.plans.import_files import read_quarantined_rows
from stopclock.registry import get_all_queries
from stopclock.sources.raw_files import read_collector_files
from stopclock.sources.schemas import DEPARTURES_SCHEMA, HEADER_NAMES
from stopclock.sources.tables import read_table
from tests.comparing import assert_matches_sql_definition, assert_same_rows
from tests.interrupting import get_file_mtimes
from tests.made_up import make_collector_file, departure, response


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        bz2.compress(text.encode()) if path.suffix == ".bz2" else text.encode()
    )
    return str(path)


@pytest.fixture
def imported(spark, tmp_path):
    def run_import(table: str, source: str):
        main(["import", table, source, "--tables", str(tmp_path / "tables")])
        return read_table(spark, str(tmp_path / "tables"), table)

    return run_import


@pytest.fixture
def collector_root(tmp_path) -> str:
    for day in (5, 6):
        polls = [
            departure(f"2025-04-0{day} 12:00", delay, origin_id=stop)
            for stop in (1, 2)
            for delay in (day, 30)
        ]
        write(
            tmp_path / "collected" / polls[0]["file_path"], make_collector_file(polls)
        )
    return str(tmp_path / "collected")


def test_help_describes_every_command():
    help_text = " ".join(build_parser().format_help().split())
    assert all(
        f"{name} {query.__doc__.split()[0]}" in help_text
        for name, query in get_all_queries().items()
    )


def test_writes_full_report_to_output_path(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "report")
    main(
        [
            "on_time_by_line",
            "--tables",
            small_tables,
            "--as-of",
            "2025-04-03T04:30",
            "--output",
            output_path,
        ]
    )
    assert_matches_sql_definition(
        spark.read.parquet(output_path), "on_time_by_line", small_tables
    )


def test_nightly_run_defaults_as_of_to_current_morning():
    as_of = build_parser().parse_args(["nightly_run", "--tables", "anywhere"]).as_of
    assert abs((as_of.date() - date.today()).days) <= 1 and f"{as_of:%H:%M}" == "04:30"


def test_nightly_run_processes_imported_files(
    imported, collector_root, warehouse, tmp_path, capsys
):
    legacy_columns = [
        column for column in DEPARTURES_SCHEMA if column != "is_cancelled"
    ]
    history = make_collector_file(
        [departure("2024-12-01 12:00", 1, destination_name='"A", b')], legacy_columns
    )
    imported("departures", write(tmp_path / "history.csv.bz2", history))
    imported("poll_snapshots", collector_root)
    imported("route_stops", write(tmp_path / "stops.json", '{"Urban 2n": [1]}'))
    imported(
        "tracked_services",
        write(
            tmp_path / "tracked.csv", "service_name,lines_query_group\nUrban 2n,2_5\n"
        ),
    )
    imported(
        "stop_listings",
        write(
            tmp_path / "stops.csv",
            "OriginId,Latitude_mean,Longitude_mean,Name\n1,5,6,Quay\n",
        ),
    )

    date_args = ["--as-of", "2025-04-06T04:30", "--days", "2025-04-05"]
    main(
        [
            "nightly_run",
            "--tables",
            str(tmp_path / "tables"),
            "--root",
            warehouse.root,
            *date_args,
        ]
    )
    stored = warehouse.history.read().select(
        "destination_name", "actual_departure_time", "is_cancelled"
    )
    assert_same_rows(
        stored, [('"A", b', "12:01", None), ("Tansy Vale", "12:05", "False")]
    )
    assert "OneWeek|1|0|1|5.0|1.0|" in capsys.readouterr().out.replace(" ", "")


def test_reads_single_day_directory(spark, collector_root):
    files = read_collector_files(spark, f"{collector_root}/2025/04/20250406")
    assert [row.file_path for row in files.collect()] == [
        "2025/04/20250406/2_5/20250406_120000_c1.csv"
    ]


def make_daily_file(*delays: int) -> str:
    rows = [departure("2025-04-05 12:00", delay) for delay in delays]
    return make_collector_file(rows, [*HEADER_NAMES, "lines_query_group"])


def test_import_assigns_row_ids_in_read_order_and_is_idempotent(imported, tmp_path):
    imported(
        "daily_extracts", write(tmp_path / "20250405.csv.bz2", make_daily_file(3, 1))
    )
    for name, delays in {
        "20250405.csv.bz2": (3, 1),
        "20250407.csv": (2, 0),
        "20250406.csv": (9,),
    }.items():
        write(tmp_path / "moved" / name, make_daily_file(*delays))
    extracts = imported("daily_extracts", str(tmp_path / "moved")).select(
        "extract_row_id", "actual_departure_time"
    )
    assert_same_rows(extracts, enumerate(["12:03", "12:01", "12:09", "12:02", "12:00"]))

    mtimes = get_file_mtimes(tmp_path / "tables")
    imported("daily_extracts", str(tmp_path / "moved"))
    assert get_file_mtimes(tmp_path / "tables") == mtimes


def test_malformed_lines_are_quarantined_once(spark, imported, tmp_path):
    # Synthetic malformed records: a non-numeric timestamp, a missing stop ID, and a truncated line.
    header, line = make_daily_file(1).splitlines()
    text = "\n".join(
        [header, "n/a" + line[10:], line.replace(",1,", ",,"), line[:30], line]
    )
    for _ in range(2):
        assert (
            imported("daily_extracts", write(tmp_path / "day.csv", text)).count() == 1
        )
    quarantined = read_quarantined_rows(
        spark, str(tmp_path / "tables"), "daily_extracts"
    ).select("line_no", "problem")
    assert_same_rows(
        quarantined, [(2, "bad_number"), (3, "missing_value"), (4, "bad_fields")]
    )


def test_snapshot_import_orders_ids_by_path_and_quarantines_malformed_lines(
    spark, imported, collector_root, tmp_path
):
    write(
        Path(collector_root, "2025/04/20250404/2_5/cut.csv"),
        make_collector_file([]) + "1,2",
    )
    polls = imported("poll_snapshots", collector_root).orderBy("snapshot_id").collect()
    assert [poll.snapshot_id for poll in polls] == list(range(8))
    assert [poll.actual_departure_time for poll in polls] == ["12:05", "12:30"] * 2 + [
        "12:06",
        "12:30",
    ] * 2
    assert (
        read_quarantined_rows(spark, str(tmp_path / "tables"), "poll_snapshots")
        .first()
        .raw_line
        == "1,2"
    )


def test_import_rejects_file_missing_required_column(imported, tmp_path):
    text = make_collector_file(
        [departure("2025-04-05 12:00")], list(DEPARTURES_SCHEMA)[1:]
    )
    with pytest.raises(ValueError, match="month.csv has no column for query_date_unix"):
        imported("departures", write(tmp_path / "month.csv", text))
    assert not (tmp_path / "tables").exists()


def test_import_deduplicates_tracked_services_by_service_name(imported, tmp_path):
    imported(
        "tracked_services",
        write(
            tmp_path / "a.csv",
            "service_name,lines_query_group\nUrban 2n,a\nUrban 2n,b\n",
        ),
    )
    second_path = write(
        tmp_path / "b.csv", "lines_query_group,service_name\nc,Urban 2n\nc,R\n"
    )
    assert_same_rows(
        imported("tracked_services", second_path), [("Urban 2n", "a"), ("R", "c")]
    )


def test_api_responses_and_whitelist_files_are_imported_unchanged(imported, tmp_path):
    record = response('{\n"Result": null}', response_id=7)
    assert (
        imported("api_responses", write(tmp_path / "answers.jsonl", json.dumps(record)))
        .first()
        .asDict()
        == record
    )
    assert_same_rows(
        imported("stop_list_files", write(tmp_path / "list.json", "{\n}")),
        [("list.json", "{\n}")],
    )
