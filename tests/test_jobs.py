"""Tests for batch job outputs, recovery after interruption, and idempotency."""

from __future__ import annotations

import bz2
import csv
import io
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from stopclock.history.whitelist import build_whitelist_lookup
from stopclock.plans import (
    compact,
    export,
    incremental,
    ingest,
    maintain_history,
    publish,
    queries,
)
from stopclock.plans.aggregate import mart_table
from stopclock.plans.live_history import History
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.tables import read_table
from tests.comparing import assert_matches_sql_definition, assert_same_rows, defined
from tests.interrupting import get_file_mtimes, stopped_before
from tests.made_up import (
    deliver,
    departure,
    frame,
    create_input_table,
    add_row_ids,
    response,
    make_response_body,
    route,
)

MART_DEFINITIONS = {
    "StopMap": "stop_map",
    "StopMap_Line": "stop_map_by_line",
    "SummaryTable": "kpi_summary",
    "MeanBy_Date": "delay_stats_by_date",
    "MeanBy_DayOfWeek": "delay_stats_by_day_of_week",
    "MeanBy_TimeOfDay30MinBuckets_WeekdayOrWeekend": "delay_stats_by_half_hour",
    "MeanBy_TimeOfDay15MinBuckets_WeekdayOrWeekend": "delay_stats_by_quarter_hour",
    "MeanBy_Line": "delay_stats_by_line",
    "MeanBy_Service": "delay_stats_by_service",
    "MeanBy_Line_Date": "delay_stats_by_line_date",
    "MeanBy_Line_DayOfWeek": "delay_stats_by_line_day_of_week",
    "MeanBy_Line_TimeOfDay30MinBuckets_WeekdayOrWeekend": "delay_stats_by_line_half_hour",
    "PercDelaysBy_Date": "on_time_by_date",
    "PercDelaysBy_Line": "on_time_by_line",
    "PercDelaysBy_Service": "on_time_by_service",
    "PercDelaysBy_Line_Date": "on_time_by_line_date",
    "CancellationCountBy_Line": "cancellations_by_line",
    "CancellationCountBy_Service": "cancellations_by_service",
    "DelayDistribution": "delay_distribution",
}
PUBLISHED_PAGE_FILTER = "line = 'All' OR line IN (SELECT line FROM line_names)"
MARKER_STYLE_COLUMNS = ("tooltip_text", "marker_colour", "marker_colour_alt")


def read_csv_rows(folder: str) -> list[dict]:
    """Read all rows from a folder's CSV part files without using Spark."""
    rows = []
    for part in sorted(Path(folder).glob("part-*")):
        with (bz2.open if part.suffix == ".bz2" else open)(
            part, "rt", encoding="utf-8", newline=""
        ) as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def concatenate_download_parts(warehouse: Warehouse) -> dict[str, bytes]:
    """Concatenate each month's part files in ``part_no`` order."""
    content_by_month = defaultdict(bytes)
    for part in (
        export.download_part_table(warehouse).read().orderBy("part_no").collect()
    ):
        content_by_month[part.file_month] += Path(
            part.path.removeprefix("file:")
        ).read_bytes()
    return content_by_month


def parse_download_rows(content: bytes) -> list[dict]:
    return list(
        csv.DictReader(io.StringIO(bz2.decompress(content).decode(), newline=""))
    )


@pytest.fixture(scope="module")
def published(spark, awkward_tables, tmp_path_factory) -> Warehouse:
    """Return a warehouse with marts built as of an earlier date, then rebuilt and published as chart frames."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    queries.build_all_marts(
        spark, awkward_tables, warehouse.root, as_of=datetime(2025, 1, 1)
    )
    queries.build_all_marts(spark, awkward_tables, warehouse.root)
    publish.publish_frames(warehouse, read_table(spark, awkward_tables, "line_names"))
    return warehouse


@pytest.mark.parametrize("style", ["stop_tooltips", "stop_marker_colours"])
def test_stop_map_mart_includes_tooltips_and_colours(published, awkward_tables, style):
    markers_df = (
        mart_table(published, "StopMap")
        .read()
        .select(*defined(style, awkward_tables).columns)
    )
    assert_matches_sql_definition(markers_df, style, awkward_tables)


def test_delay_distribution_is_sorted_by_count_descending(published):
    for folder in mart_table(published, "DelayDistribution").folders():
        counts = [int(row["row_count"]) for row in read_csv_rows(folder)]
        assert len(counts) > 1 and counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("name", publish.CHART_FRAMES)
def test_published_frames_match_chart_definitions(published, awkward_tables, name):
    stored_df = (
        publish.frame_table(published, name)
        .read()
        .withColumnRenamed("page", "line")
        .drop(*MARKER_STYLE_COLUMNS)
    )
    if name == "stop_map":
        chart = defined("stop_map_by_page", awkward_tables).filter(
            "longitude_mean IS NOT NULL"
        )
    else:
        chart = defined(f"{name}_chart", awkward_tables)
    expected = chart.filter(PUBLISHED_PAGE_FILTER)
    assert_same_rows(stored_df, expected.select(*stored_df.columns).fetchall())


def test_y_axis_minimums_are_published_with_frames(published, awkward_tables):
    expected = defined("on_time_chart_floor", awkward_tables).filter(
        PUBLISHED_PAGE_FILTER
    )
    stored_df = publish.frame_table(published, publish.AXIS_FLOOR_FRAME).read()
    assert_same_rows(stored_df.select("lookback", "page", "y_min"), expected.fetchall())


def test_stored_summaries_match_dashboard_definitions(spark, awkward_tables, warehouse):
    queries.publish_summary_tables(spark, awkward_tables, warehouse.root)
    definitions = ["kpi_display", "route_summary_by_line", "route_summary_by_service"]
    for name, definition in zip(publish.SUMMARIES, definitions, strict=True):
        assert_matches_sql_definition(
            publish.summary_table(warehouse, name).read(), definition, awkward_tables
        )


def test_collect_writes_errors_only_for_failed_polls(spark, warehouse):
    valid_body = make_response_body([departure("2025-04-08 12:00")])
    rows = add_row_ids(
        [
            response(valid_body),
            response(valid_body, lines_query_group="Rapid"),
            response(""),
        ],
        "response_id",
    )
    ingest.collect(warehouse, frame(spark, "api_responses", rows * 2))
    assert [
        len(read_csv_rows(folder))
        for folder in ingest.snapshot_table(warehouse).folders()
    ] == [1, 1]
    (error_folder,) = ingest.poll_error_table(warehouse).folders()
    assert error_folder.endswith("/poll_date=2025-04-08/lines_query_group=2_5")
    assert [
        (row["origin_id"], row["query_date_unix"])
        for row in read_csv_rows(error_folder)
    ] == [("1", "1744100000")]


def test_recompacting_a_day_overwrites_only_its_partition(
    spark, awkward_tables, warehouse
):
    rerun_day = date(2025, 4, 6)
    other_day = date(2025, 3, 30)
    compacted_table = warehouse.compacted_days
    queries.compact_daily_snapshots(spark, awkward_tables, warehouse.root)
    folders_before = {
        day: compacted_table.folders([(day,)]) for day in (rerun_day, other_day)
    }
    queries.compact_daily_snapshots(
        spark, awkward_tables, warehouse.root, days=[rerun_day]
    )

    assert (
        compacted_table.folders([(other_day,)]) == folders_before[other_day]
        and compacted_table.folders([(rerun_day,)]) != folders_before[rerun_day]
    )
    assert all(
        part.name.endswith(".csv.bz2")
        for folder in compacted_table.folders()
        for part in Path(folder).glob("part-*")
    )
    assert_matches_sql_definition(
        compacted_table.read(), "compact_daily_snapshots", awkward_tables
    )
    assert_matches_sql_definition(
        compact.summary_table(warehouse).read(), "collection_summary", awkward_tables
    )
    assert_matches_sql_definition(
        compact.breakdown_table(warehouse).read(),
        "collection_breakdown",
        awkward_tables,
    )
    assert_matches_sql_definition(
        compact.message_table(warehouse).read(), "collection_report", awkward_tables
    )
    for folder in compact.breakdown_table(warehouse).folders():
        labels = [(row["dimension"], row["label"]) for row in read_csv_rows(folder)]
        assert labels == sorted(labels)


def test_accumulate_recovers_from_interruption_and_rewrites_old_days_only_on_whitelist_removal(
    spark, warehouse
):
    def accumulate_day(day: int, whitelisted_stops: list[int]) -> None:
        rows = [
            departure(f"2025-04-0{day} 12:00", origin_id=stop, extract_row_id=stop)
            for stop in (1, 2, 3)
        ]
        whitelist = build_whitelist_lookup(
            frame(spark, "route_stops", route(1, "Urban 2n", whitelisted_stops))
        )
        maintain_history.accumulate(
            History(warehouse), frame(spark, "daily_extracts", rows), whitelist
        )

    def read_day_stop_pairs():
        return warehouse.history.read().selectExpr("day(service_date)", "origin_id")

    accumulate_day(1, [1, 2])
    first_day_folders = warehouse.history.folders()
    with stopped_before("history"):
        accumulate_day(2, [1, 2])
    assert_same_rows(read_day_stop_pairs(), [(1, 1), (1, 2)])

    accumulate_day(2, [1, 2])
    accumulate_day(2, [2, 1, 1])
    assert_same_rows(read_day_stop_pairs(), [(1, 1), (1, 2), (2, 1), (2, 2)])
    assert warehouse.history.folders([(date(2025, 4, 1),)]) == first_day_folders

    accumulate_day(3, [1, 2, 3])
    assert warehouse.history.folders([(date(2025, 4, 1),)]) == first_day_folders

    accumulate_day(3, [2, 3])
    assert_same_rows(read_day_stop_pairs(), [(1, 2), (2, 2), (3, 2), (3, 3)])


def test_upsert_recovers_from_interruption_and_rewrites_only_changed_days(
    spark, awkward_rows, awkward_tables, warehouse
):
    with stopped_before("history", occurrence=2):
        queries.upsert_departures(spark, awkward_tables, warehouse.root)
    assert warehouse.history.read().count() == len(awkward_rows["departures"])
    unchanged_day_folders = warehouse.history.folders([(date(2025, 4, 1),)])

    merged_df = queries.upsert_departures(spark, awkward_tables, warehouse.root)
    assert_matches_sql_definition(merged_df, "upsert_departures", awkward_tables)
    assert {row.merge_action for row in merged_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert warehouse.history.folders([(date(2025, 4, 1),)]) == unchanged_day_folders

    mtimes_before = get_file_mtimes(warehouse.root)
    rerun_df = queries.upsert_departures(spark, awkward_tables, warehouse.root)
    assert (
        rerun_df.filter("merge_action <> 'kept'").isEmpty()
        and get_file_mtimes(warehouse.root) == mtimes_before
    )


def test_invalid_rows_are_recorded_with_failed_checks(spark, warehouse):
    valid_row = departure("2025-04-01 12:00", destination_name="sound")
    rows = [
        valid_row,
        valid_row | {"query_date_unix": 0},
        *[departure("2025-04-01 12:00", destination_name="copied")] * 3,
        departure(
            "2025-04-01 04:00", 121, destination_name="thrice wrong", origin_id=2
        ),
    ]
    whitelist = build_whitelist_lookup(
        frame(spark, "route_stops", route(1, "Urban 2n", [1]))
    )
    maintain_history.validate(warehouse, frame(spark, "departures", rows), whitelist)
    invalid_df = maintain_history.failing_row_table(warehouse).read()
    expected = [
        ("sound", True, 1, ["repeated_key"]),
        ("copied", False, 3, ["exact_repeat"]),
        (
            "thrice wrong",
            False,
            1,
            ["before_service_day", "extreme_delay", "off_whitelist"],
        ),
    ]
    assert_same_rows(
        invalid_df.selectExpr(
            "destination_name", "query_date_unix = 0", "copies", "failed_checks"
        ),
        expected,
    )


@pytest.mark.parametrize("interrupted", ["history", "backfill"])
def test_backfill_resumes_from_first_incomplete_day(
    spark, awkward_tables, warehouse, interrupted
):
    uninterrupted_df = queries.backfill_with_resume(
        spark, awkward_tables, last_day=date(2025, 1, 13)
    )
    assert {row.planned_departure_date for row in uninterrupted_df.collect()} == {
        "12/01/2025",
        "13/01/2025",
    }

    with stopped_before(interrupted, occurrence=2):
        queries.backfill_with_resume(spark, awkward_tables, warehouse.root)
    completed_day_folders = warehouse.history.folders([(date(2025, 1, 12),)])
    resumed_df = queries.backfill_with_resume(
        spark, awkward_tables, warehouse.root, last_day=date(2025, 1, 13)
    )

    assert_same_rows(resumed_df, uninterrupted_df)
    assert warehouse.history.folders([(date(2025, 1, 12),)]) == completed_day_folders
    malformed_lines = (
        ingest.malformed_line_table(warehouse)
        .read()
        .select("file_path", "line_no")
        .collect()
    )
    assert malformed_lines and len(set(malformed_lines)) == len(malformed_lines)


def test_reexporting_a_month_replaces_only_its_download_and_list_entry(
    spark, warehouse, tmp_path
):
    def export_rows(rows, months=None):
        export.export_months(
            History(warehouse, create_input_table(spark, tmp_path, "departures", rows)),
            months,
        )
        export.refresh_download_list(warehouse)

    export_rows([departure("2025-03-31 22:59"), *[departure("2025-03-31 23:00")] * 2])
    other_month_rows = [departure("2025-03-31 22:59"), departure("2025-04-30 23:00")]
    export_rows(
        [
            departure("2025-03-31 23:30", destination_name=' "A", b '),
            *other_month_rows * 2,
        ],
        ["2025_04"],
    )
    content_by_month = concatenate_download_parts(warehouse)
    (march_row,), (april_row,) = (
        parse_download_rows(content_by_month[month]) for month in ("2025_03", "2025_04")
    )
    assert (
        list(march_row) == list(export.DOWNLOAD_SCHEMA)[1:]
        and march_row["query_date"] == "2025-03-31 23:59:00"
    )
    assert (april_row["query_date"], april_row["destination_name"]) == (
        "2025-04-01 00:30:00",
        ' "A", b ',
    )

    expected_entries = [
        (month, f"monthlyData_{month}.csv.bz2", 1, len(content), "0 MB")
        for month, content in content_by_month.items()
    ]
    assert_same_rows(export.download_list_table(warehouse).read(), expected_entries)


def test_monthly_parts_concatenate_to_one_file_with_one_header(
    spark, awkward_tables, warehouse
):
    downloads_df = queries.download_sizes(spark, awkward_tables, warehouse.root).drop(
        "file_name", "size_label"
    )
    content_by_month = concatenate_download_parts(warehouse)
    assert export.download_part_table(warehouse).read().filter("part_no > 2").count()
    assert_same_rows(
        downloads_df,
        [
            (month, len(parse_download_rows(content)), len(content))
            for month, content in content_by_month.items()
        ],
    )
    expected_counts = defined("export_monthly_files", awkward_tables).aggregate(
        "file_month, count(*)"
    )
    assert_same_rows(downloads_df.drop("size_bytes"), expected_counts.fetchall())

    mtimes_before = get_file_mtimes(warehouse.root)
    queries.download_sizes(spark, awkward_tables, warehouse.root)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_nightly_run_resumes_from_first_incomplete_stage_and_is_idempotent(
    spark, awkward_tables, warehouse
):
    with stopped_before("history"):
        queries.nightly_run(spark, awkward_tables, warehouse.root)
    compacted_mtimes = get_file_mtimes(warehouse.compacted_days.root)

    assert_matches_sql_definition(
        queries.nightly_run(spark, awkward_tables, warehouse.root),
        "nightly_run",
        awkward_tables,
    )
    assert_matches_sql_definition(
        warehouse.history.read().drop("service_date"),
        "history_after_night",
        awkward_tables,
    )
    assert get_file_mtimes(warehouse.compacted_days.root) == compacted_mtimes

    mtimes_before = get_file_mtimes(warehouse.root)
    assert_matches_sql_definition(
        queries.nightly_run(spark, awkward_tables, warehouse.root),
        "nightly_run",
        awkward_tables,
    )
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_two_partial_nightly_runs_with_same_as_of_match_one_full_run(
    spark, awkward_tables, warehouse
):
    first_day = date(2025, 3, 30)
    second_day = date(2025, 4, 6)
    queries.nightly_run(spark, awkward_tables, warehouse.root, days=[first_day])
    first_run_folders = warehouse.history.folders()
    kpis_df = queries.nightly_run(
        spark, awkward_tables, warehouse.root, days=[second_day]
    )
    assert_matches_sql_definition(kpis_df, "nightly_run", awkward_tables)
    assert_matches_sql_definition(
        warehouse.history.read().drop("service_date"),
        "history_after_night",
        awkward_tables,
    )
    assert warehouse.history.folders() == first_run_folders + warehouse.history.folders(
        [(second_day,)]
    )


def test_nightly_run_processes_collected_responses(
    spark, awkward_rows, warehouse, tmp_path
):
    delays_by_poll_time = {
        1744100000: [3],
        1744100120: [7, 9],
        1744100000 - 86400: [50],
    }
    responses = [
        response(
            make_response_body(
                departure("2025-04-08 12:00", delay) for delay in delays
            ),
            query_date_unix=poll_time,
        )
        for poll_time, delays in delays_by_poll_time.items()
    ]
    input_dir = deliver(
        tmp_path,
        **(
            awkward_rows
            | {"api_responses": add_row_ids(responses, "response_id"), "departures": []}
        ),
    )
    queries.collect_responses(spark, input_dir, warehouse.root)
    kpis_df = queries.nightly_run(
        spark, input_dir, warehouse.root, days=[date(2025, 4, 8)], collected=True
    )
    assert_same_rows(kpis_df.select("row_count", "mean_delay").distinct(), [(1, 7.0)])

    compacted_snapshot_id = warehouse.compacted_days.read().first().snapshot_id
    snapshots_df = ingest.collected_snapshots(warehouse).orderBy(
        "response_id", "list_position"
    )
    assert [
        row.snapshot_id - compacted_snapshot_id for row in snapshots_df.collect()
    ] == [1, 2, 3, 4]


def test_jobs_read_history_written_by_earlier_jobs(spark, awkward_tables, warehouse):
    def run(job):
        return job(spark, awkward_tables, warehouse.root)

    for job in (
        queries.upsert_departures,
        queries.replay_responses,
        queries.accumulate_departures,
    ):
        count_before_revision = run(job).count()
    run(queries.revise_whitelist)
    retained_count = warehouse.history.read().count()
    removed_count = maintain_history.removed_row_table(warehouse).read().count()
    assert (
        retained_count
        and removed_count
        and retained_count + removed_count == count_before_revision
    )

    assert run(queries.export_monthly_files).count() == retained_count
    duplicate_check_df = run(queries.validate_history).filter(
        "check_name = 'exact_repeat'"
    )
    assert_same_rows(
        duplicate_check_df.groupBy().sum("row_count", "failed_rows"),
        [(retained_count, 0)],
    )


def test_incremental_refresh_does_not_need_history_for_summarised_days(
    spark, awkward_rows, awkward_tables, warehouse
):
    queries.refresh_marts_incrementally(spark, awkward_tables, warehouse.root)
    histogram_table = incremental.daily_histogram_table(warehouse)
    unchanged_day_folders = histogram_table.folders([(date(2025, 4, 1),)])

    inputs_without_history = deliver(
        f"{warehouse.root}-inputs", **(awkward_rows | {"departures": []})
    )
    rerun_df = queries.refresh_marts_incrementally(
        spark, inputs_without_history, warehouse.root
    )
    assert_matches_sql_definition(
        rerun_df, "refresh_marts_incrementally", awkward_tables
    )
    assert histogram_table.folders([(date(2025, 4, 1),)]) == unchanged_day_folders


def test_extract_without_whitelisted_departures_clears_daily_histogram(
    spark, warehouse, tmp_path
):
    seed = create_input_table(
        spark, tmp_path, "departures", [departure("2025-04-01 12:00")]
    )
    incremental.refresh_daily_summaries(History(warehouse, seed))
    extracts_df = frame(
        spark,
        "daily_extracts",
        [departure("2025-04-01 12:00", extract_row_id=1, origin_id=2)],
    )
    whitelist = build_whitelist_lookup(
        frame(spark, "route_stops", route(1, "Urban 2n", [1]))
    )
    incremental.overwrite_daily_histograms(warehouse, extracts_df, whitelist)
    assert incremental.daily_histogram_table(warehouse).read().isEmpty()


def test_read_daily_histograms_rejects_as_of_within_service_day(warehouse):
    with pytest.raises(ValueError, match="service day"):
        incremental.read_daily_histograms(warehouse, datetime(2025, 4, 5, 5, 0))
