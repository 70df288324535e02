"""Tests for running backfills, replays, nightly runs, reports and page publishing in any order on one warehouse."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stopclock.inputs import open_history
from stopclock.marts.catalogue import SERVED_MARTS
from stopclock.marts.queries import kpi_summary
from stopclock.operators.timetable import with_service_date
from stopclock.plans import incremental, ingest, queries
from stopclock.plans.aggregate import build_marts, mart_table
from stopclock.plans.live_history import History
from stopclock.plans.queries import AS_OF_AFTER_POLLS
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.tables import InputTable
from tests.comparing import assert_matches_sql_definition, assert_same_rows, defined
from tests.interrupting import get_file_mtimes
from tests.made_up import (
    make_collector_file,
    deliver,
    departure,
    frame,
    response,
    make_response_body,
    route,
    tracked_services,
)

ROUTES = [*route(1, "Urban 2n", [1, 2]), *route(2, "Rapid R1", [1])]
PLANNED_AND_ACTUAL_COLUMNS = "planned_departure_date", "actual_departure_time"


def make_archive(*rows: dict) -> list[dict]:
    return [
        {"file_path": row["file_path"], "file_text": make_collector_file([row])}
        for row in rows
    ]


@pytest.fixture
def network(tmp_path) -> str:
    return deliver(
        tmp_path / "tables",
        tracked_services=tracked_services(),
        route_stops=ROUTES,
        daily_extracts=[],
    )


def test_backfill_and_replay_before_first_nightly_run_preserve_seed_data(
    spark, network, warehouse
):
    deliver(
        network,
        departures=[
            departure("2025-01-01 12:00", 1),
            departure("2025-01-12 12:00", 2),
            departure("2025-04-08 09:00"),
        ],
        snapshot_files=make_archive(
            departure("2025-01-12 12:00", 9), departure("2025-01-12 13:00", 3)
        ),
        api_responses=[
            response(
                make_response_body([departure("2025-04-08 12:00", 4)]), response_id=1
            )
        ],
    )
    backfilled_df = queries.backfill_with_resume(spark, network, warehouse.root)
    assert_same_rows(
        backfilled_df.select(*PLANNED_AND_ACTUAL_COLUMNS),
        [("12/01/2025", "12:09"), ("12/01/2025", "13:03")],
    )
    replayed_df = queries.replay_responses(spark, network, warehouse.root)
    assert_same_rows(
        replayed_df.select(*PLANNED_AND_ACTUAL_COLUMNS), [("08/04/2025", "12:04")]
    )

    expected_history = [
        ("01/01/2025", "12:01"),
        ("12/01/2025", "12:02"),
        ("12/01/2025", "13:03"),
        ("08/04/2025", "12:04"),
    ]
    assert_same_rows(
        open_history(spark, network, warehouse.root)
        .read()
        .select(*PLANNED_AND_ACTUAL_COLUMNS),
        expected_history,
    )
    for job in (queries.accumulate_departures, queries.upsert_departures):
        assert_same_rows(
            job(spark, network, warehouse.root).select(*PLANNED_AND_ACTUAL_COLUMNS),
            expected_history,
        )


def test_backfill_completes_day_with_missing_query_group(spark, network, warehouse):
    existing_row = departure("2025-01-12 12:00", 1)
    missing_row = departure("2025-01-12 12:00", 2, service_name="Rapid R1")
    warehouse.history.overwrite(
        with_service_date(
            frame(spark, "departures", [existing_row, departure("2025-01-01 08:00")])
        )
    )
    deliver(
        network,
        snapshot_files=make_archive(departure("2025-01-12 12:00", 9), missing_row),
    )
    assert queries.backfill_with_resume(spark, network, warehouse.root).count() == 2
    assert_same_rows(
        warehouse.history.read().select("actual_departure_time"),
        [("08:00",), ("12:01",), ("12:02",)],
    )


def test_replay_clears_day_without_in_scope_departures_but_keeps_day_with_only_failed_polls(
    spark, network, warehouse
):
    existing_rows = [departure("2025-04-08 12:00"), departure("2025-04-09 12:00")]
    warehouse.history.overwrite(
        with_service_date(frame(spark, "departures", existing_rows))
    )
    out_of_scope_response = response(
        make_response_body(existing_rows[:1]), response_id=1, origin_id=99
    )
    failed_response = response(
        "", response_id=2, query_date_unix=existing_rows[1]["query_date_unix"]
    )
    deliver(network, api_responses=[out_of_scope_response, failed_response])
    assert queries.replay_responses(spark, network, warehouse.root).isEmpty()
    assert_same_rows(
        warehouse.history.read().select("planned_departure_date"), [("09/04/2025",)]
    )


def test_incremental_refresh_includes_days_replayed_since_last_refresh(
    spark, network, warehouse
):
    api_response = response(
        make_response_body([departure("2025-04-08 12:00", 4)]), response_id=1
    )
    deliver(
        network,
        departures=[departure("2025-04-01 12:00", 2)],
        api_responses=[api_response],
    )
    queries.refresh_marts_incrementally(spark, network, warehouse.root)
    queries.replay_responses(spark, network, warehouse.root)
    refreshed_df = queries.refresh_marts_incrementally(spark, network, warehouse.root)
    assert_same_rows(
        refreshed_df.select("delay_count", "mean_delay").distinct(), [(2, 3.0)]
    )


def test_publish_raises_when_marts_are_missing(spark, awkward_tables, warehouse):
    with pytest.raises(ValueError, match="build them first"):
        queries.publish_after_night(
            spark, awkward_tables, warehouse.root, publish_only=True
        )


@pytest.fixture(scope="module")
def used(spark, awkward_tables, tmp_path_factory) -> tuple[Warehouse, set[str]]:
    """Return a warehouse after two nightly runs with a replay in between, and the first run's partition directories."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("used")))
    queries.nightly_run(
        spark,
        awkward_tables,
        warehouse.root,
        datetime(2025, 3, 31, 4, 30),
        [date(2025, 3, 30)],
    )
    first_run_dirs = {
        *warehouse.history.folders(),
        *incremental.daily_summary_table(warehouse).folders(),
    }
    replayed_df = queries.replay_responses(spark, awkward_tables, warehouse.root)
    assert_matches_sql_definition(replayed_df, "replay_responses", awkward_tables)
    queries.nightly_run(spark, awkward_tables, warehouse.root, days=[date(2025, 4, 6)])
    return warehouse, first_run_dirs


def test_nightly_run_after_replay_preserves_other_partitions(used, awkward_tables):
    warehouse, first_run_dirs = used
    assert first_run_dirs < {
        *warehouse.history.folders(),
        *incremental.daily_summary_table(warehouse).folders(),
    }
    nightly_rows, replayed_rows = (
        defined(name, awkward_tables).fetchall()
        for name in ("history_after_night", "replay_responses")
    )
    assert_same_rows(History(warehouse).read(), nightly_rows + replayed_rows)
    assert_matches_sql_definition(
        ingest.poll_error_table(warehouse).read(), "collect_poll_errors", awkward_tables
    )


def test_marts_from_daily_summaries_match_full_rebuild(
    spark, used, awkward_tables, warehouse, tmp_path
):
    stop_listings = InputTable.within(spark, awkward_tables, "stop_listings")
    History(used[0]).read().write.parquet(f"{tmp_path}/departures.parquet")
    build_marts(
        open_history(spark, str(tmp_path), warehouse.root),
        stop_listings,
        AS_OF_AFTER_POLLS,
    )
    for name in SERVED_MARTS:
        assert_same_rows(
            mart_table(used[0], name).read(), mart_table(warehouse, name).read()
        )


def test_daily_summaries_support_midday_as_of_time(spark, awkward_tables, warehouse):
    history = open_history(spark, awkward_tables, warehouse.root)
    as_of = datetime(2025, 4, 3, 12, 14)
    history.take_over_seed()
    build_marts(
        history,
        InputTable.within(spark, awkward_tables, "stop_listings"),
        as_of,
        ["SummaryTable"],
    )
    assert_same_rows(
        mart_table(warehouse, "SummaryTable").read(),
        kpi_summary(spark, awkward_tables, as_of),
    )


def test_warehouse_reports_match_stored_marts(spark, used, awkward_tables):
    warehouse, _ = used
    for report, mart_name in (
        (kpi_summary, "SummaryTable"),
        (queries.delay_distribution, "DelayDistribution"),
    ):
        mart_df = mart_table(warehouse, mart_name).read()
        assert_same_rows(
            report(spark, awkward_tables, as_of=AS_OF_AFTER_POLLS, root=warehouse.root),
            mart_df,
        )


def test_up_to_date_marts_are_published_without_reading_history(
    spark, used, awkward_tables, monkeypatch
):
    warehouse, _ = used
    mtimes_before = get_file_mtimes(f"{warehouse.root}/marts")
    monkeypatch.delattr(History, "read")
    queries.publish_summary_tables(
        spark, awkward_tables, warehouse.root, AS_OF_AFTER_POLLS
    )
    pages_df = queries.publish_after_night(
        spark, awkward_tables, warehouse.root, publish_only=True
    )
    home_page_df = pages_df.filter("page = 'All' AND y_min IS NOT NULL").select(
        "lookback", "row_count"
    )
    assert_same_rows(
        home_page_df,
        mart_table(warehouse, "SummaryTable").read().select("lookback", "row_count"),
    )
    assert get_file_mtimes(f"{warehouse.root}/marts") == mtimes_before
