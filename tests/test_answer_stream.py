"""End-to-end tests for streaming API response files from the landing folder into the marts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from stopclock.cli import main
from stopclock.inputs import open_history, read_tracked_services, read_whitelist
from stopclock.marts.queries import kpi_summary
from stopclock.plans.aggregate import get_marts_as_of
from stopclock.sources.landing import LandingFolder
from stopclock.sources.tables import InputTable
from stopclock.streaming.answers import AnswersToMarts
from tests.comparing import assert_same_rows
from tests.interrupting import stopped_before
from tests.made_up import (
    deliver,
    departure,
    response,
    make_response_body,
    route,
    tracked_services,
    to_unix_seconds,
)
from tests.test_streams import inject_failure_before_commit

DAY_CLOSE_TIME = datetime(2025, 4, 9, 3)


def answer(
    response_id: int, planned: str, delay: int, polled_at: datetime | None = None
) -> dict:
    polled_at = polled_at or datetime.fromisoformat(planned)
    return response(
        make_response_body([departure(planned, delay)]),
        response_id=response_id,
        query_date_unix=to_unix_seconds(polled_at),
    )


def write_landing_file(landing: LandingFolder, name: str, *lines: dict | str) -> None:
    temp_path = Path(landing.path, "_draft")
    temp_path.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    temp_path.rename(temp_path.with_name(name))


def collect_actual_times(job: AnswersToMarts) -> list[str]:
    return sorted(row.actual_departure_time for row in job.history.read().collect())


@pytest.fixture
def network(tmp_path) -> str:
    seed = [
        *[departure("2025-04-01 09:00", 1)] * 2,
        departure("2025-04-01 09:30", origin_id=99),
    ]
    lookups = {
        "tracked_services": tracked_services(),
        "route_stops": route(1, "Urban 2n", [1]),
        "stop_listings": [],
    }
    return deliver(tmp_path / "tables", departures=seed, **lookups)


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    (tmp_path / "raw answers").mkdir()
    return LandingFolder(spark, str(tmp_path / "raw answers"))


@pytest.fixture
def job(spark, network, warehouse) -> AnswersToMarts:
    lookups = read_tracked_services(spark, network), read_whitelist(spark, network)
    stop_listings = InputTable.within(spark, network, "stop_listings")
    return AnswersToMarts(
        open_history(spark, network, warehouse.root),
        *lookups,
        stop_listings,
        as_of=None,
    )


def test_stream_commits_day_on_close_and_late_data_does_not_change_it(
    spark, network, warehouse, landing, job
):
    def land_and_process(name: str, *lines: dict) -> None:
        write_landing_file(landing, name, *lines)
        query.processAllAvailable()

    on_time = answer(1, "2025-04-08 12:00", 2)
    late = answer(9, "2025-04-08 12:00", 30, datetime(2025, 4, 8, 12, 20))
    query = job.start(landing.stream(), every="100 milliseconds")
    try:
        land_and_process(
            "a.json",
            on_time,
            answer(2, "2025-04-09 06:00", 3, DAY_CLOSE_TIME - timedelta(seconds=1)),
        )
        assert not warehouse.history.version().number and job.result().isEmpty()
        land_and_process(
            "b.json",
            response(
                None, response_id=3, query_date_unix=to_unix_seconds(DAY_CLOSE_TIME)
            ),
        )
        assert collect_actual_times(job) == ["09:01", "12:02"]
        land_and_process("c.json", on_time, late, late)
    finally:
        query.stop()
    assert warehouse.history.version().number == 1
    assert_same_rows(job.late.read().select("response_id", "body"), [(9, late["body"])])
    as_of = get_marts_as_of(warehouse, ["SummaryTable", "StopMap"])
    assert as_of == datetime(2025, 4, 9, 4, 30)
    assert_same_rows(job.result(), kpi_summary(spark, network, as_of, warehouse.root))

    main(
        [
            "follow_answers",
            landing.path,
            "--tables",
            network,
            "--root",
            warehouse.root,
            "--last-input",
        ]
    )
    assert collect_actual_times(job) == ["06:03", "09:01", "12:02"]
    assert job.result().filter("lookback = 'SinceRecordsBegan'").first().row_count == 3


def test_stores_lines_exactly_once_across_restarts_and_archives_files(
    warehouse, landing, job, monkeypatch
):
    builds = []
    monkeypatch.setattr(
        "stopclock.streaming.answers.build_marts", lambda *args: builds.append(args[-1])
    )
    first = answer(1, "2025-04-08 12:00", 2)
    failed = response("<html>", response_id=2)
    write_landing_file(landing, "a.json", first, first, failed)
    job.follow(landing)

    # Synthetic malformed records: a truncated line, a null stop ID, and a poll timestamp in milliseconds.
    malformed = [
        '{"response_id": 5',
        first | {"origin_id": None},
        first | {"query_date_unix": 1744100000000},
    ]
    newer = answer(3, "2025-04-08 12:00", 4, datetime(2025, 4, 8, 12, 2))
    next_day = answer(4, "2025-04-09 12:00", 5)
    write_landing_file(
        landing, "b c.json", first, failed, *malformed, "", newer, next_day
    )
    for table in ("last_files", "history"):
        with stopped_before(table):
            job.follow(landing)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job, "store", job.store)
        inject_failure_before_commit(patch)
        job.follow(landing)
    job.follow(landing)

    assert_same_rows(job.snapshots.read().select("response_id"), [(1,), (3,), (4,)])
    assert_same_rows(
        job.errors.read().select("response_id", "reason"), [(2, "bad_json")]
    )
    quarantined = (
        job.unreadable.read().filter("file_path LIKE '%c.json'").select("problem")
    )
    assert_same_rows(quarantined, [("bad_json",), ("missing_value",), ("bad_time",)])
    assert job.late.read().isEmpty() and collect_actual_times(job) == ["09:01", "12:04"]
    assert warehouse.history.version().number == 1 and builds == [
        datetime(2025, 4, 9, 4, 30)
    ]
    assert not list(Path(landing.path).iterdir())
    assert sorted(file.name for file in Path(landing.archive).rglob("*.json")) == [
        "a.json",
        "b c.json",
    ]
