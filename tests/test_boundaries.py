"""Boundary-value tests for the reports, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stopclock.registry import get_all_queries
from tests.comparing import assert_same_rows
from tests.made_up import (
    deliver,
    departure,
    add_row_ids,
    route,
    tracked_services,
    to_unix_seconds,
)

WHOLE_HISTORY_FILTER = "lookback = 'SinceRecordsBegan'"
NOON = to_unix_seconds(datetime(2025, 1, 6, 12))


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, deliver(tmp_path, **tables)
    )


def delayed(day: str, *delays: int | None, **overrides) -> list[dict]:
    return [departure(f"{day} 12:00", delay, **overrides) for delay in delays]


def polled(
    *offsets: int, planned: str = "2025-01-06 12:10", delay: int = 0, **overrides
) -> list[dict]:
    return [
        departure(planned, delay, query_date_unix=NOON + offset, **overrides)
        for offset in offsets
    ]


def test_vanished_departure_requires_three_polls_and_over_120_seconds_lead(run):
    polls = [
        *polled(0, 120, 360, origin_id=1),
        *polled(0, 120, 360, origin_id=2),
        *polled(120, 360, 360, origin_id=2, destination_name="Seen twice"),
        *polled(480, origin_id=1, planned="2025-01-06 13:00"),
        *polled(479, origin_id=2, planned="2025-01-06 13:00"),
    ]
    result = run(
        "vanished_departures", poll_snapshots=add_row_ids(polls, "snapshot_id")
    )
    assert_same_rows(
        result.select("origin_id", "destination_name", "next_poll_unix"),
        [(2, "Tansy Vale", NOON + 479)],
    )


def test_cancellation_doubles_wait_time(run):
    flags = {"12:00": "False", "12:10": "True", "12:20": None, "04:59": "False"}
    rows = [
        departure(f"2025-01-06 {time}", is_cancelled=flag)
        for time, flag in flags.items()
    ]
    assert_same_rows(
        run("excess_wait_by_stop", departures=rows * 2),
        [(1, "2", 2, 1, 5.0, 10.0, 5.0)],
    )


def test_disruption_includes_median_exactly_three_minutes_above_baseline(run):
    days = {1: [1] * 9, 2: [3, 5], 3: [4], 5: [9], 6: [3, 4]}
    rows = [
        row
        for day, delays in days.items()
        for row in delayed(f"2025-01-0{day}", *delays)
    ]
    episodes = run("disruption_episodes", departures=rows).selectExpr(
        "day(first_date)", "day(last_date)", "mean_delay"
    )
    assert_same_rows(episodes, [(2, 3, 4.0), (5, 5, 9.0)])


def test_tied_lines_share_rank_and_previous_rate_is_null_after_missing_week(run):
    rows = [
        *delayed("2025-01-12", 5),
        *delayed("2025-01-06", 0, service_name="Urban 5p"),
        *delayed("2025-01-06", 5, None, service_name="Rapid R1"),
        *delayed("2025-01-13", 6),
        *delayed("2025-01-27", 0),
    ]
    columns = "line", "day(week_start)", "perc_lte5", "previous_perc_lte5", "week_rank"
    first_week = [
        ("2", 6, 100.0, None, 1),
        ("5", 6, 100.0, None, 1),
        ("R", 6, 50.0, None, 3),
    ]
    expected = [*first_week, ("2", 13, 0.0, 100.0, 1), ("2", 27, 100.0, None, 1)]
    assert_same_rows(
        run("weekly_line_trend", departures=rows).selectExpr(*columns), expected
    )


def test_day_without_live_estimates_requires_seven_delays_all_zero(run):
    days = {1: [0] * 7, 2: [*[0] * 6, None], 3: [*[0] * 5, 1, -1], 4: [42]}
    rows = [
        row
        for day, delays in days.items()
        for row in delayed(f"2025-01-0{day}", *delays)
    ]
    assert_same_rows(
        run("days_without_live_estimates", departures=rows),
        [("Urban 2n", date(2025, 1, 1), 7, 2.0, 3.0)],
    )


def test_stop_ranking_requires_twenty_delays_and_breaks_ties_by_id(run):
    stops = {7: [1] * 20, 3: [0, 2] * 10, 5: [*[10] * 19, None]}
    rows = [
        row
        for stop, delays in stops.items()
        for row in delayed("2025-01-06", *delays, origin_id=stop)
    ]
    ranked = run("worst_stops_by_line", departures=rows).filter(
        f"{WHOLE_HISTORY_FILTER} AND line = '2'"
    )
    assert_same_rows(
        ranked.drop("lookback", "line"),
        [(1, 3, 20, 1.0, 230 / 59), (2, 7, 20, 1.0, 230 / 59)],
    )


def test_stop_that_starts_any_route_is_classified_as_first(run):
    stops = {1: [5], 3: [7], 2: [8, None], 4: [6], 9: [0]}
    rows = [
        row
        for stop, delays in stops.items()
        for row in delayed("2025-01-06", *delays, origin_id=stop)
    ]
    routes = [*route(1, "Urban 2n", [1, 4, 2, 3]), *route(2, "Urban 2n", [3, 2])]
    roles = (
        run("punctuality_by_stop_role", departures=rows, route_stops=routes)
        .filter("line = '2'")
        .drop("line")
    )
    expected = [
        ("first", 2, 6.0, 50.0, 100.0),
        ("last", 2, 8.0, 0.0, 0.0),
        ("middle", 1, 6.0, 0.0, 100.0),
    ]
    assert_same_rows(roles, expected)


def test_delay_gain_uses_previous_stop_with_non_null_delay(run):
    rows = [
        *delayed("2025-01-06", 1, 2, origin_id=2),
        *delayed("2025-01-06", 4, origin_id=4),
    ]
    result = run(
        "delay_along_route",
        departures=rows,
        route_stops=route(1, "Urban 2n", [1, 2, 3, 4]),
    )
    expected = [(1, 0, None), (2, 2, None), (3, 0, None), (4, 1, 2.5)]
    assert_same_rows(result.select("stop_seq", "delay_count", "delay_gain"), expected)


def test_collection_gaps_include_leading_and_trailing_gaps(run):
    without_line = [
        departure(f"2025-01-0{day} 01:00", service_name="Shuttle") for day in (1, 6)
    ]
    gaps = run("collection_gaps", departures=[*without_line, *delayed("2025-01-03", 0)])
    columns = "day(gap_start)", "day(gap_end)", "gap_days", "network_gap_days"
    assert_same_rows(gaps.selectExpr(*columns), [(1, 2, 2, 1), (4, 6, 3, 2)])


def test_stop_last_seen_exactly_one_week_ago_is_active(run):
    last_seen = {1: "2025-03-27", 2: "2025-03-26", 4: "2025-04-02"}
    rows = [
        departure(f"{day} 12:00", origin_id=stop) for stop, day in last_seen.items()
    ]
    coverage = run(
        "whitelist_coverage",
        departures=rows,
        route_stops=route(1, "Urban 2n", [1, 2, 3, 1]),
    )
    statuses = ["active", "silent", "never_seen", "unlisted"]
    assert_same_rows(coverage.select("origin_id", "status"), enumerate(statuses, 1))


def test_compaction_requires_six_polls_to_retain_an_earlier_poll(run):
    polls = [
        *polled(*range(6)),
        *polled(*range(5), origin_id=2),
        *polled(0, service_name="Rural 7", planned_departure_date=None),
        *polled(0, planned_departure_date="07/01/2025", destination_name=None),
        *polled(0, destination_name=None),
    ]
    lookups = {
        "tracked_services": tracked_services(),
        "route_stops": route(1, "Urban 2n", [1]),
    }
    audit = run(
        "compaction_drop_audit",
        poll_snapshots=add_row_ids(polls, "snapshot_id"),
        **lookups,
    )
    single_row_outcomes = [
        "history",
        "earlier_poll",
        "off_whitelist",
        "unwanted_service",
        "other_day",
        "null_key",
    ]
    assert dict(audit.select("fate", "row_count").collect()) == {
        "thinned": 8,
        **dict.fromkeys(single_row_outcomes, 1),
    }


def test_shared_stop_is_polled_once_per_group(run):
    specs = [
        ("Urban 2n", [1, 2]),
        ("Urban 2n", [1]),
        ("Urban 5p", [1]),
        ("Rapid R1", [1]),
        ("Rural 7", [3]),
    ]
    routes = [
        row for route_id, spec in enumerate(specs) for row in route(route_id, *spec)
    ]
    plan = run("poll_plan", route_stops=routes, tracked_services=tracked_services())
    assert_same_rows(plan, [("2_5", 1, 2, 2), ("2_5", 2, 1, 2), ("Rapid", 1, 1, 1)])


def test_calibration_includes_delays_of_exactly_120_minutes(run):
    early_and_final = [(0, 0), (120, 60), (-120, -60), (121, 0)]
    polls = [
        *(
            poll
            for stop, (early, _) in enumerate(early_and_final)
            for poll in polled(0, delay=early, origin_id=stop)
        ),
        *(
            poll
            for stop, (_, final) in enumerate(early_and_final)
            for poll in polled(600, delay=final, origin_id=stop)
        ),
    ]
    fits = run(
        "calibrate_live_estimates", daily_extracts=add_row_ids(polls, "extract_row_id")
    )
    assert_same_rows(fits, [("Urban 2n", 10, 3, 0.5, 0.0, 0.0)])


def test_five_minute_lead_rounds_up_and_two_minute_error_is_within_tolerance(run):
    polls = [
        *polled(0, delay=5),
        *polled(-299, delay=7),
        *polled(-300, delay=3),
        *polled(-899, delay=8),
    ]
    errors = run(
        "estimate_error_by_lead", daily_extracts=add_row_ids(polls, "extract_row_id")
    ).drop("service_name")
    assert_same_rows(errors, [(0, 1, -2.0, 2.0, 1.0), (10, 2, -0.5, 2.5, 0.5)])


def test_chart_floor_equals_rate_at_exact_multiple_of_ten(run):
    rows = [
        *delayed("2025-01-06", *[3] * 7, 4, 4, None),
        *delayed("2025-01-06", 3, 3, 4, service_name="Urban 5p"),
    ]
    floors = (
        run("on_time_chart_floor", departures=rows)
        .filter("lookback = 'OneWeek'")
        .drop("lookback")
    )
    assert_same_rows(floors, [("2", 70), ("5", 60), ("All", 60)])


def test_trimmed_mean_bounds_are_inclusive(run):
    means = run(
        "trimmed_mean_delays", departures=delayed("2025-01-06", -1, 0, 60, 61, 120, 121)
    ).filter(WHOLE_HISTORY_FILTER)
    assert_same_rows(
        means.drop("lookback", "line"), [(361 / 6, 59 / 3, 48.0, 30.0, 60.25)]
    )


def test_collection_report_counts_polls_retained_by_compaction(run):
    polls = add_row_ids(
        [*polled(*range(6)), *polled(*range(5), origin_id=2)], "snapshot_id"
    )
    (message,) = run(
        "collection_report", poll_snapshots=polls, tracked_services=tracked_services()
    ).collect()
    assert message.subject == "Data collection on 06/01/2025"
    assert message.body.split("\n\n") == [
        "3 rows kept, of 1 service names, 1 services, 1 lines and 2 stops.",
        "Rows by group\n  2_5: 3",
        "Rows by hour\n  12: 3",
        "Rows by line\n  02: 3",
        "Rows by service\n  02n: 3",
    ]


def test_file_landing_exactly_at_3am_cutoff_is_late(run):
    polls = [
        poll
        for seconds in (59, 15 * 3600 - 1, 15 * 3600)
        for poll in polled(0, landed_unix=NOON + seconds)
    ]
    landings = run("landing_delays", poll_snapshots=add_row_ids(polls, "snapshot_id"))
    assert_same_rows(landings, [(date(2025, 1, 6), "2_5", 3, 1, 899.0, 899.98, 900)])


def test_slot_is_regular_only_if_observed_on_more_than_half_of_its_days(run):
    mondays = [
        date.fromordinal(date(2025, 1, 6).toordinal() + 7 * week) for week in range(7)
    ]
    weeks_by_stop = {1: (0, 1, 5, 6), 2: (0, 2, 5), 3: (0, 2)}
    rows = [
        departure(f"{mondays[week]} 04:00", origin_id=stop)
        for stop in weeks_by_stop
        for week in weeks_by_stop[stop]
    ]
    rows += [
        *delayed(mondays[3], 0, destination_name="Depot"),
        *delayed(mondays[4], 0, service_name="Rapid R1"),
    ]
    missing = run("missing_departures", departures=rows * 2).select(
        "origin_id", "planned_date", "due_days", "cause"
    )
    causes = {2: "departure_absent", 3: "route_absent", 4: "not_collected"}
    assert_same_rows(
        missing, [(1, mondays[week], 7, cause) for week, cause in causes.items()]
    )
