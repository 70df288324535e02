"""Test analyses that have no SQL reference against brute-force results or known ground truth."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from stopclock.analysis import queries
from stopclock.analysis.cancellations import compute_cancellation_waits
from stopclock.analysis.clipping import compute_clipped_means
from stopclock.analysis.journeys import journey_calls
from stopclock.marts.tallies import to_departure_measures
from tests.brute_force import groups, find_proximity_groups
from tests.comparing import assert_same_rows, defined
from tests.made_up import departure, frame, route


def get_delays_by_key(data_dir: str, key: str) -> dict:
    rows = defined("service_day_departures", data_dir).filter(
        "ran AND delay IS NOT NULL"
    )
    return dict(rows.aggregate(f"{key}, list(delay)").fetchall())


def sigma_clip_by_brute_force(delays: list[int]) -> tuple:
    inliers, passes = delays, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        threshold = 9 * (
            Fraction(sum(delay * delay for delay in inliers), len(inliers))
            - mean * mean
        )
        outliers = {delay for delay in set(inliers) if (delay - mean) ** 2 > threshold}
        if not outliers:
            return (
                len(delays),
                len(inliers),
                float(mean),
                min(inliers),
                max(inliers),
                passes,
            )
        inliers, passes = [
            delay for delay in inliers if delay not in outliers
        ], passes + 1


def test_clipped_means_match_brute_force(spark, data_dir):
    delays = get_delays_by_key(data_dir, "service_name")
    expected = [
        (service, *sigma_clip_by_brute_force(values))
        for service, values in delays.items()
    ]
    assert_same_rows(queries.clipped_mean_delays(spark, data_dir), expected)


def test_sigma_clipping_edge_cases(spark):
    delays = {
        "exactly three deviations out": [0] * 9 + [7],
        "just further out": [0] * 10 + [7],
        "all equal": [4] * 5,
        "one pass for each outlier": [0] * 12 + [4**power for power in range(16)],
    }
    rows = [
        departure("2025-03-01 12:00", delay, service_name=name)
        for name in delays
        for delay in delays[name]
    ]
    clipped = compute_clipped_means(
        to_departure_measures(frame(spark, "departures", rows))
    ).collect()
    assert_same_rows(
        clipped,
        [(name, *sigma_clip_by_brute_force(values)) for name, values in delays.items()],
    )
    assert sorted(row.rounds for row in clipped) == [0, 0, 1, 16]


def test_stop_areas_match_brute_force(spark, data_dir):
    geocoded = defined("registered_stops", data_dir).filter(
        "latitude_mean IS NOT NULL AND longitude_mean IS NOT NULL"
    )
    delays = get_delays_by_key(data_dir, "origin_id")
    expected = []
    for area in find_proximity_groups(
        {stop: (lat, lon) for stop, lat, lon, _ in geocoded.fetchall()}
    ):
        area_delays = [delay for stop in area for delay in delays.get(stop, [])]
        mean = sum(area_delays) / len(area_delays) if area_delays else None
        expected += [
            (stop, min(area), len(area), len(area_delays), mean) for stop in area
        ]
    assert_same_rows(queries.stop_areas(spark, data_dir), expected)


def make_timetabled_journeys() -> tuple[list[dict], list[dict], dict]:
    """Generate two routes of one service from a shared hub, with a headway shorter than a leg's travel time."""
    rng, rows, true_trips = random.Random(5), [], {}
    routes = {"Tansy Vale": [1, 11, 12, 13], "Cinder Gate": [1, 21, 22, 23]}
    for destination, stops in routes.items():
        for start in (
            datetime(2025, 3, day, 7, minute)
            for day in range(1, 11)
            for minute in range(0, 48, 8)
        ):
            in_peak = start.minute >= 32
            for position, (stop, minutes) in enumerate(
                zip(stops, (0, 9, 22 + in_peak, 25 + 2 * in_peak))
            ):
                planned = start + timedelta(minutes=minutes)
                if rng.random() < 0.9:
                    spelling = (
                        destination if rng.random() < 0.9 else f"{destination.upper()} "
                    )
                    rows.append(
                        departure(
                            planned,
                            2 * position,
                            origin_id=stop,
                            destination_name=spelling,
                        )
                    )
                    true_trips[stop, spelling, planned] = (destination, start)
    stale_polls = [
        row | {"query_date_unix": 0, "actual_departure_time": "23:00"}
        for row in rows[:20]
    ]
    route_stops = [
        row
        for route_id, stops in enumerate(routes.values())
        for row in route(route_id, "Urban 2n", stops)
    ]
    return rows + rows[:20] + stale_polls, route_stops, true_trips


def test_journeys_are_reconstructed_despite_missing_observations(spark):
    rows, route_stops, true_trips = make_timetabled_journeys()
    unmatched = [
        departure("2025-03-01 07:00", origin_id=99),
        departure("2025-03-01 07:00", destination_name="Depot"),
    ]
    departures = frame(spark, "departures", rows + unmatched)
    result = journey_calls(
        departures, frame(spark, "route_stops", route_stops)
    ).collect()
    assert sorted(call.origin_id for call in result if call.journey_id is None) == [
        1,
        99,
    ]

    calls = [call for call in result if call.journey_id]
    actual = [
        ((call.origin_id, call.destination_name, call.planned_at), call.journey_id)
        for call in calls
    ]
    assert len(actual) == len(true_trips)
    assert groups(actual) == groups(true_trips.items())

    journeys = defaultdict(list)
    for call in sorted(calls):
        journeys[call.journey_id].append(call)
    for journey in journeys.values():
        assert [call.call_no for call in journey] == list(
            range(1, journey[0].journey_calls + 1)
        )
        delay_changes = [
            2 * (curr.stop_seq - prev.stop_seq)
            for prev, curr in zip(journey, journey[1:])
        ]
        assert [call.delay_change for call in journey] == [None, *delay_changes]


def test_journeys_truncated_by_service_day_are_disambiguated_by_delay(spark):
    rng, rows, true_trips = random.Random(6), [], {}
    for start in (
        datetime(2025, 3, day, 4, 30) + timedelta(minutes=10 * bus)
        for day in (1, 2)
        for bus in range(117)
    ):
        delay = rng.randrange(12)
        for stop, minutes in enumerate((0, 14, 20, 27, 31)):
            planned = start + timedelta(minutes=minutes)
            if planned.hour >= 5 and (stop != 2 or start == datetime(2025, 3, 1, 12)):
                rows.append(
                    departure(planned, delay + rng.randrange(2), origin_id=stop)
                )
                true_trips[stop, planned] = start
    route_stops = frame(spark, "route_stops", route(1, "Urban 2n", range(5)))
    calls = journey_calls(frame(spark, "departures", rows), route_stops).collect()
    assert groups(
        ((call.origin_id, call.planned_at), call.journey_id) for call in calls
    ) == groups(true_trips.items())


def test_frequent_service_is_matched_across_legs_of_any_length(spark):
    rng, rows, true_trips = random.Random(8), [], {}
    for start in (
        datetime(2025, 3, day, 6) + timedelta(minutes=20 * bus)
        for day in (1, 2, 8)
        for bus in range(40)
    ):
        delay = rng.randrange(6)
        for stop, minutes in enumerate((0, 55, 55 + 75, 55 + 75 + 150)):
            rows.append(
                departure(
                    start + timedelta(minutes=minutes),
                    delay + rng.randrange(2),
                    origin_id=stop,
                )
            )
            true_trips[stop, start + timedelta(minutes=minutes)] = start
    route_stops = frame(spark, "route_stops", route(1, "Urban 2n", range(4)))
    calls = journey_calls(frame(spark, "departures", rows), route_stops).collect()
    assert groups(
        ((call.origin_id, call.planned_at), call.journey_id) for call in calls
    ) == groups(true_trips.items())


def test_infrequent_service_is_matched_across_long_leg(spark):
    rows = [
        departure("2025-03-01 08:00", 1, origin_id=1),
        departure("2025-03-01 10:30", 6, origin_id=2),
    ]
    calls = journey_calls(
        frame(spark, "departures", rows),
        frame(spark, "route_stops", route(1, "Urban 2n", [1, 2])),
    )
    assert_same_rows(
        calls.select("call_no", "journey_calls", "delay_change"),
        [(1, 2, None), (2, 2, 5)],
    )


def test_sample_journeys_are_long_and_have_consistent_delays(spark, sample_tables):
    calls = (
        queries.trace_journeys(spark, sample_tables)
        .where("journey_id IS NOT NULL")
        .toPandas()
    )
    rows = defined("service_day_departures", sample_tables)
    assert len(calls) >= 0.97 * len(
        rows.select("origin_id, service_name, destination_name, planned_at").distinct()
    )
    assert not calls.duplicated(["journey_id", "stop_seq"]).any()
    assert (
        calls.sort_values("call_no")
        .groupby("journey_id")
        .planned_at.is_monotonic_increasing.all()
    )
    assert (calls.journey_calls >= 6).mean() > 0.95
    assert calls.delay_change.abs().median() <= 1


def test_cancellation_wait_ends_at_next_departure_of_same_service_day(spark):
    def make_cancellation(planned: str, **overrides) -> dict:
        return departure(f"2025-04-01 {planned}", is_cancelled="True", **overrides)

    rows = [
        *[make_cancellation("12:00"), departure("2025-04-01 12:00", 1)] * 2,
        departure("2025-04-01 11:50", 14, service_name="Urban 5p"),
        departure("2025-04-01 12:02", destination_name="Elsewhere"),
        make_cancellation("13:00"),
        departure("2025-04-01 13:00", None, service_name="Urban 5p"),
        make_cancellation("14:00", query_date_unix=0),
        departure("2025-04-01 14:00"),
        make_cancellation("23:50"),
        departure("2025-04-01 23:40", 25),
        make_cancellation("23:50", origin_id=2),
        departure("2025-04-02 05:00", origin_id=2),
    ]
    waits = compute_cancellation_waits(frame(spark, "departures", rows))
    expected = [(1, 12, 4), (1, 13, 0), (1, 23, 15), (2, 23, None)]
    assert_same_rows(
        waits.selectExpr("origin_id", "hour(planned_at)", "wait_minutes"), expected
    )
