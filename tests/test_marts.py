"""Tests for edge cases in the mart logic, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stopclock.dashboard.charts import on_time_frame
from stopclock.dashboard.summaries import build_line_table, compute_route_metrics
from stopclock.marts.delays import delay_stats
from stopclock.marts.headlines import compute_network_kpis
from stopclock.marts.punctuality import cancellation_stats, on_time_percentages
from stopclock.marts.stops import build_stop_markers
from stopclock.marts.tallies import DATE, LINE, ON_TIME_LIMITS, to_departure_measures
from tests.comparing import assert_same_rows
from tests.made_up import departure, frame

AS_OF = datetime(2025, 4, 3, 4, 30)
NOON = "2025-04-01 12:00"
WHOLE_HISTORY_FILTER = "lookback = 'SinceRecordsBegan'"


@pytest.fixture
def tallies(spark):
    return lambda rows, as_of=AS_OF: to_departure_measures(
        frame(spark, "departures", rows), as_of
    )


def test_percentiles_are_interpolated(tallies):
    stats_df = delay_stats(
        tallies([departure(NOON, delay) for delay in (1, 2, 3, 4, None)]), LINE
    ).filter(WHOLE_HISTORY_FILTER)
    assert_same_rows(
        stats_df.drop("lookback"), [("2", 2.5, 4, 1.0, 1.3, 1.75, 2.5, 3.25, 3.7, 4.0)]
    )


def test_null_delay_is_not_on_time_and_cancellations_are_excluded(tallies):
    rows = [
        departure(NOON, 1, is_cancelled=None),
        departure(NOON, None),
        departure(NOON, 9),
    ]
    on_time_df = on_time_percentages(
        tallies([*rows, departure(NOON, 0, is_cancelled="True")]), LINE
    ).filter(WHOLE_HISTORY_FILTER)
    assert_same_rows(on_time_df.select("perc_lte5", "perc_lte10"), [(100 / 3, 200 / 3)])


def test_seven_day_rolling_average_is_weighted_by_departures_and_skips_missing_dates(
    tallies,
):
    rows = [
        departure(f"2025-03-{day:02d} 12:00", 1) for day in (1, 2, 3, 4, 5, 6, 9, 10)
    ]
    stats_df = delay_stats(
        tallies([*rows, departure("2025-03-01 13:00", 9)]), DATE
    ).filter(WHOLE_HISTORY_FILTER)
    rolling_avg_df = stats_df.select("planned_date", "rolling_avg_7day").dropna()
    assert_same_rows(
        rolling_avg_df, [(date(2025, 3, 9), 2.0), (date(2025, 3, 10), 1.0)]
    )


def test_on_time_chart_supports_all_thresholds(tallies):
    mart_df = on_time_percentages(
        tallies([departure(NOON, delay) for delay in (3, 4, 10, 16)]), LINE, DATE
    )
    series_df = on_time_frame(mart_df, AS_OF.date(), ON_TIME_LIMITS).filter(
        "lookback = 'OneWeek'"
    )
    expected = [
        (f"{threshold} mins", percentage)
        for threshold, percentage in zip(
            ON_TIME_LIMITS, (0.0, 25.0, 50.0, 50.0, 75.0, 75.0)
        )
    ]
    assert_same_rows(series_df.select("series", "daily_perc"), expected)


def test_lookback_has_exclusive_lower_bound_and_no_upper_bound(tallies):
    planned_times = [
        "2025-03-27 12:00",
        "2025-03-27 12:01",
        "2025-04-20 05:00",
        "2025-04-01 04:59",
    ]
    summary_df = compute_network_kpis(
        tallies(map(departure, planned_times), datetime(2025, 4, 3, 12))
    )
    counts = dict(summary_df.select("lookback", "row_count").collect())
    assert (counts["OneWeek"], counts["TwoWeeks"], counts["SinceRecordsBegan"]) == (
        2,
        3,
        3,
    )


def test_cancellation_rate_requires_both_cancelled_and_non_cancelled_departures(
    tallies,
):
    flags_by_service = {
        "Urban 2n": ["False", None],
        "Urban 5p": ["True"],
        "Rapid R1": ["True", "False", "False", "true"],
    }
    rows = [
        departure(NOON, service_name=name, is_cancelled=flag)
        for name in flags_by_service
        for flag in flags_by_service[name]
    ]
    mart_df = (
        cancellation_stats(tallies(rows), LINE)
        .filter(WHOLE_HISTORY_FILTER)
        .drop("lookback")
    )
    assert_same_rows(
        mart_df, [("2", None, 1, None), ("5", 1, None, None), ("R", 1, 2, 33.3)]
    )


def test_route_table_rounds_mart_percentage_to_integer(spark, tallies):
    # Double rounding: 1 in 67 is 1.49%, which the mart stores as 1.5 and the table then rounds to 2.
    rows = [
        departure("2025-03-25 12:00", is_cancelled=flag)
        for flag in ["True"] + ["False"] * 66
    ]
    line_names_df = frame(
        spark,
        "line_names",
        [{"line": "2", "descriptive_name": "Vale", "colour": "#000000"}],
    )
    line_row = build_line_table(
        compute_route_metrics(tallies(rows), LINE), line_names_df
    ).first()
    assert (line_row.cancel_perc_two_weeks, line_row.count_two_weeks) == (2, 67)
    assert (
        line_row.cancel_perc_one_week,
        line_row.perc_lte5_one_week,
        line_row.count_one_week,
    ) == (0, 0, None)


def test_stop_marker_sorts_names_alphabetically_and_routes_numerically(spark, tallies):
    rows = [
        departure(NOON, service_name=name)
        for name in ("Urban 10a", "Urban 1a", "Rapid G1", "Urban 01a", "Tram")
    ]
    listings = [
        {"origin_id": 1, "stop_name": "B", "latitude": 51.0, "longitude": None},
        {"origin_id": 1, "stop_name": "A", "latitude": 52.0, "longitude": float("nan")},
    ]
    marker = build_stop_markers(
        tallies(rows), frame(spark, "stop_listings", listings)
    ).first()
    assert (marker.stop_names, marker.routes) == ("A<br>B", "1a G1 10a")
    assert (marker.latitude_mean, marker.longitude_mean) == (51.5, None)
