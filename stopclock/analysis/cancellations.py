"""Passenger wait times caused by cancellations, which the delay metrics exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.moments import MINUTES_PER_DAY, moment_to_timestamp
from stopclock.functions.numbers import floor_to
from stopclock.functions.services import is_running
from stopclock.operators.ranking import first_per_key
from stopclock.operators.timetable import filter_service_hours

_DEPARTURE_KEY_COLUMNS = [
    "origin_id",
    "service_name",
    "destination_name",
    "planned_moment",
]
_DIRECTION_DAY_KEY = ["origin_id", "destination_name", "day"]


def compute_cancellation_waits(departures: DataFrame) -> DataFrame:
    """Return each cancelled departure with the wait for the next bus from the same stop to the same destination.

    Status comes from a departure's latest polls: it is cancelled if any of them flags it, and otherwise departed
    at their latest estimate, or on schedule if there is none. Any service scheduled for the same date can be the
    next bus, including a delayed earlier one. ``next_left_at`` and ``wait_minutes`` are null if no bus followed.

    Non-cancelled departures are first deduplicated by minute, so each (stop, destination, day) window
    partition stays small regardless of the stop's row count.
    """
    polls = filter_service_hours(departures).withColumn(
        "ran", is_running(F.col("is_cancelled"))
    )
    dedup_order = [F.desc("query_date_unix"), "ran", F.desc_nulls_last("actual_moment")]
    latest_polls = first_per_key(polls, _DEPARTURE_KEY_COLUMNS, dedup_order)
    events = latest_polls.select(
        "origin_id",
        "destination_name",
        floor_to(F.col("planned_moment"), MINUTES_PER_DAY).alias("day"),
        "ran",
        F.expr("if(ran, NULL, service_name) AS service_name"),
        F.expr(
            "if(ran, coalesce(actual_moment, planned_moment), planned_moment) AS moment"
        ),
    ).distinct()
    lookahead_window = Window.partitionBy(*_DIRECTION_DAY_KEY).orderBy(F.desc("moment"))
    with_next_bus = events.withColumn(
        "next_left", F.min(F.when(F.col("ran"), F.col("moment"))).over(lookahead_window)
    )
    return with_next_bus.filter("NOT ran").select(
        "origin_id",
        "service_name",
        "destination_name",
        moment_to_timestamp(F.col("moment")).alias("planned_at"),
        moment_to_timestamp(F.col("next_left")).alias("next_left_at"),
        (F.col("next_left") - F.col("moment")).alias("wait_minutes"),
    )
