"""Reconstruct journeys by linking one bus's departures at successive stops.

The feed has no vehicle or trip ids, and the next departure at the next stop is often a different
bus, because a leg can take longer than the headway. Instead, each stop's scheduled running time
from the start of its route is estimated from the timetable. Subtracting it from a departure gives
an implied start time, and departures with matching start times form a journey. A missing
observation therefore leaves a gap in its own journey without shifting the others.

Leg durations are estimated from aggregates per stop and minute of the week, whose size does not grow
with the history. Linking is partitioned by route and day, with at most one row per stop and minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.collection.compaction import latest_first_order
from stopclock.functions.evaluation import all_not_null
from stopclock.functions.moments import MINUTES_PER_DAY, moment_to_timestamp
from stopclock.functions.services import is_running
from stopclock.operators.layout import union_by_name, estimate_task_count
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import first_per_key
from stopclock.operators.timetable import filter_service_hours
from stopclock.session import small_tasks
from stopclock.sources.schemas import SERVICE_STOP_KEY
from stopclock.workspace import materialize

# Tolerance around a leg's typical duration, since timetables allow more running time at some hours.
RUNNING_TIME_DRIFT_MINUTES = 2

_SERVICE_STOP_DESTINATION_KEY = (*SERVICE_STOP_KEY, "destination_name")
_ROUTE_STOP_KEY = ("route_id", "stop_seq")
_JOURNEY_KEY = ("route_id", "start_day", "start_moment")


def journey_calls(departures: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Return the latest record for each departure, with its journey and the delay change since the previous stop.

    ``journey_id`` combines the route and the journey's start time. It is null for departures that
    cannot be matched to exactly one route. Cancelled departures have a null delay.
    """
    num_tasks = estimate_task_count(departures.sparkSession, departures.count())
    has_route = all_not_null(*_ROUTE_STOP_KEY)
    with small_tasks(departures.sparkSession):
        calls = materialize(_build_stop_calls(departures, route_stops, num_tasks))
        running_times = LookupTable.of_computed(
            _estimate_running_times(calls.filter(has_route)), _ROUTE_STOP_KEY
        )
    journey_window = Window.partitionBy(*_JOURNEY_KEY)
    ordered_window = journey_window.orderBy("stop_seq")
    previous_delay = F.last("delay_minutes", ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    linked_calls = _assign_journeys(running_times.join(calls), num_tasks).withColumns(
        {
            "call_no": F.row_number().over(ordered_window),
            "journey_calls": F.count("*").over(journey_window),
            "delay_change": F.col("delay_minutes") - previous_delay,
        }
    )
    return union_by_name([linked_calls, calls.filter(~has_route)]).select(
        F.expr("route_id || '/' || start_moment AS journey_id"),
        "route_id",
        moment_to_timestamp(F.col("start_moment")).alias("journey_start"),
        "call_no",
        "journey_calls",
        "stop_seq",
        *_SERVICE_STOP_DESTINATION_KEY,
        moment_to_timestamp(F.col("planned_moment")).alias("planned_at"),
        "cancelled",
        "delay_minutes",
        "delay_change",
    )


def _build_stop_calls(
    departures: DataFrame, route_stops: DataFrame, num_tasks: int
) -> DataFrame:
    """Deduplicate departures and add their route position, if any. Matched rows ignore destination spelling.

    The position table grows with the network, and joining it would shuffle the departures again. It is
    instead unioned with them and propagated over a window, with each stop partitioned by weekday.
    """
    not_cancelled = is_running(F.col("is_cancelled"))
    weekdays = F.sequence(F.lit(0), F.lit(6))
    polls = filter_service_hours(departures).select(
        *_SERVICE_STOP_DESTINATION_KEY,
        F.weekday("planned_date").alias("weekday"),
        "planned_moment",
        "query_date_unix",
        (~not_cancelled).alias("cancelled"),
        F.when(not_cancelled, F.col("delay_minutes")).alias("delay_minutes"),
    )
    positions = _resolve_route_positions(departures, route_stops).filter(
        all_not_null(*_SERVICE_STOP_DESTINATION_KEY)
    )
    combined = union_by_name(
        [
            polls,
            positions.select(
                *_SERVICE_STOP_DESTINATION_KEY,
                *_ROUTE_STOP_KEY,
                F.explode(weekdays).alias("weekday"),
            ),
        ]
    )
    destination_window = Window.partitionBy(
        "origin_id", "weekday", "service_name", "destination_name"
    )
    position_columns = {
        column: F.max(column).over(destination_window) for column in _ROUTE_STOP_KEY
    }
    with_positions = combined.repartition(
        num_tasks, *SERVICE_STOP_KEY, "weekday"
    ).withColumns(position_columns)
    unmatched_destination = F.when(
        F.col("route_id").isNull(), F.col("destination_name")
    )
    enriched_polls = with_positions.filter("planned_moment IS NOT NULL").withColumn(
        "unplaced_as", unmatched_destination
    )
    dedup_key = [
        *SERVICE_STOP_KEY,
        "weekday",
        "planned_moment",
        "route_id",
        "unplaced_as",
    ]
    deduped = first_per_key(
        enriched_polls,
        dedup_key,
        latest_first_order("cancelled", "delay_minutes", "destination_name"),
    )
    calls = deduped.select(
        *_ROUTE_STOP_KEY,
        *_SERVICE_STOP_DESTINATION_KEY,
        "planned_moment",
        "cancelled",
        "delay_minutes",
    )
    # Sorting by stop improves compression in files and shuffles.
    return calls.sortWithinPartitions("origin_id", "route_id", "planned_moment")


def _resolve_route_positions(
    departures: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Map each (service, stop, destination) to a route and stop sequence number.

    A stop listed by only one of a service's routes maps to that route. Shared stops, such as the hub,
    are resolved by matching the destination against those observed at each route's unshared stops.
    """
    destinations = materialize(
        departures.select(*_SERVICE_STOP_DESTINATION_KEY).distinct()
    )
    destinations = destinations.withColumn(
        "heading", F.upper(F.replace("destination_name", F.lit(" ")))
    )
    unshared_stops = LookupTable.of_computed(
        _find_unambiguous_positions(route_stops, SERVICE_STOP_KEY), SERVICE_STOP_KEY
    )
    matched = unshared_stops.join(destinations)
    stops_with_headings = route_stops.join(
        matched.select("route_id", "heading").distinct(), "route_id"
    )
    join_key = [*SERVICE_STOP_KEY, "heading"]
    return matched.unionByName(
        unshared_stops.unmatched(destinations).join(
            _find_unambiguous_positions(stops_with_headings, join_key), join_key
        )
    )


def _find_unambiguous_positions(
    route_stops: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the route and position of each key with exactly one route, using the first position on loop routes."""
    positions = route_stops.groupBy(*keys).agg(
        F.min("route_id").alias("route_id"),
        F.max("route_id").alias("other_route"),
        F.min("stop_seq").alias("stop_seq"),
    )
    return positions.filter("route_id = other_route").drop("other_route")


def _estimate_running_times(calls: DataFrame) -> DataFrame:
    """Estimate each stop's typical scheduled minutes from the route start as a cumulative sum of leg durations."""
    scores = materialize(_score_leg_durations(calls))
    score_order = [F.desc("votes"), "minutes"]
    # A rarely observed stop falls within a later stop's leg. Cap its duration at that leg's and avoid double counting.
    leg_window = Window.partitionBy("route_id", "from_seq").orderBy(F.desc("stop_seq"))
    limits = first_per_key(scores, _ROUTE_STOP_KEY, score_order).select(
        *_ROUTE_STOP_KEY, F.min("minutes").over(leg_window).alias("limit")
    )
    legs = first_per_key(
        scores.join(limits, list(_ROUTE_STOP_KEY)),
        _ROUTE_STOP_KEY,
        [F.col("minutes") > F.col("limit"), *score_order],
    )
    route_window = Window.partitionBy("route_id").orderBy("stop_seq")
    later_stops_window = (
        Window.partitionBy("route_id")
        .orderBy(F.desc("stop_seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted_minutes = F.when(
        F.min("from_seq").over(later_stops_window) < F.col("stop_seq"), 0
    ).otherwise(F.col("minutes"))
    running_time = (
        F.sum("counted").over(route_window) - F.col("counted") + F.col("minutes")
    )
    return legs.withColumn("counted", counted_minutes).select(
        *_ROUTE_STOP_KEY, running_time.alias("running_time")
    )


def _score_leg_durations(calls: DataFrame) -> DataFrame:
    """Score every candidate duration (``minutes``) of the leg from stop ``from_seq``, with no upper bound.

    The two stops' weekly profiles are cross-correlated, and calls that align at a given lag count as votes.
    On a regular timetable several lags fit equally well, so votes are weighted by delay similarity.
    """
    day = F.floor(F.col("planned_moment") / MINUTES_PER_DAY)
    dated_calls = calls.withColumns(
        {"day": day, "minute": F.col("planned_moment") - day * MINUTES_PER_DAY}
    )
    profiles = dated_calls.groupBy(
        *_ROUTE_STOP_KEY, F.pmod("day", F.lit(7)).alias("weekday"), "minute"
    ).agg(F.count("*").alias("calls"), F.avg("delay_minutes").alias("delay"))
    from_profiles = profiles.toDF(
        "route_id", "from_seq", "weekday", "from_minute", "from_calls", "from_delay"
    )
    pairs = profiles.join(
        _infer_previous_stops(dated_calls), list(_ROUTE_STOP_KEY)
    ).join(from_profiles, ["route_id", "from_seq", "weekday"], "left")

    leg_minutes = F.col("minute") - F.col("from_minute")
    match_count = F.least("calls", "from_calls")
    # Scale by sqrt(n), since the standard error of a mean delay shrinks with the square root of the number of days.
    similarity = 1 / (
        1 + F.abs(F.col("delay") - F.col("from_delay")) * F.sqrt(match_count)
    )
    # Integer scores make the sum independent of row order. A stop with no preceding call gets a 0-minute leg.
    score = F.when(
        leg_minutes >= 0, match_count * F.coalesce(F.ceil(100 * similarity), F.lit(1))
    ).otherwise(0)
    by_duration = pairs.groupBy(
        *_ROUTE_STOP_KEY, "from_seq", F.greatest(leg_minutes, F.lit(0)).alias("minutes")
    )
    return by_duration.agg(F.sum(score).alias("votes"))


def _infer_previous_stops(dated_calls: DataFrame) -> DataFrame:
    """Return ``from_seq`` for each route stop: the observed stop that precedes it on the most days, if any."""
    route_day_window = Window.partitionBy("route_id", "day").orderBy("stop_seq")
    # Shuffle each stop's days as a single array. A route has at most stops * days rows.
    days_per_stop = (
        dated_calls.groupBy(*_ROUTE_STOP_KEY)
        .agg(F.collect_set(F.col("day").cast("int")).alias("days"))
        .repartition("route_id")
    )
    stop_days = days_per_stop.select(
        *_ROUTE_STOP_KEY, F.explode("days").alias("day")
    ).withColumn("from_seq", F.lag("stop_seq").over(route_day_window))
    day_counts = stop_days.groupBy(*_ROUTE_STOP_KEY, "from_seq").count()
    return first_per_key(
        day_counts, _ROUTE_STOP_KEY, [F.isnull("from_seq"), F.desc("count"), "from_seq"]
    ).drop("count")


def _assign_journeys(calls: DataFrame, num_tasks: int) -> DataFrame:
    """Add ``start_moment``, the start time shared by all calls of one journey.

    Calls are sessionized by gaps in their implied start times. A session that contains the same stop
    twice covers several closely spaced buses, so its calls are grouped by exact start time instead.
    """
    implied_start = F.col("planned_moment") - F.col("running_time")
    route_day_window = Window.partitionBy("route_id", "start_day").orderBy("implied")
    is_new_session = (
        F.col("implied") - F.lag("implied").over(route_day_window)
        > RUNNING_TIME_DRIFT_MINUTES
    )
    session_window = Window.partitionBy("route_id", "start_day", "bunch")
    return (
        calls.withColumns(
            {
                "implied": implied_start,
                "start_day": F.floor(implied_start / MINUTES_PER_DAY),
            }
        )
        .repartitionByRange(num_tasks, "route_id", "start_day")
        .withColumn("apart", is_new_session)
        .withColumn("bunch", F.count_if("apart").over(route_day_window))
        .withColumn(
            "calls_again",
            F.col("stop_seq")
            == F.lag("stop_seq").over(session_window.orderBy("stop_seq")),
        )
        .withColumn("several_buses", F.bool_or("calls_again").over(session_window))
        .withColumn(
            "first_implied", F.min_by("implied", "stop_seq").over(session_window)
        )
        .withColumn("start_moment", F.expr("if(several_buses, implied, first_implied)"))
    )
