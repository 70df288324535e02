"""Infer the weekly timetable from the history and find regular departures that were not recorded.

A *slot* is a combination of stop, service, destination, planned time and day of week. It is expected
weekly between its first and last recorded dates, so a discontinued departure is not reported as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.operators.lookup import LookupTable
from stopclock.operators.timetable import with_date, with_minute_of_day
from stopclock.sources.schemas import make_uniform_schema
from stopclock.workspace import materialize

MIN_SEEN_DAYS = 3

_SLOT_SCHEMA = {
    "origin_id": "bigint",
    **make_uniform_schema(
        "string", "service_name", "destination_name", "planned_departure_time"
    ),
    "day_of_week": "int",
}
TIMETABLE_SCHEMA = {
    **_SLOT_SCHEMA,
    **make_uniform_schema("date", "first_date", "last_date"),
    **make_uniform_schema("int", "due_days", "seen_days"),
    "query_groups": "array<string>",
    "unseen_dates": "array<date>",
}
_ROUTE_DAY_KEY = ["service_name", "destination_name", "planned_date"]


def infer_regular_slots(departures: DataFrame) -> DataFrame:
    """Return the slots recorded on at least three days and on more than half of their expected dates.

    Cancelled departures count as recorded. Each slot collects at most one date per week, regardless of row count.
    """
    valid_departures = _filter_valid_planned_times(departures).withColumn(
        "day_of_week", F.weekday("planned_date")
    )
    slots = valid_departures.groupBy(*_SLOT_SCHEMA).agg(
        F.collect_set("planned_date").alias("dates"),
        F.collect_set("lines_query_group").alias("query_groups"),
    )
    first_date = F.array_min("dates")
    last_date = F.array_max("dates")
    due_days = (F.datediff(last_date, first_date) / 7 + 1).cast("int")
    slot_stats = slots.withColumns(
        {
            "first_date": first_date,
            "last_date": last_date,
            "due_days": due_days,
            "seen_days": F.size("dates"),
        }
    )
    week_offsets = F.sequence(F.lit(0), F.col("due_days") - 1)
    expected_dates = F.transform(
        week_offsets, lambda week: F.date_add("first_date", 7 * week)
    )
    regular_slots = slot_stats.filter(
        f"seen_days >= {MIN_SEEN_DAYS} AND 2 * seen_days > due_days"
    )
    return regular_slots.withColumn(
        "unseen_dates", F.array_except(expected_dates, "dates")
    ).select(*TIMETABLE_SCHEMA)


def find_unrecorded_departures(
    timetable: DataFrame, departures: DataFrame
) -> DataFrame:
    """Return one row per regular slot and expected date with no record, with the likely ``cause``.

    The cause is ``not_collected`` if none of the slot's query groups has rows that day,
    ``route_absent`` if its service has no rows for its destination, and ``departure_absent`` otherwise.
    """
    route_days = materialize(
        _filter_valid_planned_times(departures)
        .select(*_ROUTE_DAY_KEY, "lines_query_group")
        .distinct()
    )
    groups_by_date = route_days.groupBy("planned_date").agg(
        F.collect_set("lines_query_group").alias("collecting")
    )
    missing = timetable.withColumn("planned_date", F.explode("unseen_dates"))
    missing = LookupTable.of_computed(groups_by_date, ["planned_date"]).join(
        missing, "left"
    )
    is_collected = F.arrays_overlap("query_groups", "collecting").eqNullSafe(True)
    cause = (
        F.when(~is_collected, "not_collected")
        .when(~F.col("route_seen"), "route_absent")
        .otherwise("departure_absent")
    )
    flagged = (
        LookupTable.of_keys(route_days, _ROUTE_DAY_KEY)
        .flagged(missing, "route_seen")
        .withColumn("cause", cause)
    )
    return flagged.select(
        "origin_id",
        *_ROUTE_DAY_KEY,
        "planned_departure_time",
        "due_days",
        "seen_days",
        "cause",
    )


def _filter_valid_planned_times(departures: DataFrame) -> DataFrame:
    with_planned_date = with_date(departures, "planned_departure_date", "planned_date")
    with_planned_minute = with_minute_of_day(
        with_planned_date, "planned_departure_time", "planned_minute"
    )
    return with_planned_minute.filter(
        "planned_date IS NOT NULL AND planned_minute IS NOT NULL"
    )
