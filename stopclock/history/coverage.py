"""Coverage checks for the history: inactive stops and missing dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.moments import parse_feed_date
from stopclock.functions.services import extract_line
from stopclock.operators.timetable import with_service_date
from stopclock.sources.schemas import SERVICE_STOP_KEY
from stopclock.workspace import materialize


def compute_stop_coverage(
    route_stops: DataFrame, history: DataFrame, active_since: date
) -> DataFrame:
    """Return the counts, date range and ``status`` for each (service, stop) pair in either table."""
    stop_stats = (
        with_service_date(history)
        .groupBy(*SERVICE_STOP_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("service_date").alias("day_count"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
    )
    whitelisted_stops = route_stops.select(
        *SERVICE_STOP_KEY, F.lit(True).alias("listed")
    ).distinct()
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("row_count") == 0, "never_seen")
        .when(F.col("last_date") >= active_since.isoformat(), "active")
        .otherwise("silent")
    )
    coverage = stop_stats.join(
        whitelisted_stops, list(SERVICE_STOP_KEY), "full"
    ).fillna(0, ["row_count", "day_count"])
    return coverage.withColumn("status", status).drop("listed")


def find_date_gaps(history: DataFrame) -> DataFrame:
    """Return each line's date ranges with no rows, between the history's first and last dates.

    ``network_gap_days`` is the number of dates in a gap on which no other line has rows either.
    """
    service_dates = history.select("service_name", "planned_departure_date").distinct()
    line = extract_line(F.col("service_name"))
    day = parse_feed_date("planned_departure_date")
    line_days = materialize(
        service_dates.select(line.alias("line"), day.alias("day")).distinct()
    ).filter("day IS NOT NULL")
    indexed_days = line_days.filter("line IS NOT NULL").join(
        _index_recorded_days(line_days), "day"
    )

    # Gaps are bounded by a line's recorded days or by the sentinel days just outside the history's date range.
    line_window = Window.partitionBy("line").orderBy("day")
    with_neighbours = indexed_days.withColumns(
        {
            "before": F.lag("mark").over(line_window),
            "after": F.lead("mark").over(line_window),
        }
    )
    preceding_interval = F.struct(
        F.coalesce("before", "opening").alias("from"), F.col("mark").alias("to")
    )
    trailing_interval = F.struct(
        F.col("mark").alias("from"), F.col("closing").alias("to")
    )
    intervals = with_neighbours.select(
        "line",
        F.inline(
            F.array(
                preceding_interval, F.when(F.col("after").isNull(), trailing_interval)
            )
        ),
    )
    gap_days = F.datediff("to.day", "from.day") - 1
    return intervals.filter(gap_days > 0).select(
        "line",
        F.date_add("from.day", 1).alias("gap_start"),
        F.date_sub("to.day", 1).alias("gap_end"),
        gap_days.alias("gap_days"),
        (gap_days - (F.col("to.day_no") - F.col("from.day_no") - 1)).alias(
            "network_gap_days"
        ),
    )


def _index_recorded_days(line_days: DataFrame) -> DataFrame:
    """Return each recorded date with its index as ``mark``, plus sentinels just outside the date range.

    The collected array is bounded by the number of calendar days, regardless of the history's row count.
    """
    calendar = line_days.agg(F.sort_array(F.collect_set("day")).alias("days"))
    return calendar.selectExpr("days", "posexplode(days) AS (day_no, day)").selectExpr(
        "day",
        "struct(day, day_no) AS mark",
        "struct(date_sub(days[0], 1) AS day, -1 AS day_no) AS opening",
        "struct(date_add(element_at(days, -1), 1) AS day, size(days) AS day_no) AS closing",
    )
