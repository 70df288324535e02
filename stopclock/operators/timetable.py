"""Strict parsing of the feed's date and time strings, optimized for large tables.

The same few thousand strings recur across all rows, so they are joined to two generated lookup
tables instead of being parsed, which makes a typical mart about twice as fast. Both tables have a
fixed size and are broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.moments import (
    FEED_DATE_FORMAT,
    MINUTES_PER_DAY,
    parse_feed_date,
)

# Departures planned before 05:00 are out of scope because the service day has not started.
SERVICE_DAY_START_MINUTE = 5 * 60

# Delays beyond this many minutes, early or late, are more likely a wrong date than a real delay.
MAX_PLAUSIBLE_DELAY_MINUTES = 120

# Range of the date lookup table. Dates outside it fall back to parsing, with the same result.
_CALENDAR_START = date(2020, 1, 1)
_CALENDAR_DAYS = 4096


def with_date(df: DataFrame, text_col: str, date_col: str) -> DataFrame:
    """Add ``date_col`` by parsing ``text_col`` as ``dd/MM/yyyy``; null if it cannot be parsed."""
    date_expr = f"DATE '{_CALENDAR_START}' + int(id)"
    date_lookup_df = df.sparkSession.range(_CALENDAR_DAYS, numPartitions=1).selectExpr(
        f"date_format({date_expr}, '{FEED_DATE_FORMAT}') AS {text_col}",
        f"{date_expr} AS {date_col}",
    )
    joined_df = df.drop(date_col).join(F.broadcast(date_lookup_df), text_col, "left")
    return joined_df.withColumn(
        date_col, F.coalesce(date_col, parse_feed_date(text_col))
    )


def with_minute_of_day(df: DataFrame, text_col: str, minute_col: str) -> DataFrame:
    """Add ``minute_col``, the minute of day, by parsing ``text_col`` as ``HH:mm``; null if it cannot be parsed."""
    time_lookup_df = df.sparkSession.range(MINUTES_PER_DAY, numPartitions=1).selectExpr(
        f"lpad(id DIV 60, 2, '0') || ':' || lpad(id % 60, 2, '0') AS {text_col}",
        f"int(id) AS {minute_col}",
    )
    return df.drop(minute_col).join(F.broadcast(time_lookup_df), text_col, "left")


def with_service_date(df: DataFrame) -> DataFrame:
    """Add ``service_date``, the parsed planned date by which departures are partitioned."""
    return with_date(df, "planned_departure_date", "service_date")


def with_delay(df: DataFrame) -> DataFrame:
    """Add the planned and actual departure times and the delay; each is null if its input cannot be parsed.

    The new columns are ``planned_date``, ``planned_minute`` (of the day), ``planned_moment``,
    ``actual_moment`` and ``delay_minutes``, which is negative for an early departure.
    """
    df = with_date(df, "planned_departure_date", "planned_date")
    df = with_minute_of_day(df, "planned_departure_time", "planned_minute")
    df = with_minute_of_day(df, "actual_departure_time", "_actual_minute")
    is_same_day = F.expr("actual_departure_date = planned_departure_date")
    actual_date = F.when(is_same_day, F.col("planned_date")).otherwise(
        parse_feed_date("actual_departure_date")
    )
    parsed_df = df.withColumn("_actual_date", actual_date).selectExpr(
        "* EXCEPT (_actual_date, _actual_minute)",
        f"bigint(unix_date(planned_date)) * {MINUTES_PER_DAY} + planned_minute AS planned_moment",
        f"bigint(unix_date(_actual_date)) * {MINUTES_PER_DAY} + _actual_minute AS actual_moment",
    )
    return parsed_df.selectExpr("*", "actual_moment - planned_moment AS delay_minutes")


def filter_service_hours(departures_df: DataFrame) -> DataFrame:
    """Keep departures with a valid planned date and a time of 05:00 or later, adding :func:`with_delay`'s columns."""
    return with_delay(departures_df).filter(
        f"planned_date IS NOT NULL AND planned_minute >= {SERVICE_DAY_START_MINUTE}"
    )
