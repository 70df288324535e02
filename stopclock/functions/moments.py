"""Date and local time functions that are independent of the session time zone.

The feed provides local times as strings. A *moment* is a local date and time encoded as the number
of minutes since 1970-01-01 00:00 local time. Differences between moments ignore DST transitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

NETWORK_ZONE = "Europe/London"
FEED_DATE_FORMAT = "dd/MM/yyyy"
MINUTES_PER_DAY = 24 * 60

_FEED_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_feed_date(column: str) -> Column:
    """Parse a ``dd/MM/yyyy`` column as a date, returning null for other formats or invalid dates."""
    iso_date_sql = f"concat_ws('-', substr({column}, 7, 4), substr({column}, 4, 2), substr({column}, 1, 2))"
    return F.expr(
        f"if({column} RLIKE r'{_FEED_DATE_PATTERN}', try_cast({iso_date_sql} AS date), NULL)"
    )


def format_feed_date(date: Column) -> Column:
    """Format a date in the feed's ``dd/MM/yyyy`` format."""
    return F.date_format(date, FEED_DATE_FORMAT)


def folder_day_to_feed_date(folder_day: Column) -> Column:
    """Convert ``yyyyMMdd`` to ``dd/MM/yyyy``, returning null unless the input is eight bytes long."""
    date_parts = (
        folder_day.substr(7, 2),
        folder_day.substr(5, 2),
        folder_day.substr(1, 4),
    )
    return F.when(F.octet_length(folder_day) == 8, F.concat_ws("/", *date_parts))


def datetime_to_moment(local_datetime: datetime) -> int:
    """Convert a naive ``datetime`` to a moment, rounding down to the minute."""
    return (local_datetime - datetime(1970, 1, 1)) // timedelta(minutes=1)


def moment_to_timestamp(minutes: Column) -> Column:
    """Convert a moment to a timestamp without time zone."""
    return _add_to_epoch("MINUTE", minutes)


def local_timestamp(unix_seconds: Column) -> Column:
    """Convert epoch seconds to a local timestamp in the network's time zone, accounting for DST."""
    # Unlike convert_timezone, this resolves the time zone once instead of once per row.
    shifted_ts = F.from_utc_timestamp(F.timestamp_seconds(unix_seconds), NETWORK_ZONE)
    return _add_to_epoch("SECOND", F.unix_seconds(shifted_ts))


def read_local_time(text: Column) -> Column:
    """Parse a local ``yyyy-MM-dd HH:mm:ss`` to epoch seconds (the earlier instant if ambiguous), or null if invalid."""
    local_ts = F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    utc_ts = F.convert_timezone(F.lit(NETWORK_ZONE), F.lit("UTC"), local_ts)
    return F.timestamp_diff("SECOND", _add_to_epoch("SECOND", F.lit(0)), utc_ts)


def local_date(unix_seconds: Column) -> Column:
    """Convert epoch seconds to a date in the network's time zone."""
    return local_timestamp(unix_seconds).cast("date")


def utc_hour(unix_column: str) -> Column:
    """Extract the UTC hour of day from a column of epoch seconds."""
    return F.expr(f"int(pmod({unix_column}, 86400) DIV 3600)")


def format_time_bucket(minute_of_day: Column, bucket_minutes: int) -> Column:
    """Return the start of the ``bucket_minutes``-minute bucket containing ``minute_of_day``, as ``HH:mm:ss``."""
    labels = " ".join(
        f"{start // 60:02d}:{start % 60:02d}:00"
        for start in range(0, MINUTES_PER_DAY, bucket_minutes)
    )
    return F.get(
        F.split(F.lit(labels), " "), (minute_of_day / bucket_minutes).cast("int")
    )


def hour_of(minute_of_day: Column) -> Column:
    """Convert a minute of day to an hour of day."""
    return (minute_of_day / 60).cast("int")


def day_type(weekend: Column) -> Column:
    """Map a weekend flag to ``Weekend`` or ``Weekday``."""
    return F.when(weekend, "Weekend").otherwise("Weekday")


def _add_to_epoch(unit: str, amount: Column) -> Column:
    return F.timestamp_add(unit, amount, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
