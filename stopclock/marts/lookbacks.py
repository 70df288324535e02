"""The five nested lookback periods that every mart reports on.

To avoid duplicating a departure for each period, it is assigned a ``recency``: the number of
periods that contain it. Rows are aggregated by recency, and only the aggregates are exploded.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.moments import datetime_to_moment
from stopclock.operators.layout import create_values_df
from stopclock.operators.timetable import SERVICE_DAY_START_MINUTE

# Default wall-clock reference time for the lookback periods.
DEFAULT_AS_OF = datetime(2025, 4, 3, 4, 30)


@dataclass(frozen=True)
class Lookback:
    """A lookback period with its row label, column name suffix and duration (``None`` if unbounded)."""

    label: str
    suffix: str
    span: timedelta | None


# Lookback periods, longest first. The labels are the ones the dashboard expects.
FULL_HISTORY = Lookback("SinceRecordsBegan", "since_records_began", None)
RECENT_LOOKBACKS = (
    Lookback("TwelveWeeks", "twelve_weeks", timedelta(weeks=12)),
    Lookback("FourWeeks", "four_weeks", timedelta(weeks=4)),
    Lookback("TwoWeeks", "two_weeks", timedelta(weeks=2)),
    Lookback("OneWeek", "one_week", timedelta(weeks=1)),
)
LOOKBACKS = (FULL_HISTORY, *RECENT_LOOKBACKS)
LOOKBACK_LABELS = [lookback.label for lookback in LOOKBACKS]


def timestamp_recency(moment_column: str, as_of: datetime) -> Column:
    """Compute recency for marts, where a period includes departures planned strictly after its start."""
    return _recency_level(
        f"{moment_column} > {datetime_to_moment(as_of - lookback.span)}"
        for lookback in RECENT_LOOKBACKS
    )


def date_recency(date_column: str, today: date) -> Column:
    """Compute recency for charts, where a period covers whole days and includes its start date."""
    return _recency_level(
        f"{date_column} >= DATE '{today - lookback.span}'"
        for lookback in RECENT_LOOKBACKS
    )


def service_day_recency(date_column: str, as_of: datetime) -> Column:
    """Compute the mart recency shared by all of a day's departures, for use on daily summaries."""
    if get_partial_boundary_days(as_of):
        raise ValueError(
            "A day's summary cannot be cut in two: look back from before the service day starts."
        )
    return date_recency(date_column, as_of.date())


def get_partial_boundary_days(as_of: datetime) -> list[date]:
    """Return the dates on which a period starts during service hours. Empty if ``as_of`` is before service starts."""
    in_service_hours = as_of.hour * 60 + as_of.minute >= SERVICE_DAY_START_MINUTE
    return [
        as_of.date() - lookback.span
        for lookback in RECENT_LOOKBACKS
        if in_service_hours
    ]


def each_lookback(recency: Column) -> Column:
    """Explode a recency into one row per matching lookback label."""
    return F.explode(F.slice(F.lit(LOOKBACK_LABELS), 1, recency))


def create_lookbacks_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the five ``lookback`` labels, for reports that include empty periods."""
    return create_values_df(spark, "lookback", LOOKBACK_LABELS)


def _recency_level(conditions: Iterable[str]) -> Column:
    return F.expr(" + ".join(["1", *(f"int({condition})" for condition in conditions)]))
