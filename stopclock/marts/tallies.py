"""Mergeable measures and the dimensions that all marts are computed from.

A measures DataFrame holds attribute columns and :data:`MEASURES`. It starts with one row per
departure, and aggregating it by a subset of attributes yields a smaller one with the same measures.
A mart therefore runs unchanged on the raw history or on any stored summary with the attributes it
needs. Delays are whole minutes, so grouping by ``delay_minutes`` gives a histogram and exact percentiles.

Every measure supports partial aggregation before the shuffle, so hot keys such as a hub stop or a
dominant line do not cause skew. Spark prunes the attributes and measures that a query does not use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once, explode_non_null
from stopclock.functions.moments import day_type, format_time_bucket
from stopclock.functions.numbers import percent, ratio
from stopclock.functions.services import extract_line, extract_service
from stopclock.marts.lookbacks import each_lookback, timestamp_recency
from stopclock.operators.timetable import (
    MAX_PLAUSIBLE_DELAY_MINUTES,
    filter_service_hours,
)

# On-time thresholds: the maximum delay in minutes (inclusive) that counts as on time.
ON_TIME_LIMITS = (2, 3, 5, 7, 10, 15)

# The ``line`` value used for network-wide totals.
NETWORK_LABEL = "All"

# Derived grouping columns. ``cancelled`` is null when the feed did not report a status.
_DERIVED_ATTRIBUTES = {
    "day_of_week": "weekday(planned_date)",
    "weekend": "weekday(planned_date) >= 5",
    "quarter_hour": "planned_minute - planned_minute % 15",
    "cancelled": "CASE is_cancelled WHEN 'True' THEN true WHEN 'False' THEN false END",
}

# Maps each measure to its per-departure SQL expression and its aggregate function.
MEASURES = {
    "row_count": ("1L", "sum"),
    "delay_count": ("if(delay_minutes IS NULL, 0L, 1L)", "sum"),
    "delay_sum": ("coalesce(delay_minutes, 0L)", "sum"),
    **{
        f"count_lte{limit}": (f"if(delay_minutes <= {limit}, 1L, 0L)", "sum")
        for limit in ON_TIME_LIMITS
    },
    "first_date": ("planned_date", "min"),
    "last_date": ("planned_date", "max"),
}
MEASURE_TYPES = {
    name: "bigint" if agg_func == "sum" else "date"
    for name, (_, agg_func) in MEASURES.items()
}


@dataclass(frozen=True)
class Dimension:
    """A grouping column and the source attribute it is derived from.

    ``label`` may map an attribute value to zero, one or several labels. It is applied after
    aggregating by attribute, so strings are parsed once per distinct value, not once per departure.
    """

    name: str
    attribute: str
    label: Callable[[Column], Column] | None = None
    sql_type: str = "string"


def explode_line_and_network(line: Column) -> Column:
    """Explode into one row for the network label and, if the line is not null, one for the line."""
    return explode_non_null(F.lit(NETWORK_LABEL), F.nullif(line, F.lit(NETWORK_LABEL)))


LOOKBACK = Dimension("lookback", "recency", each_lookback)
DATE = Dimension("planned_date", "planned_date", sql_type="date")
WEEK = Dimension(
    "week_start", "planned_date", lambda date: F.date_sub(date, F.weekday(date)), "date"
)
DAY_OF_WEEK = Dimension("day_of_week", "day_of_week", sql_type="int")
DAY_TYPE = Dimension("day_type", "weekend", day_type)
QUARTER_HOUR = Dimension(
    "time_bucket", "quarter_hour", lambda minute: format_time_bucket(minute, 15)
)
HALF_HOUR = Dimension(
    "time_bucket", "quarter_hour", lambda minute: format_time_bucket(minute, 30)
)
STOP = Dimension("origin_id", "origin_id", sql_type="bigint")
SERVICE_NAME = Dimension("service_name", "service_name")
SERVICE = Dimension(
    "service", "service_name", lambda name: explode_non_null(extract_service(name))
)
LINE = Dimension(
    "line", "service_name", lambda name: explode_non_null(extract_line(name))
)
LINE_AND_NETWORK = Dimension(
    "line", "service_name", lambda name: explode_line_and_network(extract_line(name))
)
CANCELLED = Dimension("cancelled", "cancelled", sql_type="boolean")
DELAY = Dimension("delay_minutes", "delay_minutes", sql_type="bigint")


def to_departure_measures(
    departures: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row of measures per departure in service hours. Grouping by lookback requires ``as_of``."""
    attribute_exprs = [
        f"{expr} AS {name}" for name, expr in _DERIVED_ATTRIBUTES.items()
    ]
    measure_exprs = [f"{expr} AS {name}" for name, (expr, _) in MEASURES.items()]
    measures_df = filter_service_hours(departures).selectExpr(
        "*", *attribute_exprs, *measure_exprs
    )
    return (
        measures_df
        if as_of is None
        else measures_df.withColumn(
            "recency", timestamp_recency("planned_moment", as_of)
        )
    )


def filter_with_line(departures: DataFrame) -> DataFrame:
    """Add ``line`` and drop rows where it is null, for queries that need the line at row level."""
    return departures.withColumn(
        "line", evaluate_once(extract_line(F.col("service_name")))
    ).filter("line IS NOT NULL")


def filter_non_cancelled(measures_df: DataFrame) -> DataFrame:
    """Filter to non-cancelled departures, including those with a null cancellation flag."""
    return measures_df.filter("cancelled IS NOT TRUE")


def filter_known_delays(measures_df: DataFrame) -> DataFrame:
    """Filter to non-cancelled departures with a non-null delay."""
    return filter_non_cancelled(measures_df).filter("delay_minutes IS NOT NULL")


def filter_plausible_delays(measures_df: DataFrame) -> DataFrame:
    """Filter to non-cancelled departures with a non-null delay in the plausible range."""
    return filter_non_cancelled(measures_df).filter(
        f"abs(delay_minutes) <= {MAX_PLAUSIBLE_DELAY_MINUTES}"
    )


def measure_aggregates() -> list[Column]:
    """Return the aggregate expression for each measure."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in MEASURES.items()
    ]


def aggregate_measures(measures_df: DataFrame, *attributes: Column | str) -> DataFrame:
    """Aggregate measures to one row per combination of ``attributes``."""
    return measures_df.groupBy(*attributes).agg(*measure_aggregates())


def aggregate_with_dimensions(
    measures_df: DataFrame, *dimensions: Dimension
) -> DataFrame:
    """Aggregate measures by the dimensions' source attributes, then add the dimension columns."""
    aggregated_df = aggregate_measures(
        measures_df, *dict.fromkeys(dimension.attribute for dimension in dimensions)
    )
    for dimension in dimensions:
        if dimension.label:
            aggregated_df = aggregated_df.withColumn(
                dimension.name, dimension.label(F.col(dimension.attribute))
            )
    return aggregated_df


def rollup_by_dimensions(measures_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Aggregate measures to one row per combination of ``dimensions`` present in the data."""
    aggregated_df = aggregate_with_dimensions(measures_df, *dimensions)
    return (
        aggregate_measures(aggregated_df, *names(*dimensions))
        if any(dimension.label for dimension in dimensions)
        else aggregated_df
    )


def names(*dimensions: Dimension) -> list[str]:
    """Return the column names of ``dimensions``."""
    return [dimension.name for dimension in dimensions]


def mean_delay() -> Column:
    """Return the mean of non-null delays as ``mean_delay``, or null if there are none."""
    return ratio("delay_sum", "delay_count").alias("mean_delay")


def percent_on_time(limit: int) -> Column:
    """Return the percentage of departures at most ``limit`` minutes late. The denominator includes null delays."""
    return percent(F.col(f"count_lte{limit}"), F.col("row_count")).alias(
        f"perc_lte{limit}"
    )


def sum_where(measure: str, condition: str) -> Column:
    """Sum a measure over rows matching a SQL condition, returning null if none match."""
    return F.expr(f"sum({measure}) FILTER (WHERE {condition})")
