"""Standalone dashboard queries for the network and every line, computed from a directory of input tables.

If ``root`` is given, a query reads that warehouse's live history instead of the ``departures`` table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopclock.dashboard.charts import (
    mean_by_date_frame,
    on_time_axis_floor,
    on_time_frame,
    build_time_of_day_frame,
)
from stopclock.dashboard.summaries import (
    headline_box,
    build_line_table,
    compute_route_metrics,
    build_service_table,
)
from stopclock.inputs import read_history_tallies
from stopclock.marts.delays import delay_stats
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.marts.punctuality import on_time_percentages
from stopclock.marts.queries import kpi_by_line
from stopclock.marts.tallies import (
    DATE,
    DAY_TYPE,
    HALF_HOUR,
    LINE,
    LINE_AND_NETWORK,
    SERVICE,
)
from stopclock.sources.tables import read_table


def kpi_display(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the rounded and formatted headline KPIs for every page."""
    return headline_box(kpi_by_line(spark, data_dir, as_of, root))


def route_summary_by_line(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return one wide row per named line with delay, volume, punctuality and cancellations by lookback."""
    metrics = compute_route_metrics(
        read_history_tallies(spark, data_dir, as_of, root), LINE
    )
    return build_line_table(metrics, read_table(spark, data_dir, "line_names"))


def route_summary_by_service(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return one wide row per tracked service with delay, volume, punctuality and cancellations by lookback."""
    metrics = compute_route_metrics(
        read_history_tallies(spark, data_dir, as_of, root), SERVICE
    )
    return build_service_table(metrics, read_table(spark, data_dir, "tracked_services"))


def time_of_day_chart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the mean delay per half hour from 07:00 to 23:00, split into weekdays and weekends."""
    aggregates = read_history_tallies(spark, data_dir, as_of, root)
    return build_time_of_day_frame(
        delay_stats(aggregates, LINE_AND_NETWORK, HALF_HOUR, DAY_TYPE)
    )


def mean_by_date_chart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the daily mean delay and its seven-day rolling average for each lookback."""
    aggregates = read_history_tallies(spark, data_dir, as_of, root)
    return mean_by_date_frame(
        delay_stats(aggregates, LINE_AND_NETWORK, DATE), as_of.date()
    )


def on_time_chart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return daily and seven-day rolling percentages within 3, 7 and 15 minutes, as labelled series."""
    aggregates = read_history_tallies(spark, data_dir, as_of, root)
    return on_time_frame(
        on_time_percentages(aggregates, LINE_AND_NETWORK, DATE), as_of.date()
    )


def on_time_chart_floor(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the y-axis minimum of each on-time chart."""
    aggregates = read_history_tallies(spark, data_dir, as_of, root)
    return on_time_axis_floor(
        on_time_percentages(aggregates, LINE_AND_NETWORK, DATE), as_of.date()
    )
