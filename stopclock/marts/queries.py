"""Standalone mart queries, computed from a directory of input tables as of a wall-clock time.

If ``root`` is set, a query reads that warehouse's live history instead of the ``departures`` table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopclock.inputs import read_history_tallies, read_departures
from stopclock.marts.delays import delay_stats, trimmed_means
from stopclock.marts.enrichment import enrich_with_derived_columns
from stopclock.marts.headlines import compute_kpis, compute_network_kpis
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.marts.punctuality import (
    cancellation_stats,
    on_time_counts,
    on_time_percentages,
)
from stopclock.marts.stops import build_stop_markers, with_colours, with_tooltip
from stopclock.marts.tallies import (
    DATE,
    DAY_OF_WEEK,
    DAY_TYPE,
    HALF_HOUR,
    LINE,
    LINE_AND_NETWORK,
    QUARTER_HOUR,
    SERVICE,
)
from stopclock.sources.tables import read_table


def enrich_departures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the typed analysis table of departures with their delay, calendar columns, service and line."""
    return enrich_with_derived_columns(read_departures(spark, data_dir, root))


def delay_stats_by_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return delay statistics per day, with a 7-day rolling mean."""
    return delay_stats(read_history_tallies(spark, data_dir, as_of, root), DATE)


def delay_stats_by_day_of_week(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return delay statistics per day of the week (Monday is 0)."""
    return delay_stats(read_history_tallies(spark, data_dir, as_of, root), DAY_OF_WEEK)


def delay_stats_by_half_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return delay statistics per 30-minute time bucket and day type (weekday or weekend)."""
    return delay_stats(
        read_history_tallies(spark, data_dir, as_of, root), HALF_HOUR, DAY_TYPE
    )


def delay_stats_by_quarter_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return delay statistics per 15-minute time bucket and day type (weekday or weekend)."""
    return delay_stats(
        read_history_tallies(spark, data_dir, as_of, root), QUARTER_HOUR, DAY_TYPE
    )


def delay_stats_by_line(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the mean, min, max and percentiles of delay per line."""
    return delay_stats(read_history_tallies(spark, data_dir, as_of, root), LINE)


def delay_stats_by_service(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the mean, min, max and percentiles of delay per service."""
    return delay_stats(read_history_tallies(spark, data_dir, as_of, root), SERVICE)


def delay_stats_by_line_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return delay statistics per line and day, with each line's 7-day rolling mean."""
    return delay_stats(read_history_tallies(spark, data_dir, as_of, root), LINE, DATE)


def delay_stats_by_line_day_of_week(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return delay statistics per line and day of the week."""
    return delay_stats(
        read_history_tallies(spark, data_dir, as_of, root), LINE, DAY_OF_WEEK
    )


def delay_stats_by_line_half_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return delay statistics per line, 30-minute time bucket and day type (weekday or weekend)."""
    return delay_stats(
        read_history_tallies(spark, data_dir, as_of, root), LINE, HALF_HOUR, DAY_TYPE
    )


def trimmed_mean_delays(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the mean delay per line, along with four trimmed means that exclude outliers."""
    return trimmed_means(read_history_tallies(spark, data_dir, as_of, root), LINE)


def on_time_by_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return daily on-time percentages at thresholds of 2 to 15 minutes, with 7-day rolling shares."""
    return on_time_percentages(read_history_tallies(spark, data_dir, as_of, root), DATE)


def on_time_by_line_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return daily on-time percentages per line at thresholds of 2 to 15 minutes, with 7-day rolling shares."""
    return on_time_percentages(
        read_history_tallies(spark, data_dir, as_of, root), LINE, DATE
    )


def on_time_by_line(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return on-time percentages per line at thresholds of 2 to 15 minutes."""
    return on_time_percentages(read_history_tallies(spark, data_dir, as_of, root), LINE)


def on_time_by_service(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return on-time percentages per service at thresholds of 2 to 15 minutes."""
    return on_time_percentages(
        read_history_tallies(spark, data_dir, as_of, root), SERVICE
    )


def on_time_counts_by_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the daily counts and delay totals underlying the percentages. These are additive over any period."""
    return on_time_counts(read_history_tallies(spark, data_dir, as_of, root), DATE)


def cancellations_by_line(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return cancelled and non-cancelled counts and the cancellation percentage per line."""
    return cancellation_stats(read_history_tallies(spark, data_dir, as_of, root), LINE)


def cancellations_by_service(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return cancelled and non-cancelled counts and the cancellation percentage per service."""
    return cancellation_stats(
        read_history_tallies(spark, data_dir, as_of, root), SERVICE
    )


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return network-wide KPIs, one row per lookback."""
    return compute_network_kpis(read_history_tallies(spark, data_dir, as_of, root))


def kpi_by_line(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return KPIs per line and for the whole network."""
    return compute_kpis(
        read_history_tallies(spark, data_dir, as_of, root), LINE_AND_NETWORK
    )


def stop_map(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return one map marker per stop, with coordinates, names, routes, departure count and mean delay."""
    return build_stop_markers(
        read_history_tallies(spark, data_dir, as_of, root),
        read_table(spark, data_dir, "stop_listings"),
    )


def stop_map_by_line(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return map markers per line, counting only that line's departures."""
    measures_df = read_history_tallies(spark, data_dir, as_of, root)
    return build_stop_markers(
        measures_df, read_table(spark, data_dir, "stop_listings"), LINE
    )


def stop_tooltips(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the tooltip text for each map marker."""
    return with_tooltip(stop_map(spark, data_dir, as_of, root)).select(
        "lookback", "origin_id", "tooltip_text"
    )


def stop_marker_colours(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return each map marker's colour on both colour scales."""
    return with_colours(
        stop_map(spark, data_dir, as_of, root).select(
            "lookback", "origin_id", "mean_delay"
        )
    )
