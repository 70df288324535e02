"""Standalone entry points that run each analysis on a directory of input tables.

If ``root`` is set, a report reads that warehouse's live history instead of the ``departures`` table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopclock.analysis.cancellations import compute_cancellation_waits
from stopclock.analysis.clipping import compute_clipped_means
from stopclock.analysis.estimates import (
    compute_estimate_errors,
    build_estimate_pairs,
    build_estimate_versions,
    find_vanished_departures,
)
from stopclock.analysis.journeys import journey_calls
from stopclock.analysis.routes import (
    compute_delay_by_route_position,
    compute_punctuality_by_role,
)
from stopclock.analysis.stops import (
    cluster_stops_into_areas,
    compute_colour_scales,
    compute_excess_waits,
    rank_worst_stops,
)
from stopclock.analysis.trends import (
    find_disruptions,
    find_zero_delay_days,
    compute_weekly_rankings,
)
from stopclock.inputs import read_history_tallies, read_departures
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.sources.tables import read_table


def estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse polls into a change history of each departure's estimate and cancellation flag."""
    return build_estimate_versions(read_table(spark, data_dir, "poll_snapshots"))


def estimate_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of earlier live estimates against the final one, per service and lead time."""
    return compute_estimate_errors(
        build_estimate_pairs(read_table(spark, data_dir, "daily_extracts"))
    )


def vanished_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely no-shows: departures that disappeared from the live feed before they were due."""
    return find_vanished_departures(read_table(spark, data_dir, "poll_snapshots"))


def delay_along_route(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the change in mean delay between consecutive monitored stops on each route."""
    tallies = read_history_tallies(spark, data_dir, root=root)
    return compute_delay_by_route_position(
        tallies, read_table(spark, data_dir, "route_stops")
    )


def punctuality_by_stop_role(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare punctuality at route termini, where operators measure it, with intermediate stops."""
    return compute_punctuality_by_role(
        read_history_tallies(spark, data_dir, root=root),
        read_table(spark, data_dir, "route_stops"),
    )


def trace_journeys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Link each bus's departures along its route to track delay propagation."""
    return journey_calls(
        read_departures(spark, data_dir, root),
        read_table(spark, data_dir, "route_stops"),
    )


def worst_stops_by_line(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the ten stops with the highest mean delay, for the network and each line."""
    return rank_worst_stops(read_history_tallies(spark, data_dir, as_of, root))


def colour_scale_limits(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Compute each map's colour scale limits as the 5th and 95th percentiles of its stops' mean delays."""
    return compute_colour_scales(
        read_history_tallies(spark, data_dir, as_of, root),
        read_table(spark, data_dir, "stop_listings"),
    )


def excess_wait_by_stop(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute excess wait time (actual minus scheduled mean wait) per stop and line."""
    return compute_excess_waits(read_departures(spark, data_dir, root))


def wait_after_cancellation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the wait for the next bus after each cancelled departure, or null if none followed."""
    return compute_cancellation_waits(read_departures(spark, data_dir, root))


def stop_areas(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster nearby stops into areas and compute each area's mean delay."""
    return cluster_stops_into_areas(
        read_history_tallies(spark, data_dir, root=root),
        read_table(spark, data_dir, "stop_listings"),
    )


def weekly_line_trend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank lines by punctuality for each week."""
    return compute_weekly_rankings(read_history_tallies(spark, data_dir, root=root))


def disruption_episodes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find runs of consecutive days on which a line's delay was well above its baseline."""
    return find_disruptions(read_history_tallies(spark, data_dir, root=root))


def days_without_live_estimates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find days on which a service's live tracking appears to have been off, which overstates punctuality."""
    return find_zero_delay_days(read_history_tallies(spark, data_dir, root=root))


def clipped_mean_delays(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each service's mean delay after removing outliers by sigma clipping."""
    return compute_clipped_means(read_history_tallies(spark, data_dir, root=root))
