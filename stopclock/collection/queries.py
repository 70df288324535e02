"""Data collection reports, computed from a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopclock.collection.compaction import filter_in_scope_polls
from stopclock.collection.folders import filter_by_folder_days
from stopclock.collection.reports import (
    build_daily_message,
    build_daily_summary,
    audit_dropped_rows,
    count_retained_rows,
    compute_ingestion_latency,
    find_outages,
    get_stops_to_poll,
)
from stopclock.collection.responses import extract_poll_outcomes
from stopclock.inputs import read_tracked_services, read_whitelist
from stopclock.sources.tables import read_table


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of rows retained by compaction and their distinct services, lines and stops."""
    in_scope_polls = filter_in_scope_polls(
        read_table(spark, data_dir, "poll_snapshots"),
        read_tracked_services(spark, data_dir),
    )
    return build_daily_summary(count_retained_rows(in_scope_polls))


def collection_report(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Format each day's collection summary and breakdowns as a message, without running compaction."""
    snapshots = read_table(spark, data_dir, "poll_snapshots")
    in_scope_polls = filter_in_scope_polls(
        snapshots if days is None else filter_by_folder_days(snapshots, days),
        read_tracked_services(spark, data_dir),
    )
    return build_daily_message(count_retained_rows(in_scope_polls))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of collector rows and how many missed the daily cutoff."""
    return compute_ingestion_latency(read_table(spark, data_dir, "poll_snapshots"))


def compaction_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw poll rows by outcome: dropped by a given rule, or loaded into the history."""
    snapshots = read_table(spark, data_dir, "poll_snapshots")
    return audit_dropped_rows(
        snapshots,
        read_tracked_services(spark, data_dir),
        read_whitelist(spark, data_dir),
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls per stop, with their length and recovery time."""
    return find_outages(
        extract_poll_outcomes(read_table(spark, data_dir, "api_responses"))
    )


def poll_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops that each query group has to poll."""
    return get_stops_to_poll(
        read_table(spark, data_dir, "route_stops"),
        read_table(spark, data_dir, "tracked_services"),
    )
