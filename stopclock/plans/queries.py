"""Entry points that run each batch job on a directory of input tables and return its output.

Each job uses the warehouse at ``root``. If ``root`` is omitted, a new warehouse is created in the
cluster's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stopclock.collection.compaction import filter_in_scope_polls
from stopclock.collection.reports import build_daily_breakdown, count_retained_rows
from stopclock.history.regular_slots import (
    TIMETABLE_SCHEMA,
    infer_regular_slots,
    find_unrecorded_departures,
)
from stopclock.inputs import open_history, read_tracked_services, read_whitelist
from stopclock.marts.delays import delay_frequencies, delay_stats
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.marts.tallies import LINE, to_departure_measures
from stopclock.operators.layout import union_by_name
from stopclock.plans import (
    aggregate,
    compact,
    export,
    incremental,
    ingest,
    maintain_history,
    nightly,
    publish,
    recover,
)
from stopclock.plans.download_folder import publish_folder
from stopclock.plans.warehouse import Warehouse, to_day_partitions
from stopclock.sources.schemas import SNAPSHOT_SCHEMA
from stopclock.sources.tables import InputTable, read_table

# Default as-of times for lookback windows after loading the pending extracts, or the raw polls as well.
AS_OF_AFTER_EXTRACTS = datetime(2025, 4, 5, 4, 30)
AS_OF_AFTER_POLLS = datetime(2025, 4, 8, 4, 30)


def collect_responses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate and flatten raw API responses, then write snapshots and failed polls by day and query group."""
    warehouse = Warehouse.at(spark, root)
    ingest.collect(warehouse, read_table(spark, data_dir, "api_responses"))
    return ingest.snapshot_table(warehouse).read()


def collect_poll_errors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Log every failed poll with the first validation check it failed."""
    warehouse = Warehouse.at(spark, root)
    ingest.log_poll_errors(warehouse, read_table(spark, data_dir, "api_responses"))
    return ingest.poll_error_table(warehouse).read()


def load_snapshot_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load collector CSV files of either layout into one typed table and quarantine malformed lines."""
    warehouse = Warehouse.at(spark, root)
    ingest.load_collector_files(
        warehouse, read_table(spark, data_dir, "snapshot_files")
    )
    valid_lines = (
        ingest.loaded_line_table(warehouse).read().withColumn("status", F.lit("ok"))
    )
    lines = union_by_name([valid_lines, ingest.malformed_line_table(warehouse).read()])
    return lines.select(
        "file_path", "line_no", "status", "lines_query_group", *SNAPSHOT_SCHEMA
    )


def load_stop_lists(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load whitelist files into a table of services and stops, and report the invalid files."""
    warehouse = Warehouse.at(spark, root)
    ingest.load_whitelist(warehouse, read_table(spark, data_dir, "stop_list_files"))
    return ingest.listed_stop_table(warehouse).read()


def build_stop_details(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Combine the stop listings into the published stop file."""
    warehouse = Warehouse.at(spark, root)
    ingest.publish_stop_details(warehouse, read_table(spark, data_dir, "stop_listings"))
    return ingest.stop_detail_table(warehouse).read()


def compact_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run the 03:00 job: downsample to at most five spaced polls per in-scope departure and archive each day."""
    warehouse = Warehouse.at(spark, root)
    snapshots = read_table(spark, data_dir, "poll_snapshots")
    return warehouse.compacted_days.read(
        compact.compact(
            warehouse, snapshots, read_tracked_services(spark, data_dir), days
        )
    )


def collection_breakdown(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report daily retained row counts by scheduled hour, query group, line and service, without compacting."""
    report = compact.breakdown_table(Warehouse.at(spark, root))
    in_scope_polls = filter_in_scope_polls(
        read_table(spark, data_dir, "poll_snapshots"),
        read_tracked_services(spark, data_dir),
    )
    return report.read(
        report.replace(build_daily_breakdown(count_retained_rows(in_scope_polls)))
    )


def accumulate_departures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the 04:00 job: add each departure's latest poll to the history, dropping duplicates and non-whitelisted stops."""
    history = open_history(spark, data_dir, root)
    maintain_history.accumulate(
        history,
        read_table(spark, data_dir, "daily_extracts"),
        read_whitelist(spark, data_dir),
    )
    return history.read()


def upsert_departures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert new days into the history by departure key, keeping the latest poll."""
    history = open_history(spark, data_dir, root)
    extracts = read_table(spark, data_dir, "daily_extracts")
    return maintain_history.upsert_history(
        history, extracts, read_whitelist(spark, data_dir)
    )


def revise_whitelist(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply a new whitelist version to the history and report the changed service-stop pairs."""
    tables = (
        read_table(spark, data_dir, name) for name in ("stop_list_files", "route_stops")
    )
    return maintain_history.apply_whitelist_revision(
        open_history(spark, data_dir, root), *tables
    )


def validate_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count and quarantine unparseable, implausible, non-whitelisted and duplicate history rows."""
    history = open_history(spark, data_dir, root)
    return maintain_history.validate(
        history.warehouse, history.read(), read_whitelist(spark, data_dir)
    )


def missing_departures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the weekly timetable inferred from the history and return regular departures that were never recorded."""
    history = open_history(spark, data_dir, root)
    timetable = history.warehouse.table(
        "inferred_timetable", TIMETABLE_SCHEMA, regroup=False
    )
    departures = history.read()
    timetable.overwrite(infer_regular_slots(departures))
    return find_unrecorded_departures(timetable.read(), departures)


def replay_responses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild daily history partitions directly from captured raw API responses."""
    tracked = read_tracked_services(spark, data_dir)
    whitelist = read_whitelist(spark, data_dir)
    return recover.replay(
        Warehouse.at(spark, root),
        read_table(spark, data_dir, "api_responses"),
        tracked,
        whitelist,
    )


def backfill_with_resume(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the history from archived collector files, resuming after an interruption."""
    warehouse = Warehouse.at(spark, root)
    files = read_table(spark, data_dir, "snapshot_files")
    tracked = read_tracked_services(spark, data_dir)
    whitelist = read_whitelist(spark, data_dir)
    return recover.backfill(warehouse, files, tracked, whitelist, first_day, last_day)


def build_all_marts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 04:30 job: build every dashboard mart for all five lookback windows and return row counts."""
    history = open_history(spark, data_dir, root)
    aggregate.build_marts(
        history, InputTable.within(spark, data_dir, "stop_listings"), as_of
    )
    return aggregate.count_mart_rows(history.warehouse)


def delay_distribution(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the frequency of each whole-minute delay, most frequent first, as a report separate from the marts."""
    history = open_history(spark, data_dir, root)
    template_table = aggregate.mart_table(history.warehouse, "DelayDistribution")
    report = replace(
        template_table, root=f"{history.warehouse.root}/reports/delay_distribution"
    )
    report.overwrite(delay_frequencies(to_departure_measures(history.read(), as_of)))
    return report.read()


def publish_dashboard_frames(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build missing or stale marts, publish every chart frame from the marts, and return the frames' row counts."""
    history = open_history(spark, data_dir, root)
    line_names = read_table(spark, data_dir, "line_names")
    stop_listings = InputTable.within(spark, data_dir, "stop_listings")
    aggregate.build_marts(history, stop_listings, as_of, publish.FRAME_MARTS)
    publish.publish_frames(history.warehouse, line_names)
    return publish.count_frame_rows(history.warehouse, line_names)


def publish_summary_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build missing or stale marts, publish the headline metrics and route tables, and return their row counts."""
    history = open_history(spark, data_dir, root)
    line_names = read_table(spark, data_dir, "line_names")
    tracked = read_table(spark, data_dir, "tracked_services")
    stop_listings = InputTable.within(spark, data_dir, "stop_listings")
    aggregate.build_marts(history, stop_listings, as_of, publish.SUMMARY_MARTS)
    publish.publish_summaries(history.warehouse, line_names, tracked)
    return publish.count_summary_rows(history.warehouse)


def export_monthly_files(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Export the history as compressed monthly downloads with a human-readable local poll time."""
    history = open_history(spark, data_dir, root)
    export.export_months(history, months)
    return export.download_table(history.warehouse).read()


def download_sizes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """List the name, row count and size of each monthly download, exporting missing or stale ones first."""
    history = open_history(spark, data_dir, root)
    export.export_months(history, months)
    export.refresh_download_list(history.warehouse)
    return export.download_list_table(history.warehouse).read()


def publish_download_folder(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    downloads: str | None = None,
    publish_only: bool = False,
) -> DataFrame:
    """Publish the download folder, upsert the pending extracts, and republish the months that changed."""
    history = open_history(spark, data_dir, root)
    stop_listings = InputTable.within(spark, data_dir, "stop_listings")
    downloads = downloads or f"{history.warehouse.root}/public"
    if not publish_only:
        history.take_over_seed()
        publish_folder(history, stop_listings, downloads)
        upsert_departures(spark, data_dir, history.warehouse.root)
    return publish_folder(history, stop_listings, downloads)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = AS_OF_AFTER_POLLS,
    days: Sequence[date] | None = None,
    collected: bool = False,
) -> DataFrame:
    """Run the nightly pipeline: compact the polls, add them to the history and rebuild the marts."""
    polls = None if collected else InputTable.within(spark, data_dir, "poll_snapshots")
    table_names = "tracked_services", "route_stops", "stop_listings"
    inputs = nightly.NightlyInputs(
        polls, *(InputTable.within(spark, data_dir, name) for name in table_names)
    )
    return nightly.run_nightly_pipeline(
        open_history(spark, data_dir, root), inputs, as_of, days
    )


def publish_after_night(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = AS_OF_AFTER_POLLS,
    days: Sequence[date] | None = None,
    collected: bool = False,
    publish_only: bool = False,
) -> DataFrame:
    """Run the nightly pipeline if it has not run yet, then publish every page using only the stored marts."""
    warehouse = Warehouse.at(spark, root)
    if not publish_only:
        nightly_run(spark, data_dir, warehouse.root, as_of, days, collected)
    line_names = read_table(spark, data_dir, "line_names")
    tracked = read_table(spark, data_dir, "tracked_services")
    return publish.publish_pages(warehouse, line_names, tracked)


def refresh_marts_incrementally(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = AS_OF_AFTER_EXTRACTS,
) -> DataFrame:
    """Incrementally refresh the per-line delay mart with the delivered extracts, using stored daily summaries."""
    history = open_history(spark, data_dir, root)
    extracts = read_table(spark, data_dir, "daily_extracts")
    incremental.refresh_daily_summaries(history)
    incremental.overwrite_daily_histograms(
        history.warehouse, extracts, read_whitelist(spark, data_dir)
    )
    stats = delay_stats(
        incremental.read_daily_histograms(history.warehouse, as_of), LINE
    )
    return stats.select("lookback", "line", "delay_count", "mean_delay", "q50", "q90")
