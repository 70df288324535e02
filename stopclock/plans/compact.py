"""The 03:00 job: compact each day's polls, archive them, and write the daily reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.compaction import (
    filter_retained_polls,
    recent_polls,
    filter_in_scope_polls,
)
from stopclock.collection.folders import filter_by_folder_days
from stopclock.collection.reports import (
    BREAKDOWN_SCHEMA,
    MESSAGE_SCHEMA,
    SUMMARY_SCHEMA,
    build_daily_breakdown,
    build_daily_message,
    build_daily_summary,
)
from stopclock.operators.lookup import LookupTable
from stopclock.plans.warehouse import COMPACTED_SCHEMA, Warehouse, to_day_partitions
from stopclock.session import small_tasks
from stopclock.sources.store import CSV, Partition, StoredTable
from stopclock.workspace import materialize_with_metrics, run_concurrently


def summary_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of summary metrics for each compacted day."""
    return warehouse.table(
        "reports/collection_summary",
        SUMMARY_SCHEMA,
        ["service_date"],
        CSV,
        regroup=False,
    )


def breakdown_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of each compacted day's row counts by hour, query group, line and service."""
    return warehouse.table(
        "reports/collection_breakdown",
        BREAKDOWN_SCHEMA,
        ["service_date"],
        CSV,
        sort_by=["dimension", "label"],
    )


def message_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of each compacted day's report, formatted as a message to the operators."""
    return warehouse.table(
        "reports/collection_message",
        MESSAGE_SCHEMA,
        ["service_date"],
        CSV,
        regroup=False,
    )


def compact(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    tracked_lookup: LookupTable,
    days: Sequence[date] | None = None,
) -> list[Partition]:
    """Compact ``days`` (by default, all days in the snapshots) and return the partitions written.

    Recompacting a day overwrites only that day's partition. Reports are written last,
    so a reporting failure cannot cause data loss.
    """
    if days is not None:
        snapshots_df = filter_by_folder_days(snapshots_df, days)
    requested_partitions = to_day_partitions(days or ())
    # The reports read the materialized copy, which is many times faster than decompressing the archive.
    retained_df = filter_retained_polls(
        recent_polls(filter_in_scope_polls(snapshots_df, tracked_lookup))
    ).select(*COMPACTED_SCHEMA)
    max_archived_id = F.lit(
        warehouse.compacted_days.version().facts.get("greatest_id", -1)
    )
    with small_tasks(warehouse.spark):
        retained_df, metrics = materialize_with_metrics(
            retained_df, greatest_id=F.greatest(F.max("snapshot_id"), max_archived_id)
        )
        written_partitions = warehouse.compacted_days.replace(
            retained_df, requested_partitions, **metrics
        )
    report_input_df = retained_df.withColumn("row_count", F.lit(1))
    report_jobs = [
        lambda: summary_table(warehouse).replace(
            build_daily_summary(report_input_df), requested_partitions
        ),
        lambda: breakdown_table(warehouse).replace(
            build_daily_breakdown(report_input_df), requested_partitions
        ),
        lambda: message_table(warehouse).replace(
            build_daily_message(report_input_df), requested_partitions
        ),
    ]
    run_concurrently(warehouse.spark, report_jobs)
    return written_partitions
