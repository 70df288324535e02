"""Restore the history table from the public monthly downloads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import all_not_null
from stopclock.functions.moments import read_local_time
from stopclock.operators.layout import deduplicate_for_write
from stopclock.operators.lookup import LookupTable
from stopclock.operators.timetable import with_service_date
from stopclock.plans.download_folder import STOP_FILE
from stopclock.plans.export import DOWNLOAD_SCHEMA, DOWNLOAD_HEADER
from stopclock.plans.import_files import QUARANTINE_SCHEMA
from stopclock.plans.live_history import SEEDED_METADATA, History
from stopclock.plans.warehouse import Warehouse
from stopclock.session import small_tasks
from stopclock.sources.csv_files import read_csv_files
from stopclock.sources.raw_files import cast_numeric_columns
from stopclock.sources.schemas import (
    DEPARTURE_KEY,
    DEPARTURES_SCHEMA,
    SERVICE_DESTINATION_KEY,
)
from stopclock.sources.store import StoredTable
from stopclock.workspace import materialize

# Some tools write this for a null is_cancelled flag, on departures from before the feed had that field.
_NULL_FLAG_TEXT = "NaN"


def restore_quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table of rejected download rows, with their file, line and rejection reason."""
    return warehouse.table(
        "quarantine/unrestored_rows", QUARANTINE_SCHEMA, regroup=False
    )


def restore(
    warehouse: Warehouse, downloads: str, tracked_services: DataFrame
) -> DataFrame:
    """Load a folder of downloads into the history and return its rows as stored, deduplicated.

    The downloads are used instead of the seed data. The load is idempotent: rows already in the
    history or the quarantine table are not appended again. The stop file is skipped.
    """
    quarantine = restore_quarantine_table(warehouse)
    with small_tasks(warehouse.spark):
        rows = materialize(read_downloads(warehouse, downloads, tracked_services))
        rejected_rows = materialize(
            rows.filter("problem IS NOT NULL")
            .select(*QUARANTINE_SCHEMA)
            .subtract(quarantine.read())
        )
        if not rejected_rows.isEmpty():
            quarantine.append(rejected_rows)
        return _add_restored_rows(
            History(warehouse),
            rows.filter("problem IS NULL").select(*DEPARTURES_SCHEMA),
        )


def _add_restored_rows(history: History, restored: DataFrame) -> DataFrame:
    if not history.table.version().number:
        dated_rows = with_service_date(restored)
        deduplicated = deduplicate_for_write(
            dated_rows, history.table.partition_by, alike=SERVICE_DESTINATION_KEY
        )
        replace(history.table, regroup=False).overwrite(deduplicated, **SEEDED_METADATA)
        return history.read()
    partitions = history.table.partitions_of(with_service_date(restored))
    new_rows = materialize(restored.subtract(history.read(partitions)))
    if not (new_rows.isEmpty() and history.is_seeded()):
        history.table.append(with_service_date(new_rows), **SEEDED_METADATA)
    return history.read(partitions).intersect(restored)


def read_downloads(
    warehouse: Warehouse, downloads: str, tracked_services: DataFrame
) -> DataFrame:
    """Parse the downloads into history rows, setting ``problem`` to the rejection reason for invalid records.

    Downloads store the poll time in local time and omit the query group, which is looked up by service.
    """
    column_aliases = {
        column: [column, name] for column, name in DOWNLOAD_HEADER.items()
    }
    records = read_csv_files(
        warehouse.spark,
        downloads,
        column_aliases,
        ["is_cancelled"],
        passing_over=[STOP_FILE],
    )
    parsed = cast_numeric_columns(records, DOWNLOAD_SCHEMA).withColumns(
        {
            "query_date_unix": read_local_time(F.col("query_date")),
            "is_cancelled": F.nullif("is_cancelled", F.lit(_NULL_FLAG_TEXT)),
        }
    )
    rejection_reason = F.coalesce(
        "problem",
        F.when(~all_not_null("query_date", *DEPARTURE_KEY), "missing_value"),
        F.when(F.isnull("query_date_unix"), "bad_time"),
        F.when(F.isnull("lines_query_group"), "untracked_service"),
    )
    rows = (
        LookupTable.of(tracked_services, ["service_name"])
        .join(parsed, "left")
        .withColumn("problem", rejection_reason)
    )
    rejected_raw_line = F.when(F.isnotnull("problem"), F.col("raw_line"))
    return rows.withColumn("raw_line", rejected_raw_line).select(
        *DEPARTURES_SCHEMA, *QUARANTINE_SCHEMA
    )
