"""Ingestion jobs for poll responses, collector files, whitelists and stop registers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.responses import (
    POLL_ERRORS_SCHEMA,
    SIGHTINGS_SCHEMA,
    validate_responses,
    extract_poll_errors,
    extract_poll_outcomes,
    extract_sightings,
)
from stopclock.collection.snapshot_files import (
    VALID_LINES_SCHEMA,
    MALFORMED_LINES_SCHEMA,
    filter_valid_lines,
    malformed_lines,
    parse_snapshot_files,
)
from stopclock.history.whitelist import (
    LISTED_STOPS_SCHEMA,
    invalid_stop_lists,
    parse_stop_list_files,
)
from stopclock.marts.stops import stop_details
from stopclock.operators.sequences import with_global_row_number
from stopclock.plans.warehouse import Warehouse, to_day_partitions
from stopclock.sources.store import CSV, StoredTable
from stopclock.workspace import cached

_POLL_PARTITION_COLUMNS = ("poll_date", "lines_query_group")
_FILE_PARTITION_COLUMNS = ("folder_day", "lines_query_group")
_STOP_DETAILS_SCHEMA = {
    "origin_id": "bigint",
    "latitude_mean": "double",
    "longitude_mean": "double",
    "stop_name": "string",
}


def snapshot_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of departures extracted from valid responses."""
    return warehouse.table("snapshots", SIGHTINGS_SCHEMA, _POLL_PARTITION_COLUMNS, CSV)


def poll_error_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of failed polls. A day and query group with no failures has no partition."""
    return warehouse.table(
        "poll_errors", POLL_ERRORS_SCHEMA, _POLL_PARTITION_COLUMNS, CSV
    )


def loaded_line_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of valid lines parsed from collector files."""
    return warehouse.table("loaded_lines", VALID_LINES_SCHEMA, _FILE_PARTITION_COLUMNS)


def malformed_line_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table of collector file lines that failed to parse."""
    return warehouse.table(
        "quarantine/malformed_lines", MALFORMED_LINES_SCHEMA, ["folder_day"]
    )


def listed_stop_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of (service, stop) pairs from the latest whitelist files."""
    return warehouse.table("listed_stops", LISTED_STOPS_SCHEMA, regroup=False)


def invalid_stop_list_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table listing the whitelist files that failed to parse in the latest load."""
    return warehouse.table(
        "quarantine/invalid_stop_lists",
        {"file_name": "string"},
        file_format=CSV,
        regroup=False,
    )


def stop_detail_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of published stop details."""
    return warehouse.table(
        "downloads/stop_details", _STOP_DETAILS_SCHEMA, file_format=CSV, regroup=False
    )


def collect(warehouse: Warehouse, responses: DataFrame) -> None:
    """Validate and flatten complete days of responses, writing snapshots and failed polls to separate tables."""
    with cached(validate_responses(responses.distinct())) as validated_df:
        partitions = snapshot_table(warehouse).replace(extract_sightings(validated_df))
        poll_error_table(warehouse).replace(
            extract_poll_errors(validated_df), partitions
        )


def collected_snapshots(
    warehouse: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the snapshots written by :func:`collect` for ``days`` (default: all), in compaction's input schema.

    Snapshot IDs are ordered by response and list position, starting after the highest ID archived by compaction.
    """
    snapshots_df = snapshot_table(warehouse).read(to_day_partitions(days))
    folder_path = F.concat_ws(
        "/", F.date_format("poll_date", "yyyy/MM/yyyyMMdd"), "lines_query_group"
    )
    start_id = warehouse.compacted_days.version().facts.get("greatest_id", -1) + 1
    with_path_df = snapshots_df.withColumn("file_path", folder_path)
    return with_global_row_number(
        with_path_df, ["response_id", "list_position"], "snapshot_id", start_id
    )


def log_poll_errors(warehouse: Warehouse, responses: DataFrame) -> None:
    """Write only the failed polls from complete days of responses, each with its first failed check."""
    poll_error_table(warehouse).replace(
        extract_poll_errors(extract_poll_outcomes(responses)).distinct()
    )


def load_collector_files(warehouse: Warehouse, snapshot_files: DataFrame) -> None:
    """Load complete days of collector files as typed rows, and quarantine malformed lines."""
    with cached(parse_snapshot_files(snapshot_files)) as parsed_df:
        partitions = loaded_line_table(warehouse).replace(filter_valid_lines(parsed_df))
        malformed_line_table(warehouse).replace(
            malformed_lines(parsed_df), [(day,) for day, _ in partitions]
        )


def load_whitelist(warehouse: Warehouse, stop_list_files: DataFrame) -> None:
    """Load the (service, stop) pairs from whitelist files, and record the names of invalid files."""
    listed_stop_table(warehouse).overwrite(parse_stop_list_files(stop_list_files))
    invalid_stop_list_table(warehouse).overwrite(invalid_stop_lists(stop_list_files))


def publish_stop_details(warehouse: Warehouse, stop_listings: DataFrame) -> None:
    """Combine the stop registers into the published stop details table."""
    stop_detail_table(warehouse).overwrite(stop_details(stop_listings))
