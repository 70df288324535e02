"""Replay and backfill jobs that rebuild daily history partitions from archived raw data."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.compaction import (
    has_required_keys,
    latest_polls,
    filter_in_scope_polls,
)
from stopclock.collection.folders import with_folder_columns, with_folder_date
from stopclock.collection.responses import (
    validate_responses,
    extract_poll_errors,
    extract_sightings,
)
from stopclock.collection.snapshot_files import (
    filter_valid_lines,
    malformed_lines,
    parse_snapshot_files,
)
from stopclock.operators.layout import repartition_if_small
from stopclock.operators.lookup import LookupTable
from stopclock.operators.timetable import with_service_date
from stopclock.plans.ingest import malformed_line_table, poll_error_table
from stopclock.plans.live_history import History
from stopclock.plans.warehouse import HISTORY_SCHEMA, Warehouse, to_day_partitions
from stopclock.sources.schemas import DEPARTURE_KEY, DEPARTURES_SCHEMA
from stopclock.sources.store import StoredTable
from stopclock.workspace import cached, materialize, run_concurrently

_JOB_NAME = "backfill"


def recovered_day_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of departures backfilled from the archive, partitioned by service date."""
    return warehouse.table("recovered_days", HISTORY_SCHEMA, ["service_date"])


def get_latest_observed_departures(
    observations: DataFrame, tracked: LookupTable
) -> DataFrame:
    """Return the latest observation of each departure polled by its own query group on its service date."""
    same_day_observations = with_service_date(
        observations.filter(has_required_keys())
    ).filter("service_date = poll_date")
    return latest_polls(
        tracked.matched(same_day_observations), "response_id", "list_position"
    )


def replay(
    warehouse: Warehouse,
    responses: DataFrame,
    tracked: LookupTable,
    whitelist: LookupTable,
) -> DataFrame:
    """Overwrite the daily partitions covered by valid responses and return the stored departures.

    A covered day with no in-scope departures is emptied. Failed polls are logged and do not count as coverage.
    """
    history = History(warehouse)
    with cached(validate_responses(repartition_if_small(responses))) as validated:
        partitions = history.table.partitions_of(
            validated.filter("reason IS NULL").selectExpr("poll_date AS service_date")
        )
        departures = whitelist.matched(
            get_latest_observed_departures(extract_sightings(validated), tracked)
        )
        writes = [
            lambda: history.table.replace(
                departures, partitions, **history.repair_facts(partitions)
            ),
            lambda: poll_error_table(warehouse).replace(
                extract_poll_errors(validated).distinct()
            ),
        ]
        run_concurrently(warehouse.spark, writes)
    return history.read(partitions)


def backfill(
    warehouse: Warehouse,
    snapshot_files: DataFrame,
    tracked: LookupTable,
    whitelist: LookupTable,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the archived days in a date range sequentially and return their stored departures.

    Completed days are skipped. Files for the pending days are first partitioned by day in a single
    pass, to avoid scanning the archive once per day.
    """
    dated_files = with_folder_date(with_folder_columns(snapshot_files)).select(
        *snapshot_files.columns, "folder_date"
    )
    archived_days = sorted(
        day
        for (day,) in dated_files.select("folder_date").dropna().distinct().collect()
    )
    days_in_range = [day for day in archived_days if first_day <= day <= last_day]
    pending_days = [
        day for day in days_in_range if not warehouse.has_finished(_JOB_NAME, str(day))
    ]
    files_by_day = materialize(
        dated_files.filter(F.col("folder_date").isin(*map(str, pending_days))),
        partition_by=["folder_date"],
    )
    for day in pending_days:
        files = files_by_day.filter(F.col("folder_date") == str(day)).drop(
            "folder_date"
        )
        warehouse.once(
            _JOB_NAME,
            str(day),
            partial(recover_day, warehouse, day, files, tracked, whitelist),
        )
    return (
        recovered_day_table(warehouse)
        .read(to_day_partitions(days_in_range))
        .select(*DEPARTURES_SCHEMA)
    )


def recover_day(
    warehouse: Warehouse,
    day: date,
    files: DataFrame,
    tracked: LookupTable,
    whitelist: LookupTable,
) -> None:
    """Write one day's departures, append those missing from the history, and quarantine malformed lines.

    Departures already in the history are not updated: the day's archive may be missing their last
    polls, which are stored under the next day.
    """
    history = History(warehouse)
    recovered_table = recovered_day_table(warehouse)
    partitions = [(day,)]
    with cached(parse_snapshot_files(files)) as parsed:
        latest = latest_polls(
            filter_in_scope_polls(filter_valid_lines(parsed), tracked),
            "file_path",
            "line_no",
        )
        writes = [
            partial(
                malformed_line_table(warehouse).replace,
                malformed_lines(parsed),
                [(f"{day:%Y%m%d}",)],
            ),
            partial(recovered_table.replace, whitelist.matched(latest), partitions),
        ]
        run_concurrently(warehouse.spark, writes)
    missing_departures = recovered_table.read(partitions).join(
        history.read(partitions), list(DEPARTURE_KEY), "left_anti"
    )
    history.table.append(missing_departures, **history.repair_facts())
