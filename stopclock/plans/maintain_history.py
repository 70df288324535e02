"""Jobs that update or validate the history table, including the 04:00 job."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.history.merging import (
    accumulate_history,
    get_incoming_departures,
    compute_upserts,
    apply_upserts,
)
from stopclock.history.validation import (
    FAILING_ROWS_SCHEMA,
    count_check_failures,
    failing_rows,
)
from stopclock.history.whitelist import diff_whitelists, build_whitelist_lookup
from stopclock.operators.lookup import LookupTable
from stopclock.operators.timetable import with_service_date
from stopclock.plans.ingest import listed_stop_table, load_whitelist
from stopclock.plans.live_history import SEEDED_METADATA, History
from stopclock.plans.warehouse import HISTORY_SCHEMA, Warehouse
from stopclock.session import small_tasks
from stopclock.sources.schemas import DEPARTURES_SCHEMA, SERVICE_STOP_KEY
from stopclock.sources.store import Partition, StoredTable
from stopclock.workspace import materialize

# Marks folders written by accumulate(), whose rows are already deduplicated and filtered by the whitelist.
_CLEAN_PREFIX = "clean-"


def removed_row_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of rows removed by whitelist revisions, partitioned by their source history version."""
    schema = {**DEPARTURES_SCHEMA, "history_version": "int"}
    return warehouse.table(
        "removed_from_history", schema, ["history_version"], regroup=False
    )


def failing_row_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table of rows that failed the latest validation, with the names of the failed checks."""
    return warehouse.table(
        "quarantine/failing_rows", FAILING_ROWS_SCHEMA, regroup=False
    )


def applied_whitelist_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of whitelisted (service, stop) pairs applied by the last :func:`accumulate` run."""
    return warehouse.table(
        "applied_whitelist",
        {key: DEPARTURES_SCHEMA[key] for key in SERVICE_STOP_KEY},
        regroup=False,
    )


def accumulate(
    history: History, extracts: DataFrame, whitelist: LookupTable, **metadata: Any
) -> None:
    """Add the latest polls in ``extracts`` to the history, leaving it deduplicated and filtered by the whitelist.

    Once the seed is loaded, a day partition is rewritten only if it appears in the extracts, was
    modified by another job since the last run, or contains a (service, stop) pair that is no longer
    whitelisted. ``metadata`` is committed with the write.
    """
    table = replace(history.table, label=_CLEAN_PREFIX, regroup=False)
    whitelist_fingerprint = _fingerprint_whitelist(whitelist)
    metadata["whitelist"] = whitelist_fingerprint
    with small_tasks(table.spark):
        if history.awaits_seed():
            table.overwrite(
                accumulate_history(history.read(), extracts, whitelist),
                **metadata,
                **SEEDED_METADATA,
            )
        else:
            writes_by_day = table.version().writes_by_partition()
            dirty_days = [
                day
                for day in writes_by_day
                if not all(
                    _CLEAN_PREFIX in write_name for write_name in writes_by_day[day]
                )
            ]
            incoming_days = table.partitions_of(with_service_date(extracts))
            affected_days = [
                *incoming_days,
                *dirty_days,
                *_find_days_with_unlisted_pairs(
                    history, whitelist, whitelist_fingerprint
                ),
            ]
            table.replace(
                accumulate_history(table.read(affected_days), extracts, whitelist),
                affected_days,
                **metadata,
            )
    applied_table = applied_whitelist_table(history.warehouse)
    if applied_table.version().facts.get("whitelist") != whitelist_fingerprint:
        applied_table.overwrite(whitelist.table, whitelist=whitelist_fingerprint)


def upsert_history(
    history: History, extracts: DataFrame, whitelist: LookupTable
) -> DataFrame:
    """Upsert the extracts into the history by departure key, rewriting only the day partitions that change.

    Returns the merged history with each row's ``merge_action``. Changed rows are stored with their
    action and the table version that wrote them; other readers of the history do not see these columns.
    """
    history.take_over_seed()
    table = replace(
        history.table,
        schema={**HISTORY_SCHEMA, "merge_action": "string", "merged_in": "int"},
    )
    merge_version = F.lit(table.version().number + 1)
    existing_df = table.read(table.partitions_of(with_service_date(extracts)))
    upserts_df = materialize(
        with_service_date(
            compute_upserts(existing_df, get_incoming_departures(extracts, whitelist))
        )
    )
    affected_days = table.partitions_of(upserts_df)
    if affected_days:
        table.replace(
            apply_upserts(
                table.read(affected_days),
                upserts_df.withColumn("merged_in", merge_version),
            ),
            affected_days,
        )

    merge_action = F.when(
        F.col("merged_in") == merge_version, F.col("merge_action")
    ).otherwise("kept")
    return table.read().select(*DEPARTURES_SCHEMA, merge_action.alias("merge_action"))


def apply_whitelist_revision(
    history: History, stop_list_files: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Filter the history by a new version of the whitelist, and return how each (service, stop) pair changed.

    Removed rows are archived before they are deleted from the history, and only their day partitions are rewritten.
    """
    warehouse = history.warehouse
    table = history.table
    load_whitelist(warehouse, stop_list_files)
    listed_stops_df = listed_stop_table(warehouse).read()
    whitelist = build_whitelist_lookup(listed_stops_df)
    original_df = history.read()
    removed_table = removed_row_table(warehouse)
    archived_partitions = removed_table.replace(
        whitelist.unmatched(original_df).withColumn(
            "history_version", F.lit(table.version().number)
        )
    )
    if history.awaits_seed():
        table.overwrite(
            with_service_date(whitelist.matched(original_df)), **SEEDED_METADATA
        )
    elif affected_days := table.partitions_of(
        with_service_date(removed_table.read(archived_partitions))
    ):
        table.replace(whitelist.matched(table.read(affected_days)), affected_days)
    return diff_whitelists(route_stops, listed_stops_df, original_df)


def validate(
    warehouse: Warehouse, history_df: DataFrame, whitelist: LookupTable
) -> DataFrame:
    """Copy history rows that fail validation to quarantine, and return failure counts per query group and check."""
    quarantine_table = failing_row_table(warehouse)
    quarantine_table.overwrite(failing_rows(history_df, whitelist))
    return count_check_failures(history_df, quarantine_table.read())


def _find_days_with_unlisted_pairs(
    history: History, whitelist: LookupTable, whitelist_fingerprint: str
) -> list[Partition]:
    """Return the days containing a pair that is no longer whitelisted. Scan only if a pair may have been removed."""
    applied_table = applied_whitelist_table(history.warehouse)
    previous_fingerprint = history.table.version().facts.get("whitelist")
    if previous_fingerprint in (None, whitelist_fingerprint):
        return []
    if (
        applied_table.version().facts.get("whitelist") == previous_fingerprint
        and whitelist.unmatched(applied_table.read()).isEmpty()
    ):
        return []
    return history.table.partitions_of(whitelist.unmatched(history.table.read()))


def _fingerprint_whitelist(whitelist: LookupTable) -> str:
    pair_count, digest = whitelist.table.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*whitelist.keys))
    ).collect()[0]
    return f"{pair_count}/{digest}"
