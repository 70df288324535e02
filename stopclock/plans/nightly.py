"""End-to-end nightly pipeline: compact the polls, add them to the history and rebuild the marts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from stopclock.collection.compaction import build_tracked_lookup
from stopclock.collection.folders import with_folder_columns, with_folder_date
from stopclock.history.whitelist import build_whitelist_lookup
from stopclock.plans.aggregate import build_marts, mart_table
from stopclock.plans.compact import compact
from stopclock.plans.ingest import collected_snapshots, snapshot_table
from stopclock.plans.live_history import History
from stopclock.plans.maintain_history import accumulate
from stopclock.plans.warehouse import Warehouse, to_day_partitions
from stopclock.sources.stamps import fingerprint_values, fingerprint_files
from stopclock.sources.tables import InputTable

_HEADLINE_COLUMNS = (
    "lookback",
    "row_count",
    "cancelled_count",
    "stop_count",
    "mean_delay",
    "share_lte5",
)


@dataclass(frozen=True)
class NightlyInputs:
    """Pipeline inputs other than the history. If ``poll_snapshots`` is None, the collection job's output is used."""

    poll_snapshots: InputTable | None
    tracked_services: InputTable
    route_stops: InputTable
    stop_listings: InputTable


def run_nightly_pipeline(
    history: History,
    inputs: NightlyInputs,
    as_of: datetime,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run the pipeline for ``as_of`` on the polls of ``days`` (default: all), and return the headline metrics.

    Each stage reads the previous stage's stored output and is checkpointed on completion. An
    interrupted run resumes at its first incomplete stage, and rerunning a completed run is a no-op.
    Different days, polls or whitelists count as a new run, even with the same ``as_of``. Polls
    outside the requested days have no effect.
    """
    warehouse = history.warehouse
    polls_fingerprint, read_polls = _get_poll_fingerprint_and_reader(
        warehouse, inputs.poll_snapshots, days and sorted(days)
    )
    lookups_fingerprint = fingerprint_files(inputs.tracked_services, inputs.route_stops)
    job_id = f"night-{as_of:%Y%m%dT%H%M%S}-{fingerprint_values(days and sorted(days), polls_fingerprint, lookups_fingerprint)}"

    def compact_polls() -> list:
        return compact(
            warehouse,
            read_polls(),
            build_tracked_lookup(inputs.tracked_services.read()),
            days,
        )

    def update_history() -> None:
        extracts = warehouse.compacted_days.read(
            compacted_partitions
        ).withColumnRenamed("snapshot_id", "extract_row_id")
        accumulate(history, extracts, build_whitelist_lookup(inputs.route_stops.read()))

    compacted_partitions = warehouse.once(job_id, "compact", compact_polls)
    warehouse.once(job_id, "history", update_history)
    build_marts(history, inputs.stop_listings, as_of)
    return mart_table(warehouse, "SummaryTable").read().select(*_HEADLINE_COLUMNS)


def _get_poll_fingerprint_and_reader(
    warehouse: Warehouse, table: InputTable | None, days: Sequence[date] | None
) -> tuple[str, Callable[[], DataFrame]]:
    """Return a fingerprint of the files containing the polls of ``days``, and a function that reads only those files."""
    if table is None:
        folders = snapshot_table(warehouse).folders(to_day_partitions(days))
        return fingerprint_values(folders), partial(
            collected_snapshots, warehouse, days
        )
    if days is None:
        return fingerprint_files(table), table.read
    manifest = warehouse.manifest(table, _with_folder_day)
    fingerprints = manifest.refresh()
    return fingerprint_values([fingerprints.get(str(day)) for day in days]), partial(
        manifest.read, days
    )


def _with_folder_day(polls: DataFrame) -> DataFrame:
    return with_folder_date(with_folder_columns(polls)).withColumnRenamed(
        "folder_date", "day"
    )
