"""Run the nightly job on each day's partition of polls, reprocessing a day only if its files have changed.

Files can arrive days after their day's cutoff. Run every morning over the last week, this job lists
only seven partitions regardless of the archive's size, and reprocesses only those with new files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.collection.compaction import latest_polls
from stopclock.collection.folders import (
    day_cutoff_time,
    with_folder_columns,
    with_folder_date,
)
from stopclock.operators.layout import create_values_df, union_by_name
from stopclock.operators.lookup import LookupTable
from stopclock.plans.compact import compact
from stopclock.plans.live_history import History
from stopclock.plans.warehouse import Warehouse, to_day_partitions
from stopclock.session import small_tasks
from stopclock.sources.filesystem import Folder
from stopclock.sources.schemas import DEPARTURE_KEY, INPUT_SCHEMAS
from stopclock.sources.stamps import Fingerprints, digest_rows, fingerprint_values
from stopclock.sources.store import StoredTable
from stopclock.sources.tables import InputTable

_DAY_PARTITION_PREFIX = "folder_date="
_LINEAGE_SCHEMA = {
    "service_date": "date",
    "file": "string",
    "file_path": "string",
    "late": "boolean",
}


@dataclass(frozen=True)
class PollFolders:
    """The ``poll_snapshots`` dataset under ``path``, stored as Parquet and partitioned by ``folder_date=yyyy-MM-dd``."""

    spark: SparkSession
    path: str

    def deliver(self, snapshots_df: DataFrame) -> None:
        """Append rows to the day partitions derived from their ``file_path``. Rows without a date are dropped.

        No shuffle is needed: each task writes one file to each partition it has rows for.
        """
        dated_df = with_folder_date(with_folder_columns(snapshots_df)).filter(
            "folder_date IS NOT NULL"
        )
        output_df = dated_df.select(*INPUT_SCHEMAS["poll_snapshots"], "folder_date")
        with small_tasks(self.spark):
            output_df.write.partitionBy("folder_date").parquet(self.path, "append")

    def days(self) -> list[date]:
        """Return the days that have a partition, without listing the partitions' contents."""
        partition_names = Folder(self.spark, self.path).matching(
            f"{_DAY_PARTITION_PREFIX}????-??-??"
        )
        return [
            date.fromisoformat(name.removeprefix(_DAY_PARTITION_PREFIX))
            for name in partition_names
        ]

    def of_days(self, days: Sequence[date]) -> InputTable:
        """Return an input table over the partitions for ``days``, which must all exist."""
        return InputTable(
            self.spark,
            "poll_snapshots",
            [f"{self.path}/{_DAY_PARTITION_PREFIX}{day}" for day in days],
        )

    def stamps(self, days: Sequence[date]) -> Fingerprints:
        """Return a fingerprint of each day's files, omitting days without files."""
        existing_days = [
            day
            for day in days
            if Folder(self.spark, self.path).has(f"{_DAY_PARTITION_PREFIX}{day}")
        ]
        if not existing_days:
            return {}
        digests_df = (
            self.of_days(existing_days)
            .files()
            .groupBy(_partition_date_from_path())
            .agg(digest_rows("file_id"))
        )
        return {
            str(day): fingerprint_values(digest) for day, digest in digests_df.collect()
        }


def lineage_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of the input files each day was last built from, and the collector files they contain."""
    return warehouse.table("manifests/day_runs", _LINEAGE_SCHEMA, ["service_date"])


def run_days(
    warehouse: Warehouse,
    source: PollFolders,
    days: Sequence[date],
    tracked_lookup: LookupTable,
    whitelist: LookupTable,
) -> DataFrame:
    """Rebuild the ``days`` whose files have changed since their last run, and return a report on all ``days``.

    A rebuilt day's compacted polls and history rows are overwritten. Days without files are left
    unchanged. Lineage is written last, so an interrupted run is completed by the next one.
    The report compares the stored departures with those written by the day's previous run.
    """
    history, lineage, days = (
        History(warehouse),
        lineage_table(warehouse),
        sorted(set(days)),
    )
    fingerprints = source.stamps(days)
    previous_fingerprints = lineage.version().facts.get("days", {})
    stale_days = [
        day
        for day in days
        if str(day) in fingerprints
        and fingerprints[str(day)] != previous_fingerprints.get(str(day))
    ]
    previous_df = history.table.read(
        [(day,) for day in stale_days if str(day) in previous_fingerprints]
    )
    if stale_days:
        partitions = to_day_partitions(stale_days)
        snapshots_df = source.of_days(stale_days).read_by_file()
        compact(warehouse, snapshots_df, tracked_lookup, stale_days)
        departures_df = whitelist.matched(
            latest_polls(warehouse.compacted_days.read(partitions), "snapshot_id")
        )
        with small_tasks(warehouse.spark):
            history.table.replace(
                departures_df, partitions, **history.repair_facts(partitions)
            )

        file_arrivals_df = snapshots_df.groupBy("file", "file_path").agg(
            F.max("landed_unix").alias("landed_unix")
        )
        dated_df = file_arrivals_df.withColumn(
            "service_date", _partition_date_from_path()
        )
        is_late = F.col("landed_unix") >= day_cutoff_time("service_date")
        lineage.replace(
            dated_df.withColumn("late", is_late),
            partitions,
            days={**previous_fingerprints, **fingerprints},
        )
    return _build_run_report(warehouse, days, stale_days, previous_df)


def _build_run_report(
    warehouse: Warehouse,
    days: Sequence[date],
    rebuilt_days: Sequence[date],
    previous_df: DataFrame,
) -> DataFrame:
    lineage_by_file = (
        lineage_table(warehouse)
        .read(to_day_partitions(days))
        .groupBy("service_date", "file_path")
    )
    departures_df = warehouse.history.read(to_day_partitions(days))
    changed_df = warehouse.history.read(to_day_partitions(rebuilt_days)).subtract(
        previous_df
    )
    previous_keys_df = previous_df.select(
        *DEPARTURE_KEY, F.lit(True).alias("known")
    ).distinct()
    metric_dfs = [
        create_values_df(warehouse.spark, "day", list(map(str, days))).selectExpr(
            "date(string(day)) AS service_date"
        ),
        lineage_by_file.agg(F.bool_or("late").alias("late")).drop("file_path"),
        departures_df.selectExpr(
            "service_date", "is_cancelled <=> 'True' AS cancelled"
        ),
        changed_df.join(previous_keys_df, list(DEPARTURE_KEY), "left").selectExpr(
            "service_date", "known IS NULL AS recovered"
        ),
    ]
    by_day = union_by_name(metric_dfs).groupBy("service_date")
    return by_day.agg(
        F.count("late").alias("file_count"),
        F.count_if("late").alias("late_file_count"),
        F.col("service_date").isin(*map(str, rebuilt_days)).alias("redone"),
        F.count("cancelled").alias("departure_count"),
        F.count_if("cancelled").alias("cancelled_count"),
        F.count_if("recovered").alias("recovered_count"),
        F.count_if(~F.col("recovered")).alias("revised_count"),
    )


def _partition_date_from_path() -> Column:
    return F.regexp_extract("file", f"/{_DAY_PARTITION_PREFIX}([^/]*)/[^/]*$", 1).cast(
        "date"
    )
