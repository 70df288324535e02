"""Warehouse table definitions and progress checkpointing for the batch jobs."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stopclock.sources.filesystem import Folder
from stopclock.sources.manifest import MANIFEST_SCHEMA, DayManifest
from stopclock.sources.schemas import DEPARTURES_SCHEMA, SNAPSHOT_SCHEMA, Schema
from stopclock.sources.store import (
    BZIP2_CSV,
    PARQUET,
    FileFormat,
    Partition,
    StoredTable,
)
from stopclock.sources.tables import InputTable
from stopclock.workspace import new_scratch_path

log = logging.getLogger(__name__)

COMPACTED_SCHEMA = {
    "snapshot_id": "bigint",
    "service_date": "date",
    **SNAPSHOT_SCHEMA,
    "lines_query_group": "string",
}
HISTORY_SCHEMA = {**DEPARTURES_SCHEMA, "service_date": "date"}


@dataclass(frozen=True)
class Warehouse:
    """Root directory for job output. Shared tables are declared here; the others are declared with their job."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at ``root``, or a new one in the cluster's shared directory if no root is given."""
        return cls(
            spark, root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(
        self,
        name: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        *,
        regroup: bool = True,
        sort_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return the table stored in the subdirectory ``name``."""
        return StoredTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partition_by,
            file_format,
            regroup,
            sort_by,
        )

    @property
    def compacted_days(self) -> StoredTable:
        """Archive of up to five polls per departure, partitioned by service date."""
        return self.table(
            "compacted_days",
            COMPACTED_SCHEMA,
            ["service_date"],
            BZIP2_CSV,
            regroup=False,
        )

    @property
    def history(self) -> StoredTable:
        """Departures partitioned by service date. Rows with an unparseable date share one partition."""
        return self.table("history", HISTORY_SCHEMA, ["service_date"])

    def manifest(
        self, source: InputTable, with_day: Callable[[DataFrame], DataFrame]
    ) -> DayManifest:
        """Return the manifest that maps an input table's files to the days they contain."""
        return DayManifest(
            source,
            self.table(f"manifests/{source.name}", MANIFEST_SCHEMA, regroup=False),
            with_day,
        )

    def once(self, job: str, step: str, action: Callable[[], Any]) -> Any:
        """Run a step unless it has a completion marker, and return its recorded result.

        An interrupted step leaves no marker and runs again, so ``action`` must be idempotent.
        """
        if self.has_finished(job, step):
            log.info("Skipping %s of %s, which has finished before", step, job)
        else:
            self._progress(job).create(step, json.dumps(action()))
        return json.loads(self._progress(job).read(step))

    def has_finished(self, job: str, step: str) -> bool:
        """Return whether the step has a completion marker."""
        return self._progress(job).has(step)

    def _progress(self, job: str) -> Folder:
        return Folder(self.spark, f"{self.root}/_progress/{job}")


def to_day_partitions(days: Sequence[date] | None) -> list[Partition] | None:
    """Convert dates to partition values for a date-partitioned table. ``None`` means all partitions."""
    return None if days is None else [(day,) for day in days]
