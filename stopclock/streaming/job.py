"""Base class for starting and resuming streaming jobs, and idempotent sinks that are safe to replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopclock.operators.layout import deduplicate_for_write
from stopclock.plans.expiry import expire
from stopclock.plans.warehouse import Warehouse
from stopclock.session import small_tasks, temporary_settings
from stopclock.sources.schemas import Schema
from stopclock.sources.store import Partition, StoredTable
from stopclock.workspace import cached

# When set, a running stream deletes folders it wrote once they have been unused for this many hours.
EXPIRY_SETTING = "spark.stopclock.expireAfterHours"
EXPIRY_INTERVAL_SECONDS = 3600


class StreamJob(ABC):
    """A streaming job that maintains the tables under ``streams/<name>`` in a warehouse.

    The checkpoint is stored next to the tables, so restarting on the same warehouse resumes the job.
    Spark replays the last micro-batch after an interruption, so :meth:`store` must be idempotent.
    """

    name: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"2 minutes"``; if unset, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint_path = f"{self.warehouse.root}/streams/{self.name}/_checkpoint"
        # A streaming query copies the session config when it starts.
        with temporary_settings(stream.sparkSession, self.settings), small_tasks(
            stream.sparkSession
        ):
            return (
                writer.foreachBatch(self.store)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Like :meth:`start`, but block until the query terminates and return the result."""
        query = self.start(stream, every)
        retention_hours = self.warehouse.spark.conf.get(EXPIRY_SETTING, None)
        while not query.awaitTermination(EXPIRY_INTERVAL_SECONDS):
            if retention_hours:
                expire(self.warehouse, timedelta(hours=float(retention_hours)))
        return self.result()

    def table(
        self, name: str, schema: Schema, partition_by: Sequence[str]
    ) -> StoredTable:
        """Return the named table under this job's warehouse path."""
        return self.warehouse.table(f"streams/{self.name}/{name}", schema, partition_by)


def merge_batch(
    table: StoredTable,
    batch: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with ``merge_fn`` applied to the union of their rows and the batch.

    The batch ID is committed with the write, so a replayed batch is skipped.
    """
    if table.version().facts.get("batch") != batch_id:
        partitions = _get_partitions_to_scan(table, batch)
        table.replace(
            merge_fn(table.read(partitions).unionByName(batch.select(*table.schema))),
            partitions,
            batch=batch_id,
        )


def append_changes(
    table: StoredTable,
    changes_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch's changes to a merge-on-read table without scanning its existing rows.

    Readers apply ``merge_fn``. It is also used to compact a partition once the stream stops writing to it.
    """
    if table.version().facts.get("batch") == batch_id:
        # The state store only commits a batch once all of its rows have been consumed.
        changes_df.write.save(format="noop", mode="append")
    else:
        table.consolidate(
            still_growing=table.append(changes_df, batch=batch_id), thin=merge_fn
        )


def upsert_rows(table: StoredTable, df: DataFrame, key: Sequence[str]) -> None:
    """Upsert ``df`` into the table, replacing existing rows with the same ``key``."""
    with cached(df):
        existing_df = table.read(_get_partitions_to_scan(table, df))
        table.replace(existing_df.join(df, list(key), "left_anti").unionByName(df))


def append_new_rows(
    table: StoredTable, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Append the rows of ``df`` that are not yet in the table, using a null-safe match on ``key_columns``.

    A partition's small appends are compacted once the stream stops writing to it.
    """
    partitions, existing_df = read_overlapping_rows(table, df)
    table.append(_anti_join(df, existing_df, key_columns))
    table.consolidate(still_growing=partitions)


def append_distinct(
    table: StoredTable,
    df: DataFrame,
    key_columns: Sequence[str],
    alike: Sequence[str] = (),
) -> None:
    """Like :func:`append_new_rows`, but also deduplicate ``df``. One shuffle both deduplicates and repartitions."""
    partitions, existing_df = read_overlapping_rows(table, df)
    new_df = deduplicate_for_write(
        _anti_join(df, existing_df, key_columns),
        table.partition_by,
        sized_like=df,
        alike=alike,
    )
    replace(table, regroup=False).append(new_df)
    table.consolidate(still_growing=partitions)


def filter_new_rows(
    table: StoredTable, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that are not yet in the table, using a null-safe match on ``key_columns``."""
    return _anti_join(df, read_overlapping_rows(table, df)[1], key_columns)


def read_overlapping_rows(
    table: StoredTable, df: DataFrame
) -> tuple[list[Partition], DataFrame]:
    """Return the partitions ``df`` affects and their existing rows whose poll time is within its range or null.

    A duplicate has the same poll time as its original, so a batch does not need to scan the whole day.
    """
    poll_time = F.col("query_date_unix")
    ranges_df = df.groupBy(*table.partition_by).agg(F.min(poll_time), F.max(poll_time))
    ranges = ranges_df.collect() if table.version().folders else []
    partitions = [row[:-2] for row in ranges]
    bounds = [bound for row in ranges for bound in row[-2:] if bound is not None]
    in_range = poll_time.between(min(bounds, default=0), max(bounds, default=0))
    return partitions, table.read(partitions).filter(in_range | poll_time.isNull())


def _anti_join(
    df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    existing_keys_df = existing_df.select(
        F.struct(*key_columns).alias("_seen")
    ).distinct()
    return df.join(
        existing_keys_df, F.struct(*key_columns) == F.col("_seen"), "left_anti"
    )


def _get_partitions_to_scan(table: StoredTable, df: DataFrame) -> list[Partition]:
    """Return the partitions ``df`` affects. If the table is empty, return none without scanning ``df``."""
    return table.partitions_of(df) if table.version().folders else []
