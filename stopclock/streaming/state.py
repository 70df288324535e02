"""Helpers for bounding keyed streaming state without dropping late data.

An event-time watermark on poll time would drop files that land days late. State instead expires by
*processing* time, so no row is ever late. A key whose state has expired starts from empty state,
and the rows it then emits are reconciled with the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keep state on the executors' local disks and upload only each batch's changelog to the checkpoint.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State eviction emits no rows, so it can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

DEFAULT_STATE_RETENTION = "12 hours"


def with_read_time(stream: DataFrame, retention: str) -> DataFrame:
    """Add the micro-batch timestamp as ``read_at``, with a watermark delay of ``retention``.

    A batch replayed after a restart keeps its original timestamp.
    """
    return stream.withColumn("read_at", F.current_timestamp()).withWatermark(
        "read_at", retention
    )


def deduplicate_within_watermark(stream: DataFrame, retention: str) -> DataFrame:
    """Drop duplicates of rows read within the last ``retention``. Duplicates of older rows pass through."""
    return (
        with_read_time(stream, retention)
        .dropDuplicatesWithinWatermark(stream.columns)
        .drop("read_at")
    )
