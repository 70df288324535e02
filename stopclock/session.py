"""Spark session helpers for the CLI and for local runs.

The library requires no specific configuration: results do not depend on the session time zone or
ANSI mode, and the departure jobs restore any session settings they change.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

APP_NAME = "stopclock"

# Maximum compressed bytes per task for file scans and shuffle reads. Each holds up to a million departures.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024**2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024**2,
}

_settings_lock = RLock()


def get_cluster_session() -> SparkSession:
    """Return the session configured by ``spark-submit``."""
    return SparkSession.builder.appName(APP_NAME).getOrCreate()


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for tables of megabytes to gigabytes."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Departure tables compress about 30x, so even a small file is worth splitting across tasks.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Listing a few hundred local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # The marts can reuse most of their generated code as long as it stays in the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(APP_NAME).master(f"local[{cores}]")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for a short block, holding a lock so that each thread restores the original values."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            _restore_settings(spark, original_settings)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap partition sizes at :data:`PARTITION_SIZE_SETTINGS` within the block. Lower session values are kept.

    Spark sizes tasks by compressed bytes. The default 128 MB of departures decompresses to gigabytes, which
    makes every sort and hash table spill. Blocks may be nested and may overlap across threads.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _settings_lock:
        sizes = {name: spark.conf.get(name, None) for name in PARTITION_SIZE_SETTINGS}
        oversized = {
            name: size
            for name, size in sizes.items()
            if size is None or parse_bytes(size) > PARTITION_SIZE_SETTINGS[name]
        }
        for name in oversized:
            spark.conf.set(name, PARTITION_SIZE_SETTINGS[name])
    try:
        yield
    finally:
        _restore_settings(spark, oversized)


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
