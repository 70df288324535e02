"""Cleanup utilities that keep a multi-step job's disk and memory usage close to that of its largest step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from stopclock.sources.filesystem import get_file_system, to_hadoop_path
from stopclock.workspace import materialize, new_scratch_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Use small batches because a task holds several copies of each, in the JVM and in Python. Spark's default is 64 MB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024**2


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Write ``rows`` to a new scratch directory and yield a DataFrame that reads it. Delete the directory on exit."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    try:
        with eager_shuffle_cleanup(spark):
            rows.write.option("compression", "zstd").parquet(scratch_dir)
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        hadoop_path = to_hadoop_path(spark, scratch_dir)
        get_file_system(spark, hadoop_path).delete(hadoop_path, True)


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize the small result of large shuffles so that Spark can delete the shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def trigger_driver_cleanup(spark: SparkSession) -> None:
    """Release the broadcasts and query plans left over from earlier steps.

    Spark only cleans these up after a driver garbage collection, which it forces every 30 minutes.
    The C allocator also retains freed off-heap memory, which counts against the container's memory
    limit, so this trims the native heap if the JVM supports it.
    """
    jvm = spark._jvm
    jvm.System.gc()
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is inaccessible, so call it by reflection through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete shuffle files when each query finishes instead of at a later garbage collection."""
    return _temporary_conf_default(spark, SHUFFLE_CLEANUP_SETTING, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, limit the Arrow batches sent to Python to a few megabytes."""
    return _temporary_conf_default(spark, ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Set a Spark config value for the duration of the context, unless the session already sets it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
