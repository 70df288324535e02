"""Helpers for repartitioning, replicating and unioning DataFrames."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.sources.filesystem import get_size_and_mtime

# This many departures or polls take 50 to 100 MB in a sort or a hash table.
MAX_ROWS_PER_TASK = 250_000

# The column added by `repartition_for_write` that holds each row's task ID.
TASK_COLUMN = "_task"

_BYTES_PER_CORE = 32 * 1024**2
_MIN_ROWS_PER_TASK = 10_000

# Each partition's rows are counted in up to 2 ** 6 buckets of similar rows.
_BUCKET_BITS = 6


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its file scan is small; otherwise return it unchanged.

    A small scan has too few row groups to keep all cores busy. The shuffle pays off only before
    work that costs much more per row than shuffling does.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(files) < cores
        and sum(get_size_and_mtime(spark, file)[0] for file in files)
        <= cores * _BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``df`` by ``keys`` with an explicit partition count, so adaptive execution does not coalesce it.

    Adaptive execution coalesces by size in bytes, which misjudges stages whose cost is not driven by data size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that fits each task's share of ``n_rows`` in memory and uses all cores when worthwhile."""
    useful_cores = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, useful_cores, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def repartition_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
    sized_like: DataFrame | None = None,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``df`` so that it can be grouped by ``keys`` and written by partition without another shuffle.

    Output partitions are counted and assigned contiguous row ranges, which are divided into equal-sized tasks: small
    partitions share a task, and large ones are split by ``keys``. Any grouping must include the added :data:`TASK_COLUMN`.
    If ``df`` is expensive to compute, pass the table it was selected from as ``sized_like`` to count that instead.

    Rows with the same values in ``alike``, a subset of ``keys``, are split only at task boundaries. Without it they
    are spread over more tasks as a partition grows, which degrades compression in the shuffle and the output files.
    """
    spark = df.sparkSession
    bucket_key = _partition_bucket_key(partition_by, alike).alias("_partition")
    row_ranges, n_rows = [], 0
    # The collected result grows with the number of partition directories, not the number of rows.
    for bucket_id, row_count in sorted(
        (sized_like or df).groupBy(bucket_key).count().collect()
    ):
        row_ranges.append(
            {"_partition": bucket_id, "_start": n_rows, "_size": row_count}
        )
        n_rows += row_count
    ranges_array = F.from_json(
        F.lit(json.dumps(row_ranges)),
        "array<struct<_partition: long, _start: long, _size: long>>",
    )
    ranges_df = F.broadcast(
        spark.range(1, numPartitions=1).select(F.inline(ranges_array))
    )

    n_tasks = estimate_task_count(spark, n_rows)
    row_offset = F.col("_start") + F.pmod(F.xxhash64(*keys), "_size")
    task_id = F.coalesce((row_offset * n_tasks / max(n_rows, 1)).cast("int"), F.lit(0))
    assigned_df = (
        df.select("*", bucket_key)
        .join(ranges_df, "_partition", "left")
        .select(*df.columns, task_id.alias(TASK_COLUMN))
    )
    return assigned_df.repartitionById(n_tasks, TASK_COLUMN)


def deduplicate_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    sized_like: DataFrame | None = None,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct rows, partitioned by :func:`repartition_for_write` so the writer needs no further shuffle."""
    return (
        repartition_for_write(df, partition_by, df.columns, sized_like, alike)
        .distinct()
        .drop(TASK_COLUMN)
    )


def cross_join_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Replicate each row once for each of a few literal ``values``."""
    return df.withColumn(column, F.explode(F.lit(list(values))))


def create_values_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a few literal values."""
    return cross_join_values(spark.range(1, numPartitions=1), column, values).select(
        column
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and SQL types."""
    typed_nulls = [
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    ]
    return spark.range(0).selectExpr(*typed_nulls).filter("false")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by_expected_keys(
    expected_df: DataFrame, dfs: Sequence[DataFrame]
) -> DataFrame:
    """Count the rows per key in ``dfs``, reporting 0 for keys in ``expected_df`` that have none."""
    keys = expected_df.columns
    weighted_dfs = [
        expected_df.selectExpr(*keys, "0 AS rows"),
        *(df.selectExpr(*keys, "1 AS rows") for df in dfs),
    ]
    return (
        union_by_name(weighted_dfs).groupBy(*keys).agg(F.sum("rows").alias("row_count"))
    )


def _partition_bucket_key(partition_by: Sequence[str], alike: Sequence[str]) -> Column:
    """Return a numeric key for a row's partition and bucket, such that a partition's buckets sort contiguously."""
    partition_hash = F.xxhash64(*partition_by)
    if not alike:
        return partition_hash
    return F.shiftleft(partition_hash, _BUCKET_BITS).bitwiseOR(
        F.pmod(F.xxhash64(*alike), F.lit(1 << _BUCKET_BITS))
    )
