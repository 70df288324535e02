"""Salted join of rows to per-key statistics when the join key is skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm.scratch import eager_shuffle_cleanup
from stopclock.workspace import materialize_with_metrics

SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, key_stats: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` with ``key_stats``, which has one row per key with that key's row count in ``n_rows``.

    Rows are salted by a hash of ``spread_by``. The number of salts scales with each key's count, so only
    hot keys are replicated in ``key_stats``. The hot keys are broadcast: since the counts sum to the
    total, there are fewer than :data:`SALTS_PER_PARTITION` of them per shuffle partition.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        key_stats, metrics = materialize_with_metrics(
            key_stats, total=F.coalesce(F.sum("n_rows"), F.lit(0))
        )
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_salts = F.ceil(
        F.col("n_rows") / max(MIN_ROWS_PER_SALT, metrics["total"] / max_salts)
    )
    hot_keys = key_stats.filter(num_salts > 1).select(
        join_key, num_salts.alias("_slices")
    )
    # Hashing the partition ID also spreads exact duplicate rows across salts, and is stable across task retries.
    hashed_df = df.withColumn("_slice", F.xxhash64(spread_by, F.spark_partition_id()))
    salt = F.pmod("_slice", F.coalesce("_slices", F.lit(1)))
    salted_df = (
        hashed_df.join(F.broadcast(hot_keys), join_key, "left")
        .withColumn("_slice", salt)
        .drop("_slices")
    )
    replicated_stats = key_stats.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_stats, [join_key, "_slice"]).drop("_slice")
