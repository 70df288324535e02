"""Tests for the helpers that handle key skew and large shuffles."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from stopclock.llm.scratch import SHUFFLE_CLEANUP_SETTING, temporary_table
from stopclock.llm.skew import salted_join
from tests.comparing import settings

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "30",
}


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined_df = salted_join(
            skewed_df,
            skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")),
            "key",
            spread_by="id",
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2_500


def test_temporary_table_deletes_files_and_restores_config(spark):
    with temporary_table(spark.range(3)) as temp_df:
        table_dir = Path(temp_df.inputFiles()[0].removeprefix("file:")).parent
        assert temp_df.count() == 3 and table_dir.exists()
    assert (
        not table_dir.exists() and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )
