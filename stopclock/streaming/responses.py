"""Streaming jobs over raw responses from the "next departures" API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.responses import (
    POLL_ERRORS_SCHEMA,
    SIGHTINGS_SCHEMA,
    validate_responses,
    extract_poll_errors,
    extract_poll_outcomes,
    extract_sightings,
)
from stopclock.functions.moments import utc_hour
from stopclock.functions.numbers import floor_to
from stopclock.operators.layout import union_by_name
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.schemas import SNAPSHOT_SCHEMA, make_uniform_schema
from stopclock.streaming.job import StreamJob, append_new_rows, upsert_rows
from stopclock.workspace import cached, run_concurrently

POLL_INTERVAL_SECONDS = 120

_HOURLY_PARTITION_COLUMNS = ("poll_date", "lines_query_group", "poll_hour")
_OUTCOME_SCHEMA = {**POLL_ERRORS_SCHEMA, "listed_count": "int", "poll_hour": "int"}
_HEALTH_SCHEMA = {
    "lines_query_group": "string",
    **make_uniform_schema(
        "bigint",
        "window_start_unix",
        "poll_count",
        "failed_polls",
        "failed_stops",
        "listed_departures",
    ),
}


class CollectResponsesJob(StreamJob):
    """Parses each API response into snapshot rows or a poll error row, exactly once."""

    name = "collection"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.snapshots = self.table(
            "snapshots",
            {**SIGHTINGS_SCHEMA, "poll_hour": "int"},
            _HOURLY_PARTITION_COLUMNS,
        )
        self.errors = self.table(
            "poll_errors",
            {**POLL_ERRORS_SCHEMA, "poll_hour": "int"},
            _HOURLY_PARTITION_COLUMNS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_responses(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as validated_df:
            writes = [
                lambda: append_new_rows(
                    self.snapshots,
                    _with_poll_hour(extract_sightings(validated_df)),
                    ["response_id"],
                ),
                lambda: append_new_rows(
                    self.errors,
                    _with_poll_hour(extract_poll_errors(validated_df)),
                    ["response_id"],
                ),
            ]
            run_concurrently(batch.sparkSession, writes)

    def result(self) -> DataFrame:
        snapshots_df = self.snapshots.read().withColumn("outcome", F.lit("snapshot"))
        errors_df = self.errors.read().withColumns(
            {"outcome": F.lit("error"), "list_position": F.lit(-1)}
        )
        return union_by_name([snapshots_df, errors_df]).select(
            "response_id",
            "list_position",
            "outcome",
            "poll_date",
            "lines_query_group",
            *SNAPSHOT_SCHEMA,
        )


class PollHealthJob(StreamJob):
    """Counts polls, failures and affected stops per query group and polling interval.

    Distinct stop counts are not additive across batches, so each response is recorded as a narrow row
    in an outcomes table, and the hourly partitions a batch affects are re-aggregated from that table.
    """

    name = "poll_health"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.ledger = self.table(
            "outcomes", _OUTCOME_SCHEMA, ["poll_date", "poll_hour"]
        )
        self.figures = self.table(
            "figures", {**_HEALTH_SCHEMA, "poll_date": "date"}, ["poll_date"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_poll_hour(extract_poll_outcomes(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as outcomes_df:
            append_new_rows(self.ledger, outcomes_df, ["response_id"])
            partitions = self.ledger.partitions_of(outcomes_df)
        upsert_rows(
            self.figures,
            _aggregate_poll_health(self.ledger.read(partitions)),
            ["lines_query_group", "window_start_unix"],
        )

    def result(self) -> DataFrame:
        return self.figures.read().select(*_HEALTH_SCHEMA)


def _with_poll_hour(polls_df: DataFrame) -> DataFrame:
    return polls_df.withColumn("poll_hour", utc_hour("query_date_unix"))


def _aggregate_poll_health(outcomes_df: DataFrame) -> DataFrame:
    window_start = floor_to(F.col("query_date_unix"), POLL_INTERVAL_SECONDS).alias(
        "window_start_unix"
    )
    return outcomes_df.groupBy("poll_date", "lines_query_group", window_start).agg(
        F.count("*").alias("poll_count"),
        F.count("reason").alias("failed_polls"),
        F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("origin_id"))).alias(
            "failed_stops"
        ),
        F.sum("listed_count").alias("listed_departures"),
    )
