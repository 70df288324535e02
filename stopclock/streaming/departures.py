"""Streaming jobs over completed departures: half-hourly metrics and history upserts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.compaction import latest_first_order
from stopclock.functions.moments import moment_to_timestamp
from stopclock.functions.services import is_running
from stopclock.marts.tallies import (
    ON_TIME_LIMITS,
    to_departure_measures,
    mean_delay,
    measure_aggregates,
    filter_with_line,
    filter_non_cancelled,
)
from stopclock.operators.layout import TASK_COLUMN, repartition_for_write, union_by_name
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import first_per_key
from stopclock.operators.timetable import with_delay, with_service_date
from stopclock.plans.live_history import SEEDED_METADATA, History
from stopclock.plans.warehouse import HISTORY_SCHEMA, Warehouse
from stopclock.session import small_tasks
from stopclock.sources.schemas import (
    DEPARTURE_KEY,
    ESTIMATE_COLUMNS,
    SERVICE_DESTINATION_KEY,
    make_uniform_schema,
)
from stopclock.streaming.job import StreamJob, upsert_rows
from stopclock.streaming.state import (
    DEFAULT_STATE_RETENTION,
    ROCKSDB_STATE_SETTINGS,
    deduplicate_within_watermark,
)
from stopclock.workspace import cached

_WINDOW_SCHEMA = {
    "line": "string",
    "window_start": "timestamp_ntz",
    **make_uniform_schema("bigint", "row_count", "delay_count"),
    "mean_delay": "double",
    **make_uniform_schema("bigint", *(f"count_lte{limit}" for limit in ON_TIME_LIMITS)),
}


class DelayWindowsJob(StreamJob):
    """Maintains delay and punctuality metrics per line and 30-minute window of planned departure time.

    Running aggregates are kept in Spark's state store, using one row per line and window regardless
    of the number of departures. Arbitrarily late rows are therefore included, unless
    ``allowed_lateness`` (such as ``"1 day"``) sets a watermark after which a window is final.
    """

    name = "delay_windows"
    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, allowed_lateness: str | None = None
    ) -> None:
        super().__init__(warehouse)
        self.allowed_lateness = allowed_lateness
        self.windows = self.table(
            "windows", {**_WINDOW_SCHEMA, "month": "date"}, ["month"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Event time is local wall-clock time treated as UTC, so DST transitions neither split nor duplicate a window.
        event_time = F.timestamp_seconds(F.col("planned_moment") * 60)
        departures = filter_with_line(
            filter_non_cancelled(to_departure_measures(stream))
        ).withColumn("event_time", event_time)
        if self.allowed_lateness:
            departures = departures.withWatermark("event_time", self.allowed_lateness)
        aggregated = departures.groupBy(
            "line", F.window("event_time", "30 minutes")
        ).agg(*measure_aggregates())
        window_start = moment_to_timestamp(F.expr("unix_seconds(window.start) DIV 60"))
        derived_columns = {
            "window_start": window_start,
            "mean_delay": mean_delay(),
            "month": F.trunc("first_date", "month"),
        }
        return aggregated.withColumns(derived_columns).select(*self.windows.schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        upsert_rows(self.windows, batch, ["line", "window_start"])

    def result(self) -> DataFrame:
        return self.windows.read().select(*_WINDOW_SCHEMA)


class MergeHistoryJob(StreamJob):
    """Upserts daily extracts into the warehouse history, keeping exactly one poll per departure.

    Each row keeps its source ``extract_row_id``, so ties between polls are broken deterministically
    regardless of batch boundaries. Duplicates that arrive within the ``memory`` retention period are
    dropped using the state store. All other rows are merged with their stored day partition, which is
    rewritten only if a row is inserted or updated.
    """

    name = "folded_history"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        warehouse: Warehouse,
        whitelist: LookupTable,
        memory: str = DEFAULT_STATE_RETENTION,
    ) -> None:
        super().__init__(warehouse)
        self.whitelist, self.memory = whitelist, memory
        self.history = replace(
            warehouse.history,
            schema={**HISTORY_SCHEMA, "extract_row_id": "bigint"},
            regroup=False,
        )

    def start_from(self, history: History) -> None:
        """Deduplicate the history, including the seed, to one whitelisted poll per departure. No-op if already done."""
        if not self.history.version().facts.get("folded"):
            history_df = union_by_name(
                [self.history.read([]), with_service_date(history.read())]
            )
            with small_tasks(self.warehouse.spark):
                deduplicated_df = _deduplicate_polls(
                    self.whitelist.matched_in_place(history_df), sized_like=history_df
                )
                self.history.overwrite(deduplicated_df, folded=True, **SEEDED_METADATA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        whitelisted_df = with_service_date(self.whitelist.matched(stream)).select(
            *self.history.schema
        )
        return deduplicate_within_watermark(whitelisted_df, self.memory)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("is_new", F.lit(True))) as new_df:
            existing_df = self.history.read(
                self.history.partitions_of(new_df)
            ).withColumn("is_new", F.lit(False))
            with cached(
                _deduplicate_polls(existing_df.unionByName(new_df), "is_new")
            ) as merged_df:
                if changed_partitions := self.history.partitions_of(
                    merged_df.filter("is_new")
                ):
                    self.history.replace(
                        self.history.within(merged_df, changed_partitions),
                        changed_partitions,
                    )

    def result(self) -> DataFrame:
        """Return totals per planned departure date from the stored history."""
        not_cancelled = is_running(F.col("is_cancelled"))
        return (
            with_delay(self.history.read())
            .groupBy("planned_departure_date")
            .agg(
                F.count("*").alias("departure_count"),
                F.count_if(~not_cancelled).alias("cancelled_count"),
                F.zeroifnull(
                    F.sum(F.when(not_cancelled, F.col("delay_minutes")))
                ).alias("delay_sum"),
                F.max("query_date_unix").alias("latest_poll_unix"),
            )
        )


def _deduplicate_polls(
    df: DataFrame, *extra_tiebreakers: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Return the latest poll for each departure. Each task holds few days, so writing needs no further shuffle."""
    tiebreakers = map(
        F.asc_nulls_last,
        ("extract_row_id", *ESTIMATE_COLUMNS, "lines_query_group", *extra_tiebreakers),
    )
    repartitioned_df = repartition_for_write(
        df, ["service_date"], DEPARTURE_KEY, sized_like, alike=SERVICE_DESTINATION_KEY
    )
    return first_per_key(
        repartitioned_df,
        [TASK_COLUMN, *DEPARTURE_KEY],
        latest_first_order(*tiebreakers),
    ).drop(TASK_COLUMN)
