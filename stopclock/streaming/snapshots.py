"""Streaming jobs over the snapshot rows in collector files.

A poll lists the next hour's departures, so these tables are partitioned by planned day and hour.
A batch then affects only a couple of hourly partitions rather than the whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.collection.compaction import (
    has_required_keys,
    filter_retained_polls,
    latest_polls,
    recent_polls,
    filter_in_scope_polls,
)
from stopclock.collection.folders import (
    day_cutoff_time,
    with_folder_columns,
    with_folder_date,
)
from stopclock.functions.moments import hour_of, utc_hour
from stopclock.functions.services import is_running
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import first_per_key
from stopclock.operators.timetable import with_delay, with_minute_of_day
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.schemas import (
    DEPARTURE_KEY,
    DEPARTURES_SCHEMA,
    SNAPSHOT_SCHEMA,
    make_uniform_schema,
)
from stopclock.streaming.job import (
    StreamJob,
    append_changes,
    append_distinct,
    append_new_rows,
    merge_batch,
)
from stopclock.streaming.state import (
    DEFAULT_STATE_RETENTION,
    ROCKSDB_STATE_SETTINGS,
    with_read_time,
)
from stopclock.workspace import run_concurrently

# A departure triggers an alert once its reported delay exceeds this threshold.
ALERT_DELAY_MINUTES = 15

_PLANNED_HOUR_PARTITION_SCHEMA = {"service_date": "date", "planned_hour": "int"}
_POLL_HOUR_PARTITION_SCHEMA = {"folder_date": "date", "poll_hour": "int"}
_POLL_SCHEMA = {"snapshot_id": "bigint", **DEPARTURES_SCHEMA}
_LOG_SCHEMA = {"file_path": "string", **SNAPSHOT_SCHEMA}
_ALERT_SCHEMA = {
    **{column: DEPARTURES_SCHEMA[column] for column in DEPARTURE_KEY},
    "alert_kind": "string",
    **make_uniform_schema("bigint", "first_seen_unix", "delay_minutes"),
}


class FilteredPollJob(StreamJob):
    """Base class for jobs that process only the polls matching their folder's day and query group."""

    def __init__(self, warehouse: Warehouse, tracked_lookup: LookupTable) -> None:
        super().__init__(warehouse)
        self.tracked = tracked_lookup

    def prepare(self, stream: DataFrame) -> DataFrame:
        in_scope_df = with_minute_of_day(
            filter_in_scope_polls(stream, self.tracked),
            "planned_departure_time",
            "planned_minute",
        )
        return in_scope_df.select(
            *_POLL_SCHEMA, "landed_unix", "service_date", _planned_hour()
        )


class LatestDeparturesJob(FilteredPollJob):
    """Maintains each departure's latest estimate. A late-arriving older poll never overwrites a newer one.

    The state store holds each departure's latest poll within the current processing-time window of
    length ``memory``. A batch writes only the departures whose latest poll arrived in that batch.
    """

    name = "latest_departures"
    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        warehouse: Warehouse,
        tracked_lookup: LookupTable,
        memory: str = DEFAULT_STATE_RETENTION,
    ) -> None:
        super().__init__(warehouse, tracked_lookup)
        self.memory = memory
        self.latest = self.table(
            "departures",
            {**_POLL_SCHEMA, **_PLANNED_HOUR_PARTITION_SCHEMA},
            list(_PLANNED_HOUR_PARTITION_SCHEMA),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        polls_df = with_read_time(super().prepare(stream), self.memory)
        # Bitwise NOT reverses the sort order, so max() breaks ties by lowest ID, then earliest read time.
        sort_exprs = [
            "query_date_unix AS polled",
            "~snapshot_id AS id_order",
            "~unix_micros(read_at) AS read_order",
        ]
        value_columns = [
            column for column in self.latest.schema if column not in DEPARTURE_KEY
        ]
        latest_df = polls_df.groupBy(
            *DEPARTURE_KEY, F.window("read_at", self.memory)
        ).agg(
            F.max(F.struct(*map(F.expr, sort_exprs), *value_columns)).alias("best"),
            F.max(F.unix_micros("read_at")).alias("last_read"),
        )
        return latest_df.filter("~best.read_order = last_read").select(
            *DEPARTURE_KEY, *(f"best.{name}" for name in value_columns)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        append_changes(self.latest, batch, batch_id, _get_latest_polls)

    def result(self) -> DataFrame:
        return _get_latest_polls(self.latest.read()).select(*_POLL_SCHEMA)


class SnapshotCompactionJob(FilteredPollJob):
    """Compacts snapshots continuously.

    Each new poll shifts the ranks of older ones, so polls between the retained ranks are stored too,
    and ranking happens at read time. A batch writes only its own polls. A poll past the last retained
    rank can never qualify again, so it is dropped when its hourly partition is compacted.
    """

    name = "snapshot_slots"

    def __init__(self, warehouse: Warehouse, tracked_lookup: LookupTable) -> None:
        super().__init__(warehouse, tracked_lookup)
        self.polls = self.table(
            "polls",
            {**_POLL_SCHEMA, **_PLANNED_HOUR_PARTITION_SCHEMA},
            list(_PLANNED_HOUR_PARTITION_SCHEMA),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        append_changes(self.polls, recent_polls(batch), batch_id, recent_polls)

    def result(self) -> DataFrame:
        return filter_retained_polls(recent_polls(self.polls.read())).select(
            "snapshot_id", "poll_rank", *DEPARTURES_SCHEMA
        )


class DayCloseJob(FilteredPollJob):
    """Builds each service day from files that landed before its cutoff and routes later ones to a separate table.

    Lateness is based on landing time rather than processing time, so a backlog does not affect the results.
    """

    name = "day_close"

    def __init__(self, warehouse: Warehouse, tracked_lookup: LookupTable) -> None:
        super().__init__(warehouse, tracked_lookup)
        self.departures = self.table(
            "departures",
            {**_POLL_SCHEMA, **_PLANNED_HOUR_PARTITION_SCHEMA},
            list(_PLANNED_HOUR_PARTITION_SCHEMA),
        )
        self.late = self.table(
            "late_polls", {**_POLL_SCHEMA, "service_date": "date"}, ["service_date"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("landed_unix") >= day_cutoff_time("service_date")
        writes = [
            lambda: merge_batch(
                self.departures, batch.filter(~is_late), batch_id, _get_latest_polls
            ),
            lambda: append_new_rows(self.late, batch.filter(is_late), ["snapshot_id"]),
        ]
        run_concurrently(batch.sparkSession, writes)

    def closed_by(self, now_unix: int) -> DataFrame:
        """Return the final departures for service days whose cutoff is at or before ``now_unix``."""
        return (
            self.departures.read()
            .filter(day_cutoff_time("service_date") <= now_unix)
            .drop("planned_hour")
        )

    def result(self) -> DataFrame:
        """Return the final departures and late polls, treating all days as closed once the stream has ended."""
        final_df, late_df = (
            table.read().select(
                "snapshot_id",
                F.lit(outcome).alias("outcome"),
                "service_date",
                *DEPARTURES_SCHEMA,
            )
            for table, outcome in ((self.departures, "final"), (self.late, "late"))
        )
        return final_df.union(late_df)


class SnapshotLogJob(StreamJob):
    """Appends each file's distinct rows to a log exactly once, no matter how late a duplicate arrives."""

    name = "snapshot_log"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.log = self.table(
            "snapshots",
            {**_LOG_SCHEMA, **_POLL_HOUR_PARTITION_SCHEMA},
            list(_POLL_HOUR_PARTITION_SCHEMA),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        poll_hour = utc_hour("query_date_unix").alias("poll_hour")
        return with_folder_date(with_folder_columns(stream)).select(
            *_LOG_SCHEMA, "folder_date", poll_hour
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        append_distinct(self.log, batch, list(_LOG_SCHEMA), alike=["file_path"])

    def result(self) -> DataFrame:
        return self.log.read().select(*_LOG_SCHEMA)


class DelayAlertsJob(StreamJob):
    """Emits one alert when a departure is first reported cancelled, and one when it first exceeds the delay threshold.

    An alert is not retracted if the departure recovers, but a late-arriving earlier poll corrects it.
    """

    name = "delay_alerts"

    def __init__(self, warehouse: Warehouse, tracked_services: DataFrame) -> None:
        super().__init__(warehouse)
        self.tracked = LookupTable.of(
            tracked_services.select("service_name"), ["service_name"]
        )
        schema = {
            **_ALERT_SCHEMA,
            "snapshot_id": "bigint",
            **_PLANNED_HOUR_PARTITION_SCHEMA,
        }
        self.alerts = self.table("alerts", schema, list(_PLANNED_HOUR_PARTITION_SCHEMA))

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_cancelled = ~is_running(F.col("is_cancelled"))
        is_delayed = F.col("delay_minutes") > ALERT_DELAY_MINUTES
        polls_df = with_delay(self.tracked.matched(stream.filter(has_required_keys())))
        alert_kind = F.when(is_cancelled, "cancelled").otherwise("delayed")
        alerts_df = polls_df.filter(is_cancelled | is_delayed).withColumn(
            "alert_kind", alert_kind
        )
        renamed_df = alerts_df.withColumnsRenamed(
            {"query_date_unix": "first_seen_unix", "planned_date": "service_date"}
        )
        return renamed_df.select(
            *_ALERT_SCHEMA, "snapshot_id", "service_date", _planned_hour()
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def get_earliest_alerts(alerts_df: DataFrame) -> DataFrame:
            return first_per_key(
                alerts_df,
                [*DEPARTURE_KEY, "alert_kind"],
                ["first_seen_unix", "snapshot_id"],
            )

        merge_batch(self.alerts, batch, batch_id, get_earliest_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*_ALERT_SCHEMA)


def _get_latest_polls(polls: DataFrame) -> DataFrame:
    return latest_polls(polls, "snapshot_id")


def _planned_hour() -> Column:
    return hour_of(F.col("planned_minute")).alias("planned_hour")
