"""Entry points that run each streaming job over the available data in a directory of input tables.

When called again with the same ``root``, a job resumes from its checkpoint and reads only new files.
Pass a trigger interval as ``every``, e.g. ``"2 minutes"``, to keep it running until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopclock.inputs import open_history, read_tracked_services, read_whitelist
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.tables import read_table, stream_table
from stopclock.streaming.departures import DelayWindowsJob, MergeHistoryJob
from stopclock.streaming.responses import CollectResponsesJob, PollHealthJob
from stopclock.streaming.snapshots import (
    DayCloseJob,
    DelayAlertsJob,
    LatestDeparturesJob,
    SnapshotLogJob,
    SnapshotCompactionJob,
)


def stream_collect_responses(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming raw API responses into snapshot rows and poll error rows, exactly once."""
    return CollectResponsesJob(Warehouse.at(spark, root)).run(
        stream_table(spark, data_dir, "api_responses"), every
    )


def stream_poll_health(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count polls, failures and affected stops per query group and two-minute window."""
    return PollHealthJob(Warehouse.at(spark, root)).run(
        stream_table(spark, data_dir, "api_responses"), every
    )


def stream_latest_departures(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table with the latest estimate for each in-scope departure."""
    job = LatestDeparturesJob(
        Warehouse.at(spark, root), read_tracked_services(spark, data_dir)
    )
    return job.run(stream_table(spark, data_dir, "poll_snapshots"), every)


def stream_snapshot_slots(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compact snapshots continuously, keeping each departure's latest poll and every fifth one before it."""
    job = SnapshotCompactionJob(
        Warehouse.at(spark, root), read_tracked_services(spark, data_dir)
    )
    return job.run(stream_table(spark, data_dir, "poll_snapshots"), every)


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Close each service day at 03:00 the next morning and route late-arriving files to a separate table."""
    job = DayCloseJob(Warehouse.at(spark, root), read_tracked_services(spark, data_dir))
    return job.run(stream_table(spark, data_dir, "poll_snapshots"), every)


def stream_dedupe_snapshots(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming snapshots to a log exactly once, even when files are redelivered."""
    return SnapshotLogJob(Warehouse.at(spark, root)).run(
        stream_table(spark, data_dir, "poll_snapshots"), every
    )


def stream_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when a departure is first reported as cancelled or more than 15 minutes late."""
    job = DelayAlertsJob(
        Warehouse.at(spark, root), read_table(spark, data_dir, "tracked_services")
    )
    return job.run(stream_table(spark, data_dir, "poll_snapshots"), every)


def stream_delay_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain delay and punctuality metrics per line and 30-minute window from incoming departures."""
    return DelayWindowsJob(Warehouse.at(spark, root)).run(
        stream_table(spark, data_dir, "departures"), every
    )


def stream_fold_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge incoming daily extracts into the history, keeping one poll per departure, and compute daily totals."""
    history = open_history(spark, data_dir, root)
    job = MergeHistoryJob(history.warehouse, read_whitelist(spark, data_dir))
    job.start_from(history)
    return job.run(stream_table(spark, data_dir, "daily_extracts"), every)
