"""Commands that operate on directories other than the input table directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stopclock.inputs import open_history, read_tracked_services, read_whitelist
from stopclock.plans import day_runs, expiry
from stopclock.plans import restore as restoring
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.landing import LandingFolder
from stopclock.sources.tables import InputTable, read_table
from stopclock.streaming.answers import AnswersToMarts


def follow_answers(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    root: str,
    as_of: datetime | None = None,
    every: str | None = None,
    last_input: bool = False,
) -> DataFrame:
    """Ingest raw response files as they land, add each closed day to the history, and rebuild the marts."""
    lookups = read_tracked_services(spark, data_dir), read_whitelist(spark, data_dir)
    stop_listings = InputTable.within(spark, data_dir, "stop_listings")
    job = AnswersToMarts(
        open_history(spark, data_dir, root), *lookups, stop_listings, as_of
    )
    return job.follow(LandingFolder(spark, landing), every, last_input)


def run_days(
    spark: SparkSession,
    data_dir: str,
    polls: str,
    root: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run the nightly job on each day's poll folder, skipping folders unchanged since the last run."""
    poll_source = day_runs.PollFolders(spark, polls)
    lookups = read_tracked_services(spark, data_dir), read_whitelist(spark, data_dir)
    return day_runs.run_days(
        Warehouse.at(spark, root),
        poll_source,
        poll_source.days() if days is None else days,
        *lookups,
    )


def restore(spark: SparkSession, data_dir: str, downloads: str, root: str) -> DataFrame:
    """Rebuild the history from monthly downloads."""
    return restoring.restore(
        Warehouse.at(spark, root),
        downloads,
        read_table(spark, data_dir, "tracked_services"),
    )


def expire(spark: SparkSession, root: str, grace_hours: float = 24) -> DataFrame:
    """List folders that no table has referenced for the grace period, and delete those that this run wrote."""
    return expiry.expire(Warehouse.at(spark, root), timedelta(hours=grace_hours))


COMMANDS = {
    command.__name__: command for command in (follow_answers, run_days, restore, expire)
}
