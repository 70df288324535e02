"""Downsample the polls of each departure during compaction.

A departure is polled every two minutes for as long as it is listed. The latest poll is treated as
the actual outcome; every fifth poll before it is retained to show how the estimate changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.collection.folders import with_folder_columns
from stopclock.functions.evaluation import all_not_null
from stopclock.functions.moments import folder_day_to_feed_date
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import first_per_key, top_n_per_key
from stopclock.operators.timetable import with_service_date
from stopclock.sources.schemas import DEPARTURE_KEY

# Poll ranks retained by compaction, where rank 0 is a departure's latest poll.
RETAINED_POLL_RANKS = (0, 5, 10, 15, 20)


def build_tracked_lookup(tracked_services: DataFrame) -> LookupTable:
    """Build a lookup table of the services tracked by each query group."""
    return LookupTable.of(tracked_services, ["service_name", "lines_query_group"])


def has_required_keys() -> Column:
    """Return whether the departure key columns and the poll timestamp are all non-null."""
    return all_not_null(*DEPARTURE_KEY, "query_date_unix")


def is_planned_for_folder_day() -> Column:
    """Return whether the planned departure date matches the date of the source folder."""
    return F.col("planned_departure_date") == folder_day_to_feed_date(
        F.col("folder_day")
    )


def filter_in_scope_polls(
    snapshots: DataFrame, tracked_lookup: LookupTable
) -> DataFrame:
    """Keep rows matching their folder's date and group, and add ``service_date`` and ``lines_query_group``.

    A stop's departure board also lists other groups' services and the next day's first buses; those
    are dropped. A bus that is planned for the folder's date but leaves after midnight is kept.
    """
    same_day_polls = with_folder_columns(snapshots.filter(has_required_keys())).filter(
        is_planned_for_folder_day()
    )
    return (
        with_service_date(tracked_lookup.matched(same_day_polls))
        .filter("service_date IS NOT NULL")
        .drop("folder_day")
    )


def latest_first_order(*tie_breakers: Column | str) -> list[Column | str]:
    """Return the sort order for polls: poll time descending, then ``tie_breakers``."""
    return [F.desc("query_date_unix"), *tie_breakers]


def latest_polls(polls: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Return the latest poll for each departure, resolving equal poll times with ``tie_breakers``."""
    return first_per_key(polls, DEPARTURE_KEY, latest_first_order(*tie_breakers))


def recent_polls(polls: DataFrame) -> DataFrame:
    """Return each departure's polls up to the highest retained rank, with a zero-based ``poll_rank``."""
    ranked_polls = top_n_per_key(
        polls,
        DEPARTURE_KEY,
        latest_first_order("snapshot_id"),
        max(RETAINED_POLL_RANKS) + 1,
        "poll_rank",
    )
    return ranked_polls.withColumn("poll_rank", F.col("poll_rank") - 1)


def filter_retained_polls(ranked_polls: DataFrame) -> DataFrame:
    """Filter the output of :func:`recent_polls` to the ranks that compaction retains."""
    return ranked_polls.filter(F.col("poll_rank").isin(*RETAINED_POLL_RANKS))


def retained_poll_count(poll_count: Column) -> Column:
    """Return how many of a departure's polls compaction retains, so that reports can skip ranking."""
    return sum(
        ((poll_count > rank).cast("long") for rank in RETAINED_POLL_RANKS),
        start=F.lit(0),
    )
