"""Change history and accuracy of live departure estimates across polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.compaction import has_required_keys
from stopclock.collection.folders import with_folder_columns
from stopclock.functions.evaluation import all_not_null
from stopclock.functions.moments import local_timestamp, moment_to_timestamp
from stopclock.functions.numbers import floor_to, has_three_distinct, ratio
from stopclock.functions.services import is_running
from stopclock.operators.layout import estimate_task_count
from stopclock.operators.sequences import collapse_consecutive_runs, with_previous_value
from stopclock.operators.timetable import with_delay
from stopclock.sources.schemas import DEPARTURE_KEY, ESTIMATE_COLUMNS

LEAD_STEP_SECONDS = 600
CLOSE_ESTIMATE_MINUTES = 2

# A departure counts as vanished if it appears in at least three polls, then is missing more than this long before it is due.
VANISHING_MARGIN_SECONDS = 120

# Polls are sorted within time buckets of this length. At that point each key has at most one row per second.
_SLICE_SECONDS = 6 * 60 * 60


def build_estimate_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive polls in which a departure's estimate and cancellation flag are unchanged."""
    polls = snapshots.filter(has_required_keys())
    num_tasks = estimate_task_count(snapshots.sparkSession, snapshots.count())
    runs = collapse_consecutive_runs(
        polls,
        DEPARTURE_KEY,
        ["query_date_unix"],
        _SLICE_SECONDS,
        ESTIMATE_COLUMNS,
        tie_breakers=["snapshot_id"],
        tasks=num_tasks,
    )
    return runs.selectExpr(
        *DEPARTURE_KEY,
        "int(run_no) AS version_no",
        *ESTIMATE_COLUMNS,
        "first.query_date_unix AS first_seen_unix",
        "last.query_date_unix AS last_seen_unix",
        "next.query_date_unix AS replaced_unix",
        "row_count AS poll_count",
    )


def build_estimate_pairs(extracts: DataFrame) -> DataFrame:
    """Pair each earlier poll's ``early_delay`` with the departure's ``final_delay``, where neither poll is cancelled.

    ``lead_minutes`` is the time between the two polls, rounded to the nearest ten minutes.
    """
    # Delays are numeric, so both min_by and max_by run as hash aggregates and avoid a sort.
    delay = F.when(is_running(F.col("is_cancelled")), F.col("delay_minutes"))
    poll_delays = (
        with_delay(extracts.filter(has_required_keys()))
        .groupBy(*DEPARTURE_KEY, F.col("query_date_unix").alias("early_unix"))
        .agg(F.min_by(delay, "extract_row_id").alias("early_delay"))
    )
    # The extra grouping key forces a separate shuffle on this side, which lets Spark split skewed join partitions.
    final_delays = poll_delays.groupBy(F.xxhash64(*DEPARTURE_KEY), *DEPARTURE_KEY).agg(
        F.max("early_unix").alias("final_unix"),
        F.max_by("early_delay", "early_unix").alias("final_delay"),
    )
    lead_seconds = F.col("final_unix") - F.col("early_unix")
    lead_minutes = (
        floor_to(lead_seconds + LEAD_STEP_SECONDS // 2, LEAD_STEP_SECONDS) / 60
    ).cast("long")
    pairs = (
        poll_delays.join(final_delays, list(DEPARTURE_KEY))
        .filter(lead_seconds > 0)
        .dropna()
    )
    return pairs.select(
        "service_name", lead_minutes.alias("lead_minutes"), "early_delay", "final_delay"
    )


def compute_estimate_errors(pairs: DataFrame) -> DataFrame:
    """Compute the error of earlier estimates against the final delay, per service and lead time."""
    error = F.col("final_delay") - F.col("early_delay")
    return pairs.groupBy("service_name", "lead_minutes").agg(
        F.count("*").alias("pair_count"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        ratio(F.count_if(F.abs(error) <= CLOSE_ESTIMATE_MINUTES), F.count("*")).alias(
            "share_within_2"
        ),
    )


def find_vanished_departures(snapshots: DataFrame) -> DataFrame:
    """Find likely no-shows: departures missing from the stop's next poll although not yet due."""
    observation = F.struct("file_path", "query_date_unix", *ESTIMATE_COLUMNS)
    sort_key = F.struct("query_date_unix", F.bitwise_not("snapshot_id"))
    last_observations = (
        snapshots.filter(has_required_keys())
        .groupBy(F.xxhash64(*DEPARTURE_KEY), *DEPARTURE_KEY)
        .agg(
            F.max_by(observation, sort_key).alias("sighting"),
            has_three_distinct("query_date_unix").alias("watched"),
        )
        .filter(F.col("watched") & is_running(F.col("sighting.is_cancelled")))
        .select(*DEPARTURE_KEY, "sighting.*")
    )
    candidates = with_delay(
        _with_next_poll(
            with_folder_columns(last_observations), with_folder_columns(snapshots)
        )
    )
    estimated_at = moment_to_timestamp(F.col("actual_moment"))
    cutoff = F.timestamp_add(
        "SECOND",
        F.lit(VANISHING_MARGIN_SECONDS),
        local_timestamp(F.col("next_poll_unix")),
    )
    return candidates.filter(estimated_at > cutoff).select(
        *DEPARTURE_KEY,
        estimated_at.alias("estimated_at"),
        F.col("query_date_unix").alias("last_seen_unix"),
        "next_poll_unix",
    )


def _with_next_poll(observations: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``next_poll_unix``, the time at which the same query group next polled the stop.

    Only distinct poll times are sorted, so a hub with many departures does not skew the sort.
    """
    poll_key = ["origin_id", "lines_query_group", "query_date_unix"]
    poll_times = (
        polls.filter(all_not_null(*poll_key))
        .select(*poll_key)
        .distinct()
        .withColumn("place", -F.col("query_date_unix"))
    )
    next_polls = with_previous_value(
        poll_times,
        poll_key[:2],
        "place",
        _SLICE_SECONDS,
        "query_date_unix",
        "next_poll_unix",
    )
    return observations.join(next_polls.drop("place"), poll_key)
