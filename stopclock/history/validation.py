"""Data quality checks run on the history before marts are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import first_per_key
from stopclock.operators.timetable import (
    MAX_PLAUSIBLE_DELAY_MINUTES,
    SERVICE_DAY_START_MINUTE,
    with_delay,
)
from stopclock.sources.schemas import DEPARTURE_KEY, DEPARTURES_SCHEMA, ESTIMATE_COLUMNS
from stopclock.workspace import materialize

# Row-level checks, each mapped to the SQL predicate that is true when a row fails.
VALUE_CHECKS = {
    "bad_planned": "planned_moment IS NULL",
    "bad_actual": "actual_moment IS NULL",
    "before_service_day": f"planned_date IS NOT NULL AND planned_minute < {SERVICE_DAY_START_MINUTE}",
    "extreme_delay": f"abs(delay_minutes) > {MAX_PLAUSIBLE_DELAY_MINUTES}",
    "odd_flag": "is_cancelled NOT IN ('True', 'False')",
    "off_whitelist": "NOT listed",
}
CHECKS = (*VALUE_CHECKS, "exact_repeat", "repeated_key")

FAILING_ROWS_SCHEMA = {
    **DEPARTURES_SCHEMA,
    "copies": "bigint",
    "failed_checks": "array<string>",
}

_UNIQUE_KEY = ("lines_query_group", *DEPARTURE_KEY)


def failing_rows(history: DataFrame, whitelist: LookupTable) -> DataFrame:
    """Return the distinct rows that fail any check, with their ``copies`` count and ``failed_checks``.

    When distinct rows share a departure key within a query group, all but the latest fail ``repeated_key``.
    """
    candidates = materialize(_find_suspect_rows(history, whitelist))
    poll = F.struct("query_date_unix", *ESTIMATE_COLUMNS)
    latest = first_per_key(candidates, _UNIQUE_KEY, [poll.desc()]).select(
        *_UNIQUE_KEY, poll.alias("latest_poll")
    )
    duplicate_failures = _matching_condition_names(
        {
            "exact_repeat": F.col("copies") > 1,
            "repeated_key": poll < F.col("latest_poll"),
        }
    )
    checked = candidates.join(latest, list(_UNIQUE_KEY)).withColumn(
        "failed_checks", F.concat("failed_checks", duplicate_failures)
    )
    return checked.filter(F.size("failed_checks") > 0).select(*FAILING_ROWS_SCHEMA)


def count_check_failures(history: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the total and failed row counts for each query group and check."""
    copies = F.col("copies")
    duplicate_counts = {"exact_repeat": copies - 1, "repeated_key": F.lit(1)}
    failure_aggs = [
        F.sum(
            F.when(
                F.array_contains("failed_checks", check),
                duplicate_counts.get(check, copies),
            )
        ).alias(check)
        for check in CHECKS
    ]
    row_counts = history.groupBy("lines_query_group").agg(
        F.count("*").alias("row_count")
    )
    wide_df = row_counts.join(
        failures.groupBy("lines_query_group").agg(*failure_aggs),
        "lines_query_group",
        "left",
    )
    long_df = wide_df.fillna(0).unpivot(
        ["lines_query_group", "row_count"], list(CHECKS), "check_name", "failed_rows"
    )
    return long_df.select("lines_query_group", "check_name", "row_count", "failed_rows")


def _find_suspect_rows(history: DataFrame, whitelist: LookupTable) -> DataFrame:
    """Return the distinct rows that fail a row-level check or may have a duplicate key.

    Duplicates are rare, so candidates are first identified by an 8-byte hash of the key, and only
    those rows are compared in full. A hash collision only adds a harmless false positive.
    """
    hashed = history.withColumn("key_hash", F.xxhash64(*_UNIQUE_KEY))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    flagged = whitelist.flagged(
        LookupTable.of_computed(duplicate_hashes, ["key_hash"]).flagged(
            hashed, "shared"
        ),
        "listed",
    )
    failed_checks = _matching_condition_names(
        {check: F.expr(predicate) for check, predicate in VALUE_CHECKS.items()}
    )
    return (
        with_delay(flagged)
        .withColumn("failed_checks", evaluate_once(failed_checks))
        .filter(F.col("shared") | (F.size("failed_checks") > 0))
        .groupBy(*DEPARTURES_SCHEMA, "failed_checks")
        .agg(F.count("*").alias("copies"))
    )


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(condition, F.lit([name])).otherwise(empty_array)
            for name, condition in conditions.items()
        )
    )
