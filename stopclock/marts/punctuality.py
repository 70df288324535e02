"""On-time performance and cancellation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from stopclock.functions.numbers import percent, round_half_even
from stopclock.marts.tallies import (
    CANCELLED,
    DATE,
    LOOKBACK,
    ON_TIME_LIMITS,
    Dimension,
    aggregate_with_dimensions,
    names,
    percent_on_time,
    filter_non_cancelled,
    sum_where,
    rollup_by_dimensions,
)
from stopclock.operators.rolling import RollingWeekWindow


def on_time_counts(measures_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Aggregate non-cancelled departures per lookback into row counts, delay totals and on-time counts."""
    return rollup_by_dimensions(
        filter_non_cancelled(measures_df), LOOKBACK, *dimensions
    ).drop("first_date", "last_date")


def on_time_percentages(measures_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Compute the percentage of non-cancelled departures within each on-time threshold, per lookback.

    A null delay counts as not on time. Grouping by date also adds 7-day rolling shares, which
    range from 0 to 1 and exclude null delays.
    """
    group_keys = names(LOOKBACK, *dimensions)
    columns = [*group_keys, *map(percent_on_time, ON_TIME_LIMITS)]
    if DATE in dimensions:
        rolling_window = RollingWeekWindow(
            [key for key in group_keys if key != DATE.name], DATE.name
        )
        for limit in ON_TIME_LIMITS:
            columns.append(
                rolling_window.ratio(f"count_lte{limit}", "delay_count").alias(
                    f"rolling_lte{limit}"
                )
            )
    return on_time_counts(measures_df, *dimensions).select(*columns)


def cancellation_aggregates() -> list[Column]:
    """Return aggregate expressions for the cancelled count, non-cancelled count and cancellation percentage.

    Only departures with a known delay are counted. The cancellation flag was added to the feed later,
    so null flags are excluded rather than treated as non-cancelled. If either category has no
    departures, its count and the percentage are null.
    """
    cancelled_count = sum_where("delay_count", "cancelled")
    non_cancelled_count = sum_where("delay_count", "NOT cancelled")
    percentage = round_half_even(
        percent(cancelled_count, cancelled_count + non_cancelled_count), 1
    )
    return [
        cancelled_count.alias("count_true"),
        non_cancelled_count.alias("count_false"),
        percentage.alias("cancellation_percentage"),
    ]


def cancellation_stats(measures_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Compute the :func:`cancellation_aggregates` per lookback."""
    known_status_df = measures_df.filter("cancelled IS NOT NULL")
    return (
        aggregate_with_dimensions(known_status_df, *dimensions, LOOKBACK, CANCELLED)
        .groupBy(*names(LOOKBACK, *dimensions))
        .agg(*cancellation_aggregates())
    )
