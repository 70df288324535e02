"""Delay statistics for non-cancelled departures: means, exact percentiles and the distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.numbers import ratio
from stopclock.marts.tallies import (
    DATE,
    DELAY,
    LOOKBACK,
    Dimension,
    filter_known_delays,
    aggregate_with_dimensions,
    mean_delay,
    names,
    filter_non_cancelled,
    sum_where,
    rollup_by_dimensions,
)
from stopclock.operators.rolling import RollingWeekWindow

# Percentiles reported by the delay marts.
PERCENTILES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}

# Means that exclude outliers, mapped to the SQL predicate for the delays they include.
TRIMMED_MEANS = {
    "mean_lte60": "delay_minutes <= 60",
    "mean_lte120": "delay_minutes <= 120",
    "mean_0_to_60": "delay_minutes BETWEEN 0 AND 60",
    "mean_0_to_120": "delay_minutes BETWEEN 0 AND 120",
}


def histogram_percentile(fractions: float | list[float]) -> Column:
    """Compute exact percentiles from a delay histogram. Memory scales with distinct delays, not row count."""
    return F.percentile("delay_minutes", fractions, F.col("row_count"))


def delay_stats(measures_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Compute mean, count, min, max and percentiles per lookback, plus a 7-day rolling mean if grouped by date."""
    group_keys = names(LOOKBACK, *dimensions)
    stats_df = (
        aggregate_with_dimensions(
            filter_non_cancelled(measures_df), *dimensions, LOOKBACK, DELAY
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("delay_sum").alias("delay_sum"),
            F.sum("delay_count").alias("delay_count"),
            F.min("delay_minutes").cast("double").alias("min_delay"),
            histogram_percentile(list(PERCENTILES.values())).alias("percentiles"),
            F.max("delay_minutes").cast("double").alias("max_delay"),
        )
    )
    percentiles = [
        F.get("percentiles", index).alias(name)
        for index, name in enumerate(PERCENTILES)
    ]
    columns = [
        *group_keys,
        mean_delay(),
        "delay_count",
        "min_delay",
        *percentiles,
        "max_delay",
    ]
    if DATE in dimensions:
        rolling_window = RollingWeekWindow(
            [key for key in group_keys if key != DATE.name], DATE.name
        )
        columns.append(
            rolling_window.ratio("delay_sum", "delay_count").alias("rolling_avg_7day")
        )
    return stats_df.select(*columns)


def delay_frequencies(measures_df: DataFrame) -> DataFrame:
    """Count departures by lookback and whole-minute delay."""
    return rollup_by_dimensions(
        filter_known_delays(measures_df), LOOKBACK, DELAY
    ).select("lookback", "delay_minutes", "row_count")


def trimmed_means(measures_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Compute the untrimmed mean delay and the :data:`TRIMMED_MEANS` per lookback."""
    means = [
        ratio(
            sum_where("delay_sum", condition), sum_where("delay_count", condition)
        ).alias(name)
        for name, condition in {"mean_delay": "true", **TRIMMED_MEANS}.items()
    ]
    return (
        aggregate_with_dimensions(
            filter_non_cancelled(measures_df), *dimensions, LOOKBACK, DELAY
        )
        .groupBy(*names(LOOKBACK, *dimensions))
        .agg(*means)
    )
