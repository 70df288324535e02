"""Chart DataFrames. Each is built from a mart whose ``line`` column includes the network-wide rollup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.numbers import floor_to, round_half_even, share_as_percent
from stopclock.marts.lookbacks import (
    LOOKBACK_LABELS,
    FULL_HISTORY,
    each_lookback,
    date_recency,
)

# First and last half-hour buckets shown on the time-of-day chart.
FIRST_SHOWN_BUCKET = "07:00:00"
LAST_SHOWN_BUCKET = "23:00:00"

# Delay thresholds of the on-time series, in minutes. For the full history, only the main one has daily values.
SERIES_LIMITS = (3, 7, 15)
MAIN_SERIES_LIMIT = 7
AXIS_STEP = 10


def build_time_of_day_frame(delays_by_half_hour: DataFrame) -> DataFrame:
    """Return the mean delay per daytime half-hour bucket and day type, rounded to two decimals."""
    daytime_delays = delays_by_half_hour.filter(
        F.col("time_bucket").between(FIRST_SHOWN_BUCKET, LAST_SHOWN_BUCKET)
    )
    return daytime_delays.select(
        "lookback", "line", "time_bucket", "day_type", _round_two_decimals("mean_delay")
    )


def mean_by_date_frame(delays_by_date: DataFrame, today: date) -> DataFrame:
    """Return the daily and seven-day rolling mean delay, rounded to two decimals."""
    return _slice_by_lookback(delays_by_date, today).select(
        "lookback",
        "line",
        "planned_date",
        _round_two_decimals("mean_delay"),
        _round_two_decimals("rolling_avg_7day"),
    )


def on_time_frame(
    on_time_by_date: DataFrame, today: date, limits: Sequence[int] = SERIES_LIMITS
) -> DataFrame:
    """Return daily and seven-day rolling on-time percentages per date and series, rounded to one decimal."""

    def build_series_point(limit: int) -> Column:
        daily_percent = round_half_even(F.col(f"perc_lte{limit}"), 1)
        if limit != MAIN_SERIES_LIMIT:
            daily_percent = F.when(
                F.col("lookback") != FULL_HISTORY.label, daily_percent
            )
        rolling_percent = round_half_even(
            share_as_percent(F.col(f"rolling_lte{limit}")), 1
        )
        return F.struct(
            F.lit(f"{limit} mins").alias("series"),
            daily_percent.alias("daily_perc"),
            rolling_percent.alias("rolling_perc"),
        )

    points = F.inline(F.array(*map(build_series_point, limits)))
    return _slice_by_lookback(on_time_by_date, today).select(
        "lookback", "line", "planned_date", points
    )


def on_time_axis_floor(on_time_by_date: DataFrame, today: date) -> DataFrame:
    """Return each on-time chart's y-axis minimum, low enough for all historical daily values and the visible trend."""
    min_limit = min(SERIES_LIMITS)
    series_by_lookback = _build_full_history_series(on_time_by_date, today).select(
        "*", F.posexplode(F.lit(LOOKBACK_LABELS)).alias("depth", "lookback")
    )
    visible_trend = F.when(
        F.col("depth") < F.col("recency"),
        share_as_percent(F.col(f"rolling_lte{min_limit}")),
    )
    min_percent = F.least(
        F.min(f"perc_lte{min_limit}"), F.min(visible_trend).cast("double")
    )
    return series_by_lookback.groupBy("lookback", "line").agg(
        floor_to(min_percent.cast("int"), AXIS_STEP).alias("y_min")
    )


def build_map_frame(markers: DataFrame) -> DataFrame:
    """Drop markers that cannot be plotted because a coordinate is missing."""
    return markers.dropna(subset=["latitude_mean", "longitude_mean"])


def _build_full_history_series(daily_mart: DataFrame, today: date) -> DataFrame:
    full_history = daily_mart.filter(F.col("lookback") == FULL_HISTORY.label).drop(
        "lookback"
    )
    return full_history.withColumn("recency", date_recency("planned_date", today))


def _slice_by_lookback(daily_mart: DataFrame, today: date) -> DataFrame:
    """Slice the full-history series by lookback, so that rolling values exist from each lookback's first day."""
    return _build_full_history_series(daily_mart, today).withColumn(
        "lookback", each_lookback(F.col("recency"))
    )


def _round_two_decimals(column: str) -> Column:
    return round_half_even(F.col(column), 2).alias(column)
