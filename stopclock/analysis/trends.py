"""Line and service trends: weekly rankings, disruptions and days without live tracking.

Departures are pre-aggregated per day, so every window partition here is bounded by the number of
dates or lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.numbers import ratio
from stopclock.marts.delays import histogram_percentile
from stopclock.marts.tallies import (
    DATE,
    DELAY,
    LINE,
    WEEK,
    filter_known_delays,
    aggregate_with_dimensions,
    mean_delay,
    measure_aggregates,
    percent_on_time,
    filter_non_cancelled,
    rollup_by_dimensions,
)
from stopclock.workspace import materialize

# A line counts as disrupted when its daily median delay is at least this many minutes above its overall median.
DISRUPTION_MINUTES = 3

# The number of stops on the shortest route, so a single journey yields at least this many delays.
MIN_DELAYS_ON_FLAT_DAY = 7


def compute_weekly_rankings(tallies: DataFrame) -> DataFrame:
    """Compute each line's weekly punctuality, its value for the previous week, and its rank within the week."""
    weekly_stats = rollup_by_dimensions(
        filter_non_cancelled(tallies), LINE, WEEK
    ).select("line", "week_start", "row_count", mean_delay(), percent_on_time(5))
    previous_week_window = (
        Window.partitionBy("line")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("perc_lte5"))
    return weekly_stats.withColumns(
        {
            "previous_perc_lte5": F.max("perc_lte5").over(previous_week_window),
            "week_rank": F.rank().over(rank_window),
        }
    )


def find_disruptions(tallies: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which a line's median delay was well above its overall median."""
    histogram = materialize(
        aggregate_with_dimensions(filter_known_delays(tallies), LINE, DATE, DELAY)
    )
    median = histogram_percentile(0.5)
    baselines = histogram.groupBy("line").agg(median.alias("usual_delay"))
    daily_stats = histogram.groupBy("line", "planned_date").agg(
        median.alias("median_delay"), *measure_aggregates()
    )
    disrupted_days = daily_stats.join(baselines, "line").filter(
        F.col("median_delay") >= F.col("usual_delay") + DISRUPTION_MINUTES
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    episode_id = F.unix_date("planned_date") - F.row_number().over(
        Window.partitionBy("line").orderBy("planned_date")
    )
    episodes = (
        disrupted_days.withColumn("episode", episode_id)
        .groupBy("line", "usual_delay", "episode")
        .agg(*measure_aggregates())
    )
    return episodes.select(
        "line", "first_date", "last_date", "delay_count", mean_delay(), "usual_delay"
    )


def find_zero_delay_days(tallies: DataFrame) -> DataFrame:
    """Find days on which all of a service's delays are zero, and report its mean delay with and without them."""
    is_zero_delay_day = (F.sum("delay_count") >= MIN_DELAYS_ON_FLAT_DAY) & F.bool_and(
        F.col("delay_minutes") == 0
    )
    daily_stats = (
        filter_non_cancelled(tallies)
        .groupBy("service_name", "planned_date")
        .agg(is_zero_delay_day.alias("flat"), *measure_aggregates())
    )

    def compute_service_mean(condition: str) -> Column:
        service_window = Window.partitionBy("service_name")
        sums = (
            F.sum(F.expr(f"if({condition}, {measure}, 0)"))
            for measure in ("delay_sum", "delay_count")
        )
        return ratio(*(total.over(service_window) for total in sums))

    mean_columns = {
        "mean_delay_all": compute_service_mean("true"),
        "mean_delay_live": compute_service_mean("NOT flat"),
    }
    return (
        daily_stats.withColumns(mean_columns)
        .filter("flat")
        .select("service_name", "planned_date", "delay_count", *mean_columns)
    )
