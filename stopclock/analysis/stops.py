"""Stop-level analyses: rankings, colour scales, wait times and area clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopclock.functions.numbers import ratio
from stopclock.functions.services import is_running
from stopclock.marts.stops import mappable_stops, stop_positions
from stopclock.marts.tallies import (
    LINE_AND_NETWORK,
    LOOKBACK,
    STOP,
    mean_delay,
    filter_with_line,
    filter_non_cancelled,
    rollup_by_dimensions,
)
from stopclock.operators.lookup import LookupTable
from stopclock.operators.proximity import with_proximity_group
from stopclock.operators.quantiles import exact_quantiles
from stopclock.operators.ranking import top_n_per_key
from stopclock.operators.timetable import filter_service_hours
from stopclock.workspace import materialize

# Minimum number of non-null delays required for a stop to be ranked.
MIN_DELAYS_PER_STOP = 20
WORST_STOPS = 10
AREA_STEP_METRES = 150

SCALE_QUANTILES = {"scale_min": 0.05, "scale_max": 0.95}

_MEAN_DELAY_BIN_WIDTH = 1 / 1024
_PAGE_KEY = ["lookback", "line"]


def rank_worst_stops(tallies: DataFrame) -> DataFrame:
    """Return the stops with the highest mean delay per lookback and line, along with the line's overall mean."""
    stops = rollup_by_dimensions(
        filter_non_cancelled(tallies), LINE_AND_NETWORK, LOOKBACK, STOP
    )
    line_means = stops.groupBy(*_PAGE_KEY).agg(
        ratio(F.sum("delay_sum"), F.sum("delay_count")).alias("line_mean_delay")
    )
    eligible_stops = stops.filter(
        F.col("delay_count") >= MIN_DELAYS_PER_STOP
    ).withColumn("mean_delay", mean_delay())
    worst_stops = top_n_per_key(
        eligible_stops,
        _PAGE_KEY,
        [F.desc("mean_delay"), "origin_id"],
        WORST_STOPS,
        "stop_rank",
    )
    return worst_stops.select(
        *_PAGE_KEY, "stop_rank", "origin_id", "delay_count", "mean_delay"
    ).join(line_means, _PAGE_KEY)


def compute_colour_scales(tallies: DataFrame, stop_listings: DataFrame) -> DataFrame:
    """Compute the 5th and 95th percentiles of the mappable stops' mean delays, per lookback and line."""
    stops = rollup_by_dimensions(
        filter_non_cancelled(tallies), LINE_AND_NETWORK, LOOKBACK, STOP
    )
    map_stops = stops.join(
        mappable_stops(stop_listings), "origin_id", "left_semi"
    ).select(*_PAGE_KEY, mean_delay())
    limits = exact_quantiles(
        map_stops, _PAGE_KEY, "mean_delay", SCALE_QUANTILES, _MEAN_DELAY_BIN_WIDTH
    )
    return limits.withColumnRenamed("value_count", "stop_count")


def compute_excess_waits(departures: DataFrame) -> DataFrame:
    """Compute the planned, actual and excess mean wait of a randomly arriving passenger, per stop and line.

    For headways ``h`` the mean wait is ``sum(h * h) / (2 * sum(h))``, so it rises when buses bunch or
    are cancelled. Departures are first deduplicated on planned and actual time, so even at the hub the
    size of a daily window partition depends on the minutes in a day rather than the number of buses.
    """
    partition_key = ["origin_id", "line", "planned_date"]
    actual_time = F.when(is_running(F.col("is_cancelled")), F.col("actual_moment"))
    line_departures = filter_with_line(filter_service_hours(departures))
    departure_times = line_departures.select(
        *partition_key,
        F.col("planned_moment").alias("planned"),
        actual_time.alias("actual"),
    )
    time_columns = ("planned", "actual")
    headways = departure_times.distinct().withColumns(
        {
            name: F.col(name)
            - F.lag(name).over(Window.partitionBy(*partition_key).orderBy(name))
            for name in time_columns
        }
    )
    waits = headways.groupBy("origin_id", "line").agg(
        *(F.count_if(F.col(name) > 0).alias(f"{name}_gaps") for name in time_columns),
        *(
            ratio(F.sum(F.pow(name, 2)), 2 * F.sum(name)).alias(f"{name}_wait")
            for name in time_columns
        ),
    )
    return waits.filter("planned_gaps > 0").withColumn(
        "excess_wait", F.col("actual_wait") - F.col("planned_wait")
    )


def cluster_stops_into_areas(tallies: DataFrame, stop_listings: DataFrame) -> DataFrame:
    """Assign each stop with coordinates to an area (a connected component of nearby stops) and add area delay stats."""
    positions = stop_positions(stop_listings).dropna()
    delays = rollup_by_dimensions(filter_non_cancelled(tallies), STOP).select(
        "origin_id", "delay_count", "delay_sum"
    )
    stops = materialize(positions.join(delays, "origin_id", "left"))
    clustered = with_proximity_group(
        stops, "latitude_mean", "longitude_mean", AREA_STEP_METRES, "area"
    )
    clustered = clustered.withColumn(
        "area", F.coalesce("area", F.col("origin_id").cast("string"))
    )
    area_totals = clustered.groupBy("area").agg(
        F.min("origin_id").alias("area_id"),
        F.count("*").alias("area_stops"),
        F.zeroifnull(F.sum("delay_count")).alias("area_delay_count"),
        ratio(F.sum("delay_sum"), F.sum("delay_count")).alias("area_mean_delay"),
    )
    return (
        LookupTable.of_computed(area_totals, ["area"])
        .join(clustered.select("area", "origin_id"))
        .drop("area")
    )
