"""KPIs for volume, coverage, cancellations and punctuality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.moments import format_feed_date
from stopclock.functions.numbers import ratio
from stopclock.marts.lookbacks import create_lookbacks_df
from stopclock.marts.tallies import (
    CANCELLED,
    LOOKBACK,
    SERVICE_NAME,
    STOP,
    Dimension,
    aggregate_with_dimensions,
    names,
    sum_where,
)

_COUNT_COLUMNS = [
    "row_count",
    "running_count",
    "stop_count",
    "cancelled_count",
    "service_name_count",
]


def sum_non_cancelled(measure: str) -> Column:
    """Sum a measure over non-cancelled departures, returning null if there are none."""
    return sum_where(measure, "cancelled IS NOT TRUE")


def compute_kpis(measures_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Compute KPIs for each lookback that has data. Shares range from 0 to 1."""
    aggregated_df = aggregate_with_dimensions(
        measures_df, *dimensions, LOOKBACK, STOP, SERVICE_NAME, CANCELLED
    )
    return aggregated_df.groupBy(*names(LOOKBACK, *dimensions)).agg(
        F.sum("row_count").alias("row_count"),
        F.zeroifnull(sum_non_cancelled("row_count")).alias("running_count"),
        F.count_distinct("origin_id").alias("stop_count"),
        F.zeroifnull(sum_where("row_count", "cancelled")).alias("cancelled_count"),
        format_feed_date(F.min("first_date")).alias("first_date"),
        format_feed_date(F.max("last_date")).alias("last_date"),
        F.count_distinct("service_name").alias("service_name_count"),
        ratio(F.sum("delay_sum"), F.sum("delay_count")).alias(
            "mean_delay_incl_cancelled"
        ),
        ratio(F.sum("count_lte5"), F.sum("row_count")).alias(
            "share_lte5_incl_cancelled"
        ),
        ratio(sum_non_cancelled("delay_sum"), sum_non_cancelled("delay_count")).alias(
            "mean_delay"
        ),
        ratio(sum_non_cancelled("count_lte5"), sum_non_cancelled("row_count")).alias(
            "share_lte5"
        ),
    )


def compute_network_kpis(measures_df: DataFrame) -> DataFrame:
    """Compute network-wide KPIs. Always returns five rows, with zero counts for empty lookbacks."""
    return (
        create_lookbacks_df(measures_df.sparkSession)
        .join(compute_kpis(measures_df), "lookback", "left")
        .fillna(0, _COUNT_COLUMNS)
    )
