"""The typed analysis table: one row per departure, with every dimension the marts group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.moments import (
    day_type,
    hour_of,
    moment_to_timestamp,
    format_time_bucket,
)
from stopclock.functions.services import extract_line, extract_service
from stopclock.marts.tallies import to_departure_measures


def enrich_with_derived_columns(departures: DataFrame) -> DataFrame:
    """Derive timestamps, delay, calendar columns, time buckets, service and line without a shuffle."""
    planned_minute = F.col("planned_minute")
    service_name = F.col("service_name")
    return to_departure_measures(departures).select(
        "origin_id",
        "service_name",
        "destination_name",
        moment_to_timestamp(F.col("planned_moment")).alias("planned_at"),
        moment_to_timestamp(F.col("actual_moment")).alias("actual_at"),
        "delay_minutes",
        "planned_date",
        hour_of(planned_minute).alias("planned_hour"),
        "day_of_week",
        day_type(F.col("weekend")).alias("day_type"),
        format_time_bucket(planned_minute, 15).alias("bucket_15"),
        format_time_bucket(planned_minute, 30).alias("bucket_30"),
        extract_service(service_name).alias("service"),
        extract_line(service_name).alias("line"),
        F.expr("int(cancelled IS TRUE) AS cancelled"),
    )
