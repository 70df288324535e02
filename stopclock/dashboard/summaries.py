"""Headline KPIs and route summary tables for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.moments import parse_feed_date
from stopclock.functions.numbers import (
    percent,
    ratio,
    round_half_even,
    share_as_percent,
    whole,
)
from stopclock.functions.services import extract_service, drop_last_character
from stopclock.marts.headlines import sum_non_cancelled
from stopclock.marts.lookbacks import LOOKBACK_LABELS, LOOKBACKS, RECENT_LOOKBACKS
from stopclock.marts.punctuality import cancellation_aggregates
from stopclock.marts.tallies import (
    CANCELLED,
    LINE,
    LOOKBACK,
    SERVICE,
    Dimension,
    aggregate_with_dimensions,
)
from stopclock.operators.layout import cross_join_values
from stopclock.sources.schemas import INPUT_SCHEMAS, make_uniform_schema

# Route table metrics, mapped to the lookbacks that each is shown for.
_ROUTE_METRIC_LOOKBACKS = {
    "mean": LOOKBACKS,
    "count": LOOKBACKS,
    "perc_lte5": LOOKBACKS,
    "cancel_perc": RECENT_LOOKBACKS,
}
_METRIC_TYPES = {
    "mean": "double",
    "count": "bigint",
    "perc_lte5": "int",
    "cancel_perc": "int",
}
_ZERO_FILLED_METRICS = ("perc_lte5", "cancel_perc")
_METRIC_LOOKBACK_PAIRS = [
    (metric, lookback)
    for metric, lookbacks in _ROUTE_METRIC_LOOKBACKS.items()
    for lookback in reversed(lookbacks)
]
_ROUTE_COLUMNS = {
    f"{metric}_{lookback.suffix}": _METRIC_TYPES[metric]
    for metric, lookback in _METRIC_LOOKBACK_PAIRS
}

LINE_TABLE_SCHEMA = {**INPUT_SCHEMAS["line_names"], **_ROUTE_COLUMNS}
SERVICE_TABLE_SCHEMA = {"service": "string", "line": "string", **_ROUTE_COLUMNS}
HEADLINE_BOX_SCHEMA = {
    **make_uniform_schema("string", "lookback", "line", "count_text", "cancelled_text"),
    "mean_delay": "double",
    **make_uniform_schema("int", "perc_lte5", "cancellation_perc"),
}
PAGE_METRICS_SCHEMA = {
    **make_uniform_schema("string", "page", "lookback"),
    **make_uniform_schema("bigint", "row_count", "cancelled_count"),
    "last_date": "date",
    "mean_delay": "double",
}


def headline_box(kpis_by_line: DataFrame) -> DataFrame:
    """Format the headline KPIs for display, with thousands separators in counts and rounded rates."""
    return kpis_by_line.select(
        "lookback",
        "line",
        F.format_number("row_count", 0).alias("count_text"),
        F.format_number("cancelled_count", 0).alias("cancelled_text"),
        round_half_even(F.col("mean_delay"), 1).alias("mean_delay"),
        whole(share_as_percent(F.col("share_lte5"))).alias("perc_lte5"),
        whole(percent(F.col("cancelled_count"), F.col("row_count"))).alias(
            "cancellation_perc"
        ),
    )


def compute_page_metrics(kpis_by_line: DataFrame, pages: DataFrame) -> DataFrame:
    """Return unformatted header metrics for each page and lookback, with counts of 0 where there is no data."""
    metrics = kpis_by_line.withColumnRenamed("line", "page").withColumns(
        {
            "last_date": parse_feed_date("last_date"),
            "mean_delay": round_half_even(F.col("mean_delay"), 1),
        }
    )
    page_metrics = cross_join_values(pages, "lookback", LOOKBACK_LABELS).join(
        metrics, ["page", "lookback"], "left"
    )
    return page_metrics.fillna(0, ["row_count", "cancelled_count"]).select(
        *PAGE_METRICS_SCHEMA
    )


def compute_route_metrics(
    aggregates: DataFrame, route_dimension: Dimension
) -> DataFrame:
    """Compute mean delay, volume, punctuality and cancellations for each line or service, per lookback."""
    return (
        aggregate_with_dimensions(aggregates, route_dimension, LOOKBACK, CANCELLED)
        .groupBy(route_dimension.name, "lookback")
        .agg(
            ratio(
                sum_non_cancelled("delay_sum"), sum_non_cancelled("delay_count")
            ).alias("mean_delay"),
            sum_non_cancelled("delay_count").alias("delay_count"),
            percent(
                sum_non_cancelled("count_lte5"), sum_non_cancelled("row_count")
            ).alias("perc_lte5"),
            *cancellation_aggregates(),
        )
    )


def compute_route_metrics_from_marts(
    delays: DataFrame,
    on_time: DataFrame,
    cancellations: DataFrame,
    route_dimension: Dimension,
) -> DataFrame:
    """Join the three marts to produce the same metrics as :func:`compute_route_metrics`."""
    join_keys = [route_dimension.name, "lookback"]
    return delays.join(on_time, join_keys, "full").join(
        cancellations, join_keys, "full"
    )


def build_line_table(metrics: DataFrame, line_names: DataFrame) -> DataFrame:
    """Build one wide row of route metrics per named line, including its name and colour."""
    return line_names.join(_pivot_route_metrics(metrics, LINE), "line")


def build_service_table(metrics: DataFrame, tracked_services: DataFrame) -> DataFrame:
    """Build one wide row of route metrics per tracked service, including its line."""
    services = tracked_services.select(
        extract_service(F.col("service_name")).alias("service")
    ).distinct()
    services_with_lines = services.withColumn(
        "line", drop_last_character(F.col("service"))
    )
    return services_with_lines.join(_pivot_route_metrics(metrics, SERVICE), "service")


def _pivot_route_metrics(metrics: DataFrame, route_dimension: Dimension) -> DataFrame:
    """Compute the display values and pivot them to one column per metric and lookback."""
    display_metrics = metrics.withColumns(
        {
            "mean": round_half_even(F.col("mean_delay"), 1),
            "count": F.col("delay_count") + F.zeroifnull("count_true"),
            "perc_lte5": whole(F.col("perc_lte5")),
            "cancel_perc": whole(F.col("cancellation_percentage")),
        }
    )
    agg_exprs = [F.first(metric).alias(metric) for metric in _ROUTE_METRIC_LOOKBACKS]
    pivoted_metrics = (
        display_metrics.groupBy(route_dimension.name)
        .pivot("lookback", LOOKBACK_LABELS)
        .agg(*agg_exprs)
    )
    metric_columns = [
        (F.zeroifnull if metric in _ZERO_FILLED_METRICS else F.col)(
            f"{lookback.label}_{metric}"
        )
        for metric, lookback in _METRIC_LOOKBACK_PAIRS
    ]
    return pivoted_metrics.select(route_dimension.name, *metric_columns).toDF(
        route_dimension.name, *_ROUTE_COLUMNS
    )
