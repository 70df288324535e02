"""Delay along routes. Departures are pre-aggregated per service and stop before being joined to routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.marts.tallies import (
    LINE_AND_NETWORK,
    Dimension,
    mean_delay,
    percent_on_time,
    filter_non_cancelled,
    aggregate_measures,
    rollup_by_dimensions,
)
from stopclock.operators.lookup import LookupTable
from stopclock.operators.sequences import with_previous_value
from stopclock.sources.schemas import SERVICE_STOP_KEY

_STOPS_PER_SLICE = 10_000
_ROLE_DIMENSION = Dimension("stop_role", "stop_role")


def compute_delay_by_route_position(
    tallies: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Compute each route stop's mean delay and its change from the nearest earlier stop with a non-null mean."""
    mean_delays = aggregate_measures(
        filter_non_cancelled(tallies), *SERVICE_STOP_KEY
    ).select(*SERVICE_STOP_KEY, "delay_count", mean_delay())
    stops = LookupTable.of_computed(mean_delays, SERVICE_STOP_KEY).join(
        route_stops, "left"
    )
    return with_previous_value(
        stops, ["route_id"], "stop_seq", _STOPS_PER_SLICE, "mean_delay", "earlier"
    ).select(
        "route_id",
        "stop_seq",
        *SERVICE_STOP_KEY,
        F.zeroifnull("delay_count").alias("delay_count"),
        "mean_delay",
        (F.col("mean_delay") - F.col("earlier")).alias("delay_gain"),
    )


def classify_stop_roles(route_stops: DataFrame) -> DataFrame:
    """Label a stop ``first`` if it starts any route of a service, else ``last`` if it ends any, else ``middle``."""
    service_stop = F.struct(*SERVICE_STOP_KEY)
    termini = route_stops.groupBy("route_id").agg(
        F.min_by(service_stop, "stop_seq").alias("first"),
        F.max_by(service_stop, "stop_seq").alias("last"),
    )
    candidate_roles = termini.unpivot(
        [], ["first", "last"], "stop_role", "pair"
    ).select("pair.*", "stop_role")
    candidate_roles = candidate_roles.union(
        route_stops.select(*SERVICE_STOP_KEY, F.lit("middle"))
    )
    # Alphabetical order happens to match role precedence: first < last < middle.
    return candidate_roles.groupBy(*SERVICE_STOP_KEY).agg(
        F.min("stop_role").alias("stop_role")
    )


def compute_punctuality_by_role(
    tallies: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Compute delay and punctuality at the first, last and middle stops, per line and for the network."""
    with_roles = aggregate_measures(
        filter_non_cancelled(tallies), *SERVICE_STOP_KEY
    ).join(classify_stop_roles(route_stops), list(SERVICE_STOP_KEY))
    return rollup_by_dimensions(with_roles, LINE_AND_NETWORK, _ROLE_DIMENSION).select(
        "line",
        "stop_role",
        "row_count",
        mean_delay(),
        percent_on_time(5),
        percent_on_time(7),
    )
