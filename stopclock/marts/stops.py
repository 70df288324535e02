"""Stop reference data and map markers, built from the stop listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.markers import (
    GREEN_TO_RED,
    ORANGE_TO_BLUE,
    marker_colour,
    tooltip_text,
)
from stopclock.functions.services import SERVICE_SORT_WIDTH, extract_service, zero_pad
from stopclock.marts.tallies import (
    LOOKBACK,
    STOP,
    Dimension,
    aggregate_with_dimensions,
    mean_delay,
    measure_aggregates,
    names,
    filter_non_cancelled,
)
from stopclock.operators.lookup import LookupTable

NAME_SEPARATOR = "<br>"

_ROUTE_DIMENSION = Dimension(
    "route",
    "service_name",
    lambda name: zero_pad(extract_service(name), SERVICE_SORT_WIDTH),
)


def stop_positions(stop_listings: DataFrame) -> DataFrame:
    """Return one row per stop, with its coordinates averaged over all listings."""
    return _listed(stop_listings).groupBy("origin_id").agg(*_mean_coordinates())


def stop_details(stop_listings: DataFrame) -> DataFrame:
    """Build the published stop table: one row per stop and distinct name, with the stop's mean coordinates."""
    stop_names_df = _listed(stop_listings).select("origin_id", "stop_name").distinct()
    return LookupTable.of(stop_positions(stop_listings), ["origin_id"]).join(
        stop_names_df
    )


def mappable_stops(stop_listings: DataFrame) -> DataFrame:
    """Return stops that have a latitude, with their distinct names joined by line breaks in ``stop_names``."""
    stop_names = F.array_join(F.sort_array(F.collect_set("stop_name")), NAME_SEPARATOR)
    stops_df = (
        _listed(stop_listings)
        .groupBy("origin_id")
        .agg(*_mean_coordinates(), stop_names.alias("stop_names"))
    )
    return stops_df.filter("latitude_mean IS NOT NULL")


def build_stop_markers(
    measures_df: DataFrame, stop_listings: DataFrame, *dimensions: Dimension
) -> DataFrame:
    """Return delays of non-cancelled departures, coordinates, names and routes per lookback and mappable stop."""
    group_keys = names(LOOKBACK, *dimensions, STOP)
    padded_routes = F.sort_array(F.collect_set(_ROUTE_DIMENSION.name))
    routes = F.array_join(
        F.transform(padded_routes, lambda route: F.regexp_replace(route, "^0+", "")),
        " ",
    )
    stop_stats_df = (
        aggregate_with_dimensions(
            filter_non_cancelled(measures_df),
            _ROUTE_DIMENSION,
            *dimensions,
            LOOKBACK,
            STOP,
        )
        .groupBy(*group_keys)
        .agg(*measure_aggregates(), routes.alias("routes"))
    )
    return stop_stats_df.join(mappable_stops(stop_listings), "origin_id").select(
        *group_keys,
        "delay_count",
        mean_delay(),
        "latitude_mean",
        "longitude_mean",
        "stop_names",
        "routes",
    )


def with_tooltip(markers: DataFrame) -> DataFrame:
    """Add each marker's tooltip text."""
    tooltip_columns = map(F.col, ("stop_names", "routes", "delay_count", "mean_delay"))
    return markers.withColumn("tooltip_text", tooltip_text(*tooltip_columns))


def with_colours(markers: DataFrame) -> DataFrame:
    """Add each marker's colour on the standard and alternative scales."""
    scales = {"marker_colour": ORANGE_TO_BLUE, "marker_colour_alt": GREEN_TO_RED}
    return markers.withColumns(
        {
            name: marker_colour(F.col("mean_delay"), scale)
            for name, scale in scales.items()
        }
    )


def _listed(stop_listings: DataFrame) -> DataFrame:
    return stop_listings.filter("origin_id IS NOT NULL").fillna("", "stop_name")


def _mean_coordinates() -> list[Column]:
    return [
        F.expr(f"avg(nanvl({axis}, NULL)) AS {axis}_mean")
        for axis in ("latitude", "longitude")
    ]
