"""Definitions of the nightly marts and the three summary tables they are built from."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.marts.delays import PERCENTILES, delay_frequencies, delay_stats
from stopclock.marts.headlines import compute_kpis, compute_network_kpis
from stopclock.marts.punctuality import cancellation_stats, on_time_percentages
from stopclock.marts.stops import build_stop_markers, with_colours, with_tooltip
from stopclock.marts.tallies import (
    DATE,
    DAY_OF_WEEK,
    DAY_TYPE,
    DELAY,
    HALF_HOUR,
    LINE,
    LINE_AND_NETWORK,
    LOOKBACK,
    ON_TIME_LIMITS,
    QUARTER_HOUR,
    SERVICE,
    STOP,
    Dimension,
    measure_aggregates,
)
from stopclock.sources.schemas import Schema, make_uniform_schema
from stopclock.workspace import materialize

Grain = tuple[str, ...]
"""The grouping columns of a summary table, excluding its period column."""

# The cardinality of the first two is bounded by the calendar and the service list; the third grows with the stop count.
DATE_GRAIN: Grain = (
    "service_name",
    "cancelled",
    "delay_minutes",
    "planned_date",
    "day_of_week",
)
TIME_GRAIN: Grain = (
    "service_name",
    "cancelled",
    "delay_minutes",
    "quarter_hour",
    "weekend",
)
STOP_GRAIN: Grain = ("service_name", "cancelled", "origin_id")
GRAINS = (DATE_GRAIN, TIME_GRAIN, STOP_GRAIN)


@dataclass(frozen=True)
class Mart:
    """A materialized mart. ``build`` computes it from the summary at its ``grain`` and the stop listings."""

    grain: Grain
    build: Callable[[DataFrame, DataFrame], DataFrame]
    schema: Schema
    sort_by: Sequence[str] = ()


def aggregate_by_grain(
    measures_df: DataFrame, grains: Sequence[Grain], period_column: str = "recency"
) -> DataFrame:
    """Aggregate measures per period at each grain in one pass. The ``grain`` column indexes :data:`GRAINS`."""
    grouping_sets = [list(dict.fromkeys([period_column, *grain])) for grain in grains]
    attributes = list(
        dict.fromkeys(
            attribute for grouping_set in grouping_sets for attribute in grouping_set
        )
    )
    grouping_ids = [
        int(
            "".join(
                "0" if attribute in grouping_set else "1" for attribute in attributes
            ),
            2,
        )
        for grouping_set in grouping_sets
    ]
    grain_index_by_id = F.map_from_arrays(
        F.lit(grouping_ids), F.lit([GRAINS.index(grain) for grain in grains])
    )
    grouped = measures_df.groupingSets(grouping_sets, *attributes)
    return grouped.agg(
        grain_index_by_id[F.grouping_id().cast("int")].alias("grain"),
        *measure_aggregates(),
    )


def materialize_by_grain(aggregated_df: DataFrame) -> dict[Grain, DataFrame]:
    """Materialize :func:`aggregate_by_grain` output in the shared directory and return one DataFrame per grain."""
    materialized_df = materialize(aggregated_df, partition_by=["grain"])
    return {
        grain: materialized_df.filter(F.col("grain") == index)
        for index, grain in enumerate(GRAINS)
    }


def _keys(*dimensions: Dimension) -> Schema:
    return {dimension.name: dimension.sql_type for dimension in (LOOKBACK, *dimensions)}


def _delay_mart(*dimensions: Dimension) -> Mart:
    stat_columns = [
        "min_delay",
        *PERCENTILES,
        "max_delay",
        *(["rolling_avg_7day"] if DATE in dimensions else []),
    ]
    schema = {
        **_keys(*dimensions),
        "mean_delay": "double",
        "delay_count": "bigint",
        **make_uniform_schema("double", *stat_columns),
    }
    return Mart(
        TIME_GRAIN if DAY_TYPE in dimensions else DATE_GRAIN,
        lambda summary, _: delay_stats(summary, *dimensions),
        schema,
    )


def _on_time_mart(*dimensions: Dimension) -> Mart:
    prefixes = ("perc", "rolling") if DATE in dimensions else ("perc",)
    metric_schema = make_uniform_schema(
        "double",
        *(f"{prefix}_lte{limit}" for prefix in prefixes for limit in ON_TIME_LIMITS),
    )
    return Mart(
        DATE_GRAIN,
        lambda summary, _: on_time_percentages(summary, *dimensions),
        {**_keys(*dimensions), **metric_schema},
    )


def _cancellation_mart(dimension: Dimension) -> Mart:
    schema = {
        **_keys(dimension),
        "count_true": "bigint",
        "count_false": "bigint",
        "cancellation_percentage": "double",
    }
    return Mart(
        DATE_GRAIN, lambda summary, _: cancellation_stats(summary, dimension), schema
    )


def _map_mart(*dimensions: Dimension) -> Mart:
    def build(summary: DataFrame, stop_listings: DataFrame) -> DataFrame:
        return with_colours(
            with_tooltip(build_stop_markers(summary, stop_listings, *dimensions))
        )

    schema = {
        **_keys(*dimensions, STOP),
        "delay_count": "bigint",
        **make_uniform_schema(
            "double", "mean_delay", "latitude_mean", "longitude_mean"
        ),
        **make_uniform_schema(
            "string",
            "stop_names",
            "routes",
            "tooltip_text",
            "marker_colour",
            "marker_colour_alt",
        ),
    }
    return Mart(STOP_GRAIN, build, schema)


_DISTRIBUTION_MART = Mart(
    DATE_GRAIN,
    lambda summary, _: delay_frequencies(summary),
    {**_keys(DELAY), "row_count": "bigint"},
    sort_by=("-row_count", "delay_minutes"),
)

_KPI_MART = Mart(
    STOP_GRAIN,
    lambda summary, _: compute_network_kpis(summary),
    {
        **_keys(),
        **make_uniform_schema(
            "bigint", "row_count", "running_count", "stop_count", "cancelled_count"
        ),
        **make_uniform_schema("string", "first_date", "last_date"),
        "service_name_count": "bigint",
        **make_uniform_schema(
            "double",
            "mean_delay_incl_cancelled",
            "share_lte5_incl_cancelled",
            "mean_delay",
            "share_lte5",
        ),
    },
)

# Marts keyed by the names the dashboard uses to request them.
MARTS = {
    "StopMap": _map_mart(),
    "StopMap_Line": _map_mart(LINE),
    "SummaryTable": _KPI_MART,
    "MeanBy_Date": _delay_mart(DATE),
    "MeanBy_DayOfWeek": _delay_mart(DAY_OF_WEEK),
    "MeanBy_TimeOfDay30MinBuckets_WeekdayOrWeekend": _delay_mart(HALF_HOUR, DAY_TYPE),
    "MeanBy_TimeOfDay15MinBuckets_WeekdayOrWeekend": _delay_mart(
        QUARTER_HOUR, DAY_TYPE
    ),
    "MeanBy_Line": _delay_mart(LINE),
    "MeanBy_Service": _delay_mart(SERVICE),
    "MeanBy_Line_Date": _delay_mart(LINE, DATE),
    "MeanBy_Line_DayOfWeek": _delay_mart(LINE, DAY_OF_WEEK),
    "MeanBy_Line_TimeOfDay30MinBuckets_WeekdayOrWeekend": _delay_mart(
        LINE, HALF_HOUR, DAY_TYPE
    ),
    "PercDelaysBy_Date": _on_time_mart(DATE),
    "PercDelaysBy_Line": _on_time_mart(LINE),
    "PercDelaysBy_Service": _on_time_mart(SERVICE),
    "PercDelaysBy_Line_Date": _on_time_mart(LINE, DATE),
    "CancellationCountBy_Line": _cancellation_mart(LINE),
    "CancellationCountBy_Service": _cancellation_mart(SERVICE),
    "DelayDistribution": _DISTRIBUTION_MART,
}

# MARTS plus the KPIs for each dashboard page. These are the only inputs to publishing.
SERVED_MARTS = {
    "SummaryTable_Line": Mart(
        STOP_GRAIN,
        lambda summary, _: compute_kpis(summary, LINE_AND_NETWORK),
        {**_keys(LINE), **_KPI_MART.schema},
    ),
    **MARTS,
}
