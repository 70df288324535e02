"""Jobs that publish the data behind the dashboard pages. They read the stored marts, never the history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.dashboard import summaries
from stopclock.dashboard.charts import (
    build_map_frame,
    mean_by_date_frame,
    on_time_axis_floor,
    on_time_frame,
    build_time_of_day_frame,
)
from stopclock.marts.catalogue import MARTS
from stopclock.marts.lookbacks import LOOKBACK_LABELS
from stopclock.marts.tallies import LINE, NETWORK_LABEL, SERVICE, Dimension
from stopclock.operators.layout import (
    count_by_expected_keys,
    create_values_df,
    cross_join_values,
)
from stopclock.operators.lookup import LookupTable
from stopclock.plans.aggregate import mart_table, get_marts_as_of
from stopclock.plans.warehouse import Warehouse
from stopclock.session import small_tasks
from stopclock.sources.schemas import Schema, make_uniform_schema
from stopclock.sources.store import CSV, StoredTable
from stopclock.workspace import run_concurrently


@dataclass(frozen=True)
class ChartFrameSpec:
    """A chart frame's source marts (for the home page and line pages), transformation and output schema."""

    network_mart: str
    line_mart: str
    shape: Callable[[DataFrame, date], DataFrame]
    schema: Schema


CHART_FRAMES = {
    "time_of_day": ChartFrameSpec(
        "MeanBy_TimeOfDay30MinBuckets_WeekdayOrWeekend",
        "MeanBy_Line_TimeOfDay30MinBuckets_WeekdayOrWeekend",
        lambda mart_df, _: build_time_of_day_frame(mart_df),
        {"time_bucket": "string", "day_type": "string", "mean_delay": "double"},
    ),
    "mean_by_date": ChartFrameSpec(
        "MeanBy_Date",
        "MeanBy_Line_Date",
        mean_by_date_frame,
        {
            "planned_date": "date",
            **make_uniform_schema("double", "mean_delay", "rolling_avg_7day"),
        },
    ),
    "on_time": ChartFrameSpec(
        "PercDelaysBy_Date",
        "PercDelaysBy_Line_Date",
        on_time_frame,
        {
            "planned_date": "date",
            "series": "string",
            **make_uniform_schema("double", "daily_perc", "rolling_perc"),
        },
    ),
    "stop_map": ChartFrameSpec(
        "StopMap",
        "StopMap_Line",
        lambda mart_df, _: build_map_frame(mart_df),
        MARTS["StopMap"].schema,
    ),
}
AXIS_FLOOR_FRAME = "on_time_floor"
_FRAMES_AND_FLOORS = {
    **CHART_FRAMES,
    AXIS_FLOOR_FRAME: ChartFrameSpec(
        "PercDelaysBy_Date",
        "PercDelaysBy_Line_Date",
        on_time_axis_floor,
        {"y_min": "int"},
    ),
}
FRAME_MARTS = [
    mart
    for spec in CHART_FRAMES.values()
    for mart in (spec.network_mart, spec.line_mart)
]

SUMMARIES = {
    "headline_box": summaries.HEADLINE_BOX_SCHEMA,
    "lines": summaries.LINE_TABLE_SCHEMA,
    "services": summaries.SERVICE_TABLE_SCHEMA,
}
_ROUTE_MARTS = {
    LINE: ("MeanBy_Line", "PercDelaysBy_Line", "CancellationCountBy_Line"),
    SERVICE: ("MeanBy_Service", "PercDelaysBy_Service", "CancellationCountBy_Service"),
}
SUMMARY_MARTS = ["SummaryTable_Line", *_ROUTE_MARTS[LINE], *_ROUTE_MARTS[SERVICE]]


def frame_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return a frame's CSV table, partitioned by page and lookback. The axis floor table is unpartitioned."""
    schema = {"page": "string", "lookback": "string", **_FRAMES_AND_FLOORS[name].schema}
    return warehouse.table(
        f"frames/{name}",
        schema,
        ["page", "lookback"] if name in CHART_FRAMES else [],
        CSV,
    )


def summary_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the CSV table for the headline box or a route summary."""
    return warehouse.table(f"summaries/{name}", SUMMARIES[name], file_format=CSV)


def page_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of unformatted headline metrics for every published page and lookback."""
    return warehouse.table(
        "summaries/pages", summaries.PAGE_METRICS_SCHEMA, file_format=CSV
    )


def publish_pages(
    warehouse: Warehouse, line_names: DataFrame, tracked_services: DataFrame
) -> DataFrame:
    """Overwrite all dashboard tables, and return each page's published metrics and axis floor."""
    get_marts_as_of(warehouse, [*FRAME_MARTS, *SUMMARY_MARTS])
    tasks = [
        partial(publish_frames, warehouse, line_names),
        partial(publish_summaries, warehouse, line_names, tracked_services),
    ]
    run_concurrently(warehouse.spark, tasks)
    return (
        page_table(warehouse)
        .read()
        .join(
            frame_table(warehouse, AXIS_FLOOR_FRAME).read(),
            ["page", "lookback"],
            "left",
        )
    )


def publish_frames(warehouse: Warehouse, line_names: DataFrame) -> None:
    """Overwrite the chart frames and axis floors for the home page and for each line in ``line_names``."""
    as_of_date = get_marts_as_of(warehouse, FRAME_MARTS).date()
    line_lookup = LookupTable.of(line_names.select("line"), ["line"])

    def write_frame(name: str) -> None:
        spec = _FRAMES_AND_FLOORS[name]
        network_df = (
            mart_table(warehouse, spec.network_mart)
            .read()
            .withColumn("line", F.lit(NETWORK_LABEL))
        )
        lines_df = line_lookup.matched(mart_table(warehouse, spec.line_mart).read())
        frame_df = spec.shape(network_df.unionByName(lines_df), as_of_date)
        frame_table(warehouse, name).overwrite(
            frame_df.withColumnRenamed("line", "page")
        )

    with small_tasks(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(write_frame, name) for name in _FRAMES_AND_FLOORS]
        )


def count_frame_rows(warehouse: Warehouse, line_names: DataFrame) -> DataFrame:
    """Count the published rows for every combination of page, lookback and frame."""
    expected_keys_df = cross_join_values(
        cross_join_values(_list_pages(line_names), "lookback", LOOKBACK_LABELS),
        "frame",
        list(CHART_FRAMES),
    )
    frame_dfs = [
        frame_table(warehouse, name).read().withColumn("frame", F.lit(name))
        for name in CHART_FRAMES
    ]
    return count_by_expected_keys(expected_keys_df, frame_dfs)


def publish_summaries(
    warehouse: Warehouse, line_names: DataFrame, tracked_services: DataFrame
) -> None:
    """Overwrite the page metrics, headline boxes and route tables."""
    get_marts_as_of(warehouse, SUMMARY_MARTS)

    def compute_route_metrics(dimension: Dimension) -> DataFrame:
        mart_dfs = (
            mart_table(warehouse, name).read() for name in _ROUTE_MARTS[dimension]
        )
        return summaries.compute_route_metrics_from_marts(*mart_dfs, dimension)

    headlines_df = mart_table(warehouse, "SummaryTable_Line").read()
    outputs = [
        (
            page_table(warehouse),
            summaries.compute_page_metrics(headlines_df, _list_pages(line_names)),
        ),
        (
            summary_table(warehouse, "headline_box"),
            summaries.headline_box(headlines_df),
        ),
        (
            summary_table(warehouse, "lines"),
            summaries.build_line_table(compute_route_metrics(LINE), line_names),
        ),
        (
            summary_table(warehouse, "services"),
            summaries.build_service_table(
                compute_route_metrics(SERVICE), tracked_services
            ),
        ),
    ]
    run_concurrently(
        warehouse.spark, [partial(table.overwrite, df) for table, df in outputs]
    )


def count_summary_rows(warehouse: Warehouse) -> DataFrame:
    """Count the published rows in the headline box and in each route table."""
    summary_dfs = [
        summary_table(warehouse, name).read().withColumn("summary", F.lit(name))
        for name in SUMMARIES
    ]
    return count_by_expected_keys(
        create_values_df(warehouse.spark, "summary", list(SUMMARIES)), summary_dfs
    )


def _list_pages(line_names: DataFrame) -> DataFrame:
    return (
        create_values_df(line_names.sparkSession, "page", [NETWORK_LABEL])
        .union(line_names.select("line"))
        .distinct()
    )
