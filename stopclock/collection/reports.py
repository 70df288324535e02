"""Reports on collected data, rows dropped by the nightly jobs, and stops to poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.collection.compaction import (
    has_required_keys,
    is_planned_for_folder_day,
    retained_poll_count,
)
from stopclock.collection.folders import (
    day_cutoff_time,
    with_folder_columns,
    with_folder_date,
)
from stopclock.functions.moments import format_feed_date
from stopclock.functions.services import sortable_line, sortable_service
from stopclock.operators.lookup import LookupTable
from stopclock.operators.sequences import collapse_consecutive_runs
from stopclock.sources.schemas import DEPARTURE_KEY, make_uniform_schema

SUMMARY_SCHEMA = {
    "service_date": "date",
    **make_uniform_schema(
        "bigint", "row_count", "service_names", "services", "line_count", "stops"
    ),
}
BREAKDOWN_SCHEMA = {
    "service_date": "date",
    "dimension": "string",
    "label": "string",
    "row_count": "bigint",
}
MESSAGE_SCHEMA = {"service_date": "date", "subject": "string", "body": "string"}

MIN_OUTAGE_POLLS = 2

# Every collector polls the hub stop, so responses are sorted in ten-minute slices to limit skew.
_OUTAGE_SLICE_SECONDS = 10 * 60


def count_retained_rows(in_scope_polls: DataFrame) -> DataFrame:
    """Return one row per in-scope departure, with the ``row_count`` that compaction would retain."""
    return in_scope_polls.groupBy(
        "service_date", "lines_query_group", *DEPARTURE_KEY
    ).agg(retained_poll_count(F.count("*")).alias("row_count"))


def build_daily_summary(retained_counts: DataFrame) -> DataFrame:
    """Sum ``row_count`` and count the distinct services, lines and stops per day."""
    service_stop_counts = retained_counts.groupBy(
        "service_date", "service_name", "origin_id"
    ).agg(F.sum("row_count").alias("row_count"))
    service_name = F.col("service_name")
    return service_stop_counts.groupBy("service_date").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct(service_name).alias("service_names"),
        F.count_distinct(sortable_service(service_name)).alias("services"),
        F.count_distinct(sortable_line(service_name)).alias("line_count"),
        F.count_distinct("origin_id").alias("stops"),
    )


def build_daily_breakdown(retained_counts: DataFrame) -> DataFrame:
    """Sum each day's ``row_count`` separately by planned hour, query group, line and service."""
    hour = F.substring_index("planned_departure_time", ":", 1).alias("hour")
    hourly_counts = retained_counts.groupBy(
        "service_date", hour, F.col("lines_query_group").alias("group"), "service_name"
    ).agg(F.sum("row_count").alias("row_count"))
    service_name = F.col("service_name")
    return (
        hourly_counts.withColumns(
            {
                "line": sortable_line(service_name),
                "service": sortable_service(service_name),
            }
        )
        .unpivot(
            ["service_date", "row_count"],
            ["hour", "group", "line", "service"],
            "dimension",
            "label",
        )
        .filter("label IS NOT NULL")
        .groupBy("service_date", "dimension", "label")
        .agg(F.sum("row_count").alias("row_count"))
    )


def build_daily_message(retained_counts: DataFrame) -> DataFrame:
    """Format each day's summary and breakdowns as a message ``subject`` and ``body``."""

    def concat_sorted(sort_key: str, text: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(sort_key, text.alias("text"))))[
                "text"
            ],
            "",
        )

    entry = F.format_string("\n  %s: %d", "label", "row_count")
    section = F.format_string("\n\nRows by %s%s", "dimension", "entries")
    sections = (
        build_daily_breakdown(retained_counts)
        .groupBy("service_date", "dimension")
        .agg(concat_sorted("label", entry).alias("entries"))
        .groupBy("service_date")
        .agg(concat_sorted("dimension", section).alias("sections"))
    )
    metric_columns = "row_count", "service_names", "services", "line_count", "stops"
    subject = F.concat(
        F.lit("Data collection on "), format_feed_date(F.col("service_date"))
    )
    summary_text = F.format_string(
        "%d rows kept, of %d service names, %d services, %d lines and %d stops.",
        *metric_columns,
    )
    daily_reports = build_daily_summary(retained_counts).join(sections, "service_date")
    return daily_reports.select(
        "service_date",
        subject.alias("subject"),
        F.concat(summary_text, "sections").alias("body"),
    )


def compute_ingestion_latency(snapshots: DataFrame) -> DataFrame:
    """Compute poll-to-storage latency in whole minutes and count rows that missed the cutoff, per folder."""
    latency_minutes = F.floor(
        (F.col("landed_unix") - F.col("query_date_unix")) / 60
    ).alias("minutes")
    is_late = F.col("landed_unix") >= day_cutoff_time("folder_date")
    histogram = (
        with_folder_date(with_folder_columns(snapshots))
        .groupBy("folder_date", "lines_query_group", latency_minutes)
        .agg(F.count("*").alias("rows"), F.count_if(is_late).alias("missed"))
    )
    return histogram.groupBy("folder_date", "lines_query_group").agg(
        F.sum("rows").alias("row_count"),
        F.sum("missed").alias("rows_after_close"),
        F.percentile("minutes", 0.5, F.col("rows")).alias("median_minutes"),
        F.percentile("minutes", 0.99, F.col("rows")).alias("q99_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def audit_dropped_rows(
    snapshots: DataFrame, tracked_lookup: LookupTable, whitelist: LookupTable
) -> DataFrame:
    """Count, per folder, the raw rows dropped by each nightly job rule and those loaded into the history.

    The counts per outcome can be derived from each departure's poll count, so no ranking is needed.
    """
    departures = (
        with_folder_columns(snapshots)
        .fillna("", ["folder_day", "lines_query_group"])
        .groupBy(
            "folder_day",
            "lines_query_group",
            *DEPARTURE_KEY,
            has_required_keys().alias("identified"),
        )
        .agg(F.count("*").alias("polls"))
    )
    flagged_departures = whitelist.flagged(
        tracked_lookup.flagged(with_folder_date(departures), "tracked"), "listed"
    )
    poll_count = F.col("polls")
    retained_count = retained_poll_count(poll_count)
    matches_folder_day = (
        is_planned_for_folder_day().eqNullSafe(True) & F.col("folder_date").isNotNull()
    )

    def outcome_map(**counts: Column) -> Column:
        return F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values()))

    counts_by_outcome = (
        F.when(~F.col("tracked"), outcome_map(unwanted_service=poll_count))
        .when(~matches_folder_day, outcome_map(other_day=poll_count))
        .when(~F.col("identified"), outcome_map(null_key=poll_count))
        .when(
            ~F.col("listed"),
            outcome_map(
                thinned=poll_count - retained_count,
                earlier_poll=retained_count - 1,
                off_whitelist=F.lit(1),
            ),
        )
        .otherwise(
            outcome_map(
                thinned=poll_count - retained_count,
                earlier_poll=retained_count - 1,
                history=F.lit(1),
            )
        )
    )
    return (
        flagged_departures.select(
            "folder_day",
            "lines_query_group",
            F.explode(counts_by_outcome).alias("fate", "row_count"),
        )
        .filter("row_count > 0")
        .groupBy("folder_day", "lines_query_group", "fate")
        .agg(F.sum("row_count").alias("row_count"))
    )


def find_outages(outcomes: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls per stop and query group, with their recovery time."""
    keys = ["origin_id", "lines_query_group"]
    order_by = ["query_date_unix", "response_id"]
    polls = outcomes.select(
        *keys, *order_by, F.col("reason").isNotNull().alias("failed")
    ).distinct()
    runs = collapse_consecutive_runs(
        polls, keys, order_by, _OUTAGE_SLICE_SECONDS, ["failed"]
    )
    return runs.filter(
        F.col("failed") & (F.col("row_count") >= MIN_OUTAGE_POLLS)
    ).selectExpr(
        "first.response_id AS first_response_id",
        *keys,
        "first.query_date_unix AS start_unix",
        "last.query_date_unix AS end_unix",
        "row_count AS failed_polls",
        "next.query_date_unix AS recovered_unix",
    )


def get_stops_to_poll(route_stops: DataFrame, tracked_services: DataFrame) -> DataFrame:
    """Return each query group's distinct stops, so that a stop shared by its services is polled only once."""
    tracked_stops = LookupTable.of(tracked_services, ["service_name"]).join(route_stops)
    stops = tracked_stops.groupBy("lines_query_group", "origin_id").agg(
        F.count_distinct("service_name").alias("service_count")
    )
    group_sizes = stops.groupBy("lines_query_group").agg(
        F.count("*").alias("group_stop_count")
    )
    return LookupTable.of_computed(group_sizes, ["lines_query_group"]).join(stops)
