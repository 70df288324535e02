"""Daily pre-aggregated tables for refreshing metrics without scanning the full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.analysis.sketches import DAILY_SKETCHES, daily_sketches
from stopclock.history.merging import get_incoming_departures
from stopclock.marts.catalogue import DATE_GRAIN, GRAINS, aggregate_by_grain
from stopclock.marts.lookbacks import (
    get_partial_boundary_days,
    date_recency,
    service_day_recency,
)
from stopclock.marts.tallies import (
    MEASURE_TYPES,
    to_departure_measures,
    aggregate_measures,
)
from stopclock.operators.layout import repartition_by_keys
from stopclock.operators.lookup import LookupTable
from stopclock.operators.timetable import with_date
from stopclock.plans.live_history import History
from stopclock.plans.warehouse import Warehouse, to_day_partitions
from stopclock.sources.store import StoredTable

_DAILY_ATTRIBUTES = {
    "planned_date": "date",
    "day_of_week": "int",
    "service_name": "string",
    "cancelled": "boolean",
    "delay_minutes": "bigint",
}
_EXTRA_ATTRIBUTES = {"quarter_hour": "int", "weekend": "boolean", "origin_id": "bigint"}


def daily_histogram_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of daily delay histograms per service. Unlike the summaries, it can also be loaded from extracts."""
    return warehouse.table(
        "daily_tallies",
        {**_DAILY_ATTRIBUTES, **MEASURE_TYPES},
        ["planned_date"],
        regroup=False,
    )


def daily_sketch_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of daily sketches of distinct stops and departures per line."""
    return warehouse.table(
        "daily_sketches", DAILY_SKETCHES, ["planned_date"], regroup=False
    )


def daily_summary_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of daily history aggregates at all three grains, the source of every stored mart."""
    schema = {"grain": "int", **_DAILY_ATTRIBUTES, **_EXTRA_ATTRIBUTES, **MEASURE_TYPES}
    return warehouse.table("daily_summaries", schema, ["planned_date"])


def aggregate_daily_summaries(history: History, as_of: datetime) -> DataFrame:
    """Refresh the daily summaries and aggregate them by grain and recency.

    The only history partitions read are changed days and up to four days split by a lookback boundary.
    """
    table = daily_summary_table(history.warehouse)
    boundary_days = get_partial_boundary_days(as_of)
    history.keep_in_step(
        table,
        lambda df: aggregate_by_grain(
            to_departure_measures(df), GRAINS, "planned_date"
        ),
    )
    full_days_df = table.read().filter(
        ~F.col("planned_date").isin(*map(str, boundary_days))
    )
    recency_df = full_days_df.withColumns(
        {
            "recency": date_recency("planned_date", as_of.date()),
            "planned_date": F.when(
                F.col("grain") == GRAINS.index(DATE_GRAIN), F.col("planned_date")
            ),
        }
    )
    totals_df = aggregate_measures(
        recency_df, "grain", "recency", *_DAILY_ATTRIBUTES, *_EXTRA_ATTRIBUTES
    )
    if boundary_days:
        totals_df = totals_df.unionByName(
            aggregate_by_grain(
                to_departure_measures(
                    history.read(to_day_partitions(boundary_days)), as_of
                ),
                GRAINS,
            )
        )
    return totals_df


def refresh_daily_summaries(history: History) -> None:
    """Rebuild the daily histograms for history days that are new or have changed since the last refresh."""
    history.keep_in_step(
        daily_histogram_table(history.warehouse), _build_daily_histograms
    )


def overwrite_daily_histograms(
    warehouse: Warehouse, extracts: DataFrame, whitelist: LookupTable
) -> None:
    """Overwrite the histograms for the days in ``extracts``, whether new, late-arriving or redelivered."""
    table = daily_histogram_table(warehouse)
    partitions = table.partitions_of(
        with_date(extracts, "planned_departure_date", "planned_date")
    )
    table.replace(
        _build_daily_histograms(get_incoming_departures(extracts, whitelist)),
        partitions,
    )


def read_daily_histograms(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Read the histograms and add ``recency`` for building a mart. ``as_of`` must precede the start of the service day."""
    return (
        daily_histogram_table(warehouse)
        .read()
        .withColumn("recency", service_day_recency("planned_date", as_of))
    )


def overwrite_daily_sketches(warehouse: Warehouse, departures: DataFrame) -> None:
    """Overwrite the sketches for the days in ``departures``, which must contain complete days."""
    daily_sketch_table(warehouse).replace(
        _repartition_by_day(daily_sketches(departures))
    )


def _build_daily_histograms(departures: DataFrame) -> DataFrame:
    return _repartition_by_day(
        aggregate_measures(to_departure_measures(departures), *_DAILY_ATTRIBUTES)
    )


def _repartition_by_day(summaries_df: DataFrame) -> DataFrame:
    """Repartition by day to spread writes across all cores. Summaries are always small, so per-file overhead dominates."""
    return repartition_by_keys(summaries_df, "planned_date")
