"""Readers for the input tables shared by many queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopclock.collection.compaction import build_tracked_lookup
from stopclock.history.whitelist import build_whitelist_lookup
from stopclock.marts.tallies import to_departure_measures
from stopclock.operators.lookup import LookupTable
from stopclock.plans.live_history import History
from stopclock.plans.warehouse import Warehouse
from stopclock.sources.tables import InputTable, read_table


def open_history(spark: SparkSession, data_dir: str, root: str | None) -> History:
    """Open the history of the warehouse at ``root``, or of a new warehouse, seeded from the ``departures`` table."""
    return History(
        Warehouse.at(spark, root), InputTable.within(spark, data_dir, "departures")
    )


def read_departures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the live history of the warehouse at ``root``, or the ``departures`` table if no root is given."""
    return (
        open_history(spark, data_dir, root).read()
        if root
        else read_table(spark, data_dir, "departures")
    )


def read_history_tallies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the rows of :func:`read_departures` converted to departure measures."""
    return to_departure_measures(read_departures(spark, data_dir, root), as_of)


def read_tracked_services(spark: SparkSession, data_dir: str) -> LookupTable:
    """Read the ``tracked_services`` table as a lookup keyed by service and query group."""
    return build_tracked_lookup(read_table(spark, data_dir, "tracked_services"))


def read_whitelist(spark: SparkSession, data_dir: str) -> LookupTable:
    """Read the ``route_stops`` table as a lookup keyed by service and stop."""
    return build_whitelist_lookup(read_table(spark, data_dir, "route_stops"))
