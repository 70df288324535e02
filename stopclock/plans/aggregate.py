"""The 04:30 job: build and write every mart for all five lookback windows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.marts.catalogue import (
    GRAINS,
    MARTS,
    SERVED_MARTS,
    materialize_by_grain,
    aggregate_by_grain,
)
from stopclock.marts.lookbacks import create_lookbacks_df
from stopclock.marts.tallies import to_departure_measures
from stopclock.operators.layout import count_by_expected_keys, cross_join_values
from stopclock.plans.incremental import aggregate_daily_summaries
from stopclock.plans.live_history import History
from stopclock.plans.warehouse import Warehouse
from stopclock.session import small_tasks
from stopclock.sources.stamps import fingerprint_values, fingerprint_files
from stopclock.sources.store import CSV, StoredTable
from stopclock.sources.tables import InputTable
from stopclock.workspace import run_concurrently


def mart_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return a mart's table, stored as CSV and partitioned by lookback."""
    mart = SERVED_MARTS[name]
    return warehouse.table(
        f"marts/{name}",
        mart.schema,
        ["lookback"],
        CSV,
        regroup=False,
        sort_by=mart.sort_by,
    )


def build_marts(
    history: History,
    stop_listings: InputTable,
    as_of: datetime,
    names: Iterable[str] = tuple(SERVED_MARTS),
) -> None:
    """Build the named marts (all by default) as of the given wall-clock time.

    Marts already built for that time from the same inputs are skipped. A stored history is
    read through its daily summaries; a seed is aggregated in a single pass.
    """
    warehouse = history.warehouse
    metadata = {
        "as_of": as_of.isoformat(),
        "inputs": fingerprint_values(history.stamp(), fingerprint_files(stop_listings)),
    }
    stale_marts = {
        name: SERVED_MARTS[name]
        for name in names
        if mart_table(warehouse, name).version().facts != metadata
    }
    if not stale_marts:
        return
    listings_df = stop_listings.read()

    def write_mart(name: str) -> None:
        mart = stale_marts[name]
        mart_table(warehouse, name).overwrite(
            mart.build(aggregates_by_grain[mart.grain], listings_df), **metadata
        )

    with small_tasks(warehouse.spark):
        if history.awaits_seed():
            grains = [
                grain
                for grain in GRAINS
                if any(mart.grain == grain for mart in stale_marts.values())
            ]
            aggregates_by_grain = materialize_by_grain(
                aggregate_by_grain(to_departure_measures(history.read(), as_of), grains)
            )
        else:
            aggregates_by_grain = materialize_by_grain(
                aggregate_daily_summaries(history, as_of)
            )
        run_concurrently(
            warehouse.spark, [partial(write_mart, name) for name in stale_marts]
        )


def get_marts_as_of(warehouse: Warehouse, names: Iterable[str]) -> datetime:
    """Return the as-of time of the named marts, which must all come from the same completed build."""
    first_metadata, *other_metadata = (
        mart_table(warehouse, name).version().facts for name in names
    )
    if not first_metadata or any(
        metadata != first_metadata for metadata in other_metadata
    ):
        raise ValueError(
            f"The marts in {warehouse.root} are missing or of different builds: build them first."
        )
    return datetime.fromisoformat(first_metadata["as_of"])


def count_mart_rows(warehouse: Warehouse) -> DataFrame:
    """Return the stored row count for each mart and lookback."""
    mart_dfs = [
        mart_table(warehouse, name).read().withColumn("mart", F.lit(name))
        for name in MARTS
    ]
    expected_keys_df = cross_join_values(
        create_lookbacks_df(warehouse.spark), "mart", list(MARTS)
    ).select("mart", "lookback")
    return count_by_expected_keys(expected_keys_df, mart_dfs)
