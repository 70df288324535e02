"""Unified view of the history for jobs and reports: the warehouse table, plus the seed data until it is loaded."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.moments import parse_feed_date
from stopclock.operators.timetable import with_date, with_service_date
from stopclock.plans.warehouse import Warehouse
from stopclock.session import small_tasks
from stopclock.sources.schemas import DEPARTURE_KEY, DEPARTURES_SCHEMA
from stopclock.sources.stamps import (
    Fingerprints,
    find_changed_keys,
    fingerprint_values,
    fingerprint_files,
)
from stopclock.sources.store import Metadata, Partition, StoredTable, partition_name
from stopclock.sources.tables import InputTable

SEEDED_METADATA: Metadata = {"awaits_seed": False, "replayed_days": []}


@dataclass(frozen=True)
class History:
    """A warehouse's departure history. ``seed`` holds the departures that predate the warehouse.

    The first history maintenance job loads the seed, once. Repairs that run before that load give
    the same result as if they had run after it: replayed days overwrite the seed's rows for those
    days, and recovered departures are included only if they are missing from the seed.
    """

    warehouse: Warehouse
    seed: InputTable | None = None

    @property
    def table(self) -> StoredTable:
        """The underlying warehouse table, which excludes any seed data not yet loaded."""
        return self.warehouse.history

    def is_seeded(self) -> bool:
        """Return whether the table has been initialized as a full history, rather than holding only repairs."""
        version = self.table.version()
        return version.number > 0 and not version.facts.get("awaits_seed")

    def awaits_seed(self) -> bool:
        """Return whether a seed exists that has not been loaded into the table yet."""
        return self.seed is not None and not self.is_seeded()

    def read(self, days: Sequence[Partition] | None = None) -> DataFrame:
        """Read the departures for ``days`` (default: all)."""
        if not self.awaits_seed():
            return self.table.read(days).select(*DEPARTURES_SCHEMA)
        version = self.table.version()
        seed_df = (
            self.seed.read()
            if days is None
            else self.seed.read().filter(_planned_day_filter(days))
        )
        if not version.number:
            return seed_df
        seed_df = seed_df.filter(
            ~_planned_day_filter(version.facts.get("replayed_days", ()))
        )
        seed_overlap_df = seed_df.filter(
            _planned_day_filter(list(version.writes_by_partition()))
        )
        return seed_df.unionByName(
            self.table.read(days)
            .select(*DEPARTURES_SCHEMA)
            .join(seed_overlap_df, list(DEPARTURE_KEY), "left_anti")
        )

    def take_over_seed(self) -> None:
        """Load the seed into the table if it has not been loaded already."""
        if self.awaits_seed():
            with small_tasks(self.warehouse.spark):
                self.table.overwrite(with_service_date(self.read()), **SEEDED_METADATA)

    def repair_facts(self, replayed_days: Sequence[Partition] = ()) -> Metadata:
        """Return the metadata a repair must commit so that its write is not mistaken for the seed load."""
        if self.is_seeded():
            return {}
        days = {
            str(day)
            for (day,) in (
                *self.table.version().facts.get("replayed_days", ()),
                *replayed_days,
            )
        }
        return {"awaits_seed": True, "replayed_days": [[day] for day in sorted(days)]}

    def stamp(self) -> str:
        """Return a fingerprint of the entire history."""
        seed_state = (
            (fingerprint_files(self.seed), self.repair_facts())
            if self.awaits_seed()
            else None
        )
        return fingerprint_values(self.table.version().folders, seed_state)

    def day_stamps(self) -> Fingerprints:
        """Return a fingerprint per day, which changes only when that day's partition folders or seed files change."""
        version = self.table.version()
        writes_by_day = {
            day: write_names
            for (day,), write_names in version.writes_by_partition().items()
        }
        seed_fingerprints: dict[str, str | None] = {}
        if self.awaits_seed():
            seed_fingerprints |= self.warehouse.manifest(
                self.seed, _with_planned_day
            ).refresh()
            seed_fingerprints |= {
                day: None for (day,) in version.facts.get("replayed_days", ())
            }
        return {
            day: fingerprint_values(writes_by_day.get(day), seed_fingerprints.get(day))
            for day in {*writes_by_day, *seed_fingerprints}
        }

    def keep_in_step(
        self, target_table: StoredTable, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally refresh a day-partitioned summary table, reading only days changed since its last refresh.

        A day's summary is retained even after all of its seed files have been removed.
        """
        state = {"from_seed": self.awaits_seed(), "days": self.day_stamps()}
        previous_state = target_table.version().facts
        if previous_state.get("from_seed") != state["from_seed"]:
            target_table.overwrite(aggregate_fn(self.read()), **state)
            return
        if state["from_seed"]:
            state["days"] = previous_state["days"] | state["days"]
        if changed_days := [
            (day,) for day in find_changed_keys(state["days"], previous_state["days"])
        ]:
            target_table.replace(
                aggregate_fn(self.read(changed_days)), changed_days, **state
            )


def _with_planned_day(rows: DataFrame) -> DataFrame:
    return with_date(rows, "planned_departure_date", "day")


def _planned_day_filter(days: Sequence[Partition]) -> Column:
    partition_names = {partition_name(day) for (day,) in days}
    matches_day = F.col("planned_departure_date").isin(
        ["/".join(reversed(name.split("-"))) for name in sorted(partition_names)]
    )
    return (
        matches_day | parse_feed_date("planned_departure_date").isNull()
        if partition_name(None) in partition_names
        else matches_day
    )
