"""Index mapping each day partition of the history to the poll months it contains.

The history is partitioned by planned day but exported by poll month. The two usually align, but
polls around midnight, late loads and unparseable dates can put a day's rows in other months. The
index identifies which months a change affects and which day partitions to read to export them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.moments import local_date
from stopclock.operators.timetable import with_service_date
from stopclock.plans.live_history import History
from stopclock.sources.schemas import DEPARTURES_SCHEMA
from stopclock.sources.stamps import (
    Fingerprints,
    find_changed_keys,
    digest_rows,
    fingerprint_values,
)
from stopclock.sources.store import Partition, StoredTable, partition_name

_INDEX_SCHEMA = {"day": "string", "file_month": "string", "digest": "decimal(38)"}


def month_label(date_string: Column | str) -> Column:
    """Return the ``yyyy_MM`` label for a string column that starts with ``yyyy-MM-dd``."""
    return F.replace(F.substring_index(date_string, "-", 2), F.lit("-"), F.lit("_"))


@dataclass(frozen=True)
class MonthIndex:
    """A persisted index with one entry per (history day, poll month), holding a digest of the matching rows."""

    entries: StoredTable

    @classmethod
    def of(cls, history: History) -> MonthIndex:
        """Return the index for ``history``, refreshing the entries of days that changed since the last refresh."""
        index_table = history.warehouse.table("downloads/month_index", _INDEX_SCHEMA)
        fingerprints = history.day_stamps()
        previous_fingerprints = index_table.version().facts.get("days", {})
        if changed_days := find_changed_keys(fingerprints, previous_fingerprints):
            new_entries_df = _build_index_entries(
                history.read(
                    [(day,) for day in changed_days] if previous_fingerprints else None
                )
            )
            index_table.overwrite(
                index_table.read()
                .filter(~F.col("day").isin(changed_days))
                .unionByName(new_entries_df),
                days=fingerprints,
            )
        return cls(index_table)

    def stamps(self) -> Fingerprints:
        """Return a content fingerprint per month. Rewriting a day with identical rows does not change it."""
        digests = (
            self.entries.read().groupBy("file_month").agg(F.sum("digest")).collect()
        )
        return {month: fingerprint_values(digest) for month, digest in digests}

    def days_of(self, months: Sequence[str]) -> list[Partition]:
        """Return the day partitions that contain rows polled in any of ``months``."""
        days_df = (
            self.entries.read()
            .filter(F.col("file_month").isin(*months))
            .select("day")
            .distinct()
        )
        return [tuple(row) for row in days_df.collect()]


def _build_index_entries(departures: DataFrame) -> DataFrame:
    month = F.trunc(local_date(F.col("query_date_unix")), "month").alias("month")
    digests_df = (
        with_service_date(departures)
        .groupBy("service_date", month)
        .agg(digest_rows(*DEPARTURES_SCHEMA).alias("sum"))
    )
    day = F.coalesce(F.col("service_date").cast("string"), F.lit(partition_name(None)))
    return digests_df.select(
        day, month_label(F.col("month").cast("string")), "sum"
    ).toDF(*_INDEX_SCHEMA)
