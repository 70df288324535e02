"""Two strategies for merging compacted daily extracts into the history.

*Accumulate* appends each departure's latest poll and drops only exact duplicates, so a departure
that is redelivered with a newer poll has two rows. *Upsert* replaces the older polls with the
newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.compaction import latest_first_order, latest_polls
from stopclock.operators.layout import deduplicate_for_write
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import first_per_key
from stopclock.operators.timetable import with_service_date
from stopclock.sources.schemas import (
    DEPARTURE_KEY,
    DEPARTURES_SCHEMA,
    SERVICE_DESTINATION_KEY,
)
from stopclock.workspace import materialize


def accumulate_history(
    history: DataFrame, extracts: DataFrame, whitelist: LookupTable
) -> DataFrame:
    """Union the history with the extracts' latest polls per query group, keeping distinct whitelisted rows.

    The result includes ``service_date`` and is partitioned so that each task covers only a few dates.
    """
    latest = first_per_key(
        extracts,
        [*DEPARTURE_KEY, "lines_query_group"],
        latest_first_order("extract_row_id"),
    )
    combined = with_service_date(
        history.select(*DEPARTURES_SCHEMA).union(
            materialize(latest.select(*DEPARTURES_SCHEMA))
        )
    )
    whitelisted = whitelist.matched_in_place(combined)
    return deduplicate_for_write(
        whitelisted,
        ["service_date"],
        sized_like=combined,
        alike=SERVICE_DESTINATION_KEY,
    )


def get_incoming_departures(extracts: DataFrame, whitelist: LookupTable) -> DataFrame:
    """Return the latest poll of each whitelisted departure in the extracts, in the history schema."""
    return whitelist.matched(latest_polls(extracts, "extract_row_id")).select(
        *DEPARTURES_SCHEMA
    )


def compute_upserts(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to insert or update, with their ``merge_action``.

    A row is ``inserted`` if its departure key is new, and ``updated`` if it was polled later than
    all existing rows with that key.
    """
    latest_stored = history.groupBy(*DEPARTURE_KEY).agg(
        F.max("query_date_unix").alias("stored_unix")
    )
    stored_unix = F.col("stored_unix")
    action = F.when(stored_unix.isNull(), "inserted").when(
        F.col("query_date_unix") > stored_unix, "updated"
    )
    classified = incoming.join(latest_stored, list(DEPARTURE_KEY), "left").withColumn(
        "merge_action", action
    )
    return classified.filter("merge_action IS NOT NULL").drop("stored_unix")


def apply_upserts(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the history, replacing all existing rows with the same departure key."""
    updates = changes.filter("merge_action = 'updated'")
    return history.join(updates, list(DEPARTURE_KEY), "left_anti").unionByName(
        changes.select(*history.columns)
    )
