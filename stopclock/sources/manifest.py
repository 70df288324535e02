"""File manifest that maps an input table's files to days, so processing a day depends only on that day's files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.sources.stamps import (
    Fingerprints,
    digest_rows,
    fingerprint_values,
    fingerprint_files,
)
from stopclock.sources.store import StoredTable, partition_name
from stopclock.sources.tables import InputTable
from stopclock.workspace import materialize

MANIFEST_SCHEMA = {"file_id": "bigint", "file": "string", "day": "date"}


@dataclass(frozen=True)
class DayManifest:
    """A persisted index of ``source``'s files and the days each contains. ``with_day`` adds the ``day`` column.

    Each file is scanned for the manifest only once, when it is new or has changed.
    """

    source: InputTable
    entries: StoredTable
    with_day: Callable[[DataFrame], DataFrame]

    def refresh(self) -> Fingerprints:
        """Update the manifest and return a fingerprint of each day's files."""
        listing_fingerprint = fingerprint_files(self.source)
        version = self.entries.version()
        if version.facts.get("listing") == listing_fingerprint:
            return version.facts["days"]
        files = self.source.files()
        existing_entries = self.entries.read()
        new_file_ids = (
            _collect_file_ids(files.join(existing_entries, "file_id", "left_anti"))
            if version.number
            else None
        )
        new_entries = (
            self.with_day(self.source.read_by_file(new_file_ids))
            .select(*MANIFEST_SCHEMA)
            .distinct()
        )
        entries = materialize(
            existing_entries.join(files, "file_id", "left_semi").unionByName(
                new_entries
            )
        )
        digests = entries.groupBy("day").agg(digest_rows("file_id")).collect()
        day_fingerprints = {
            partition_name(day): fingerprint_values(digest) for day, digest in digests
        }
        self.entries.overwrite(
            entries, listing=listing_fingerprint, days=day_fingerprints
        )
        return day_fingerprints

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the indexed files that contain any of ``days``. The result may include rows from other days."""
        files = self.entries.read().filter(F.col("day").isin(*map(str, days)))
        return self.source.read_by_file(_collect_file_ids(files)).drop(
            "file_id", "file"
        )


def _collect_file_ids(files: DataFrame) -> list[int]:
    return [file_id for (file_id,) in files.select("file_id").distinct().collect()]
