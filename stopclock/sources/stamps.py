"""Fingerprints for change detection: short hashes of inputs that let a job check whether its output is up to date."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopclock.operators.layout import union_by_name
from stopclock.sources.tables import InputTable

Fingerprints = Mapping[str, str]
"""Mapping from a key, such as a day or month, to the fingerprint of its data."""


def fingerprint_values(*values: object) -> str:
    """Return a fingerprint of plain Python values."""
    return hashlib.sha256(
        json.dumps(values, default=str, sort_keys=True).encode()
    ).hexdigest()[:20]


def digest_rows(*columns: str) -> Column:
    """Return an order-independent aggregate hash of rows. Partial digests sum to the digest of all rows."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38)"))


def fingerprint_files(*tables: InputTable) -> str:
    """Fingerprint the path, size and modification time of every file in ``tables``, hashing on the executors."""
    return fingerprint_values(
        union_by_name([table.files() for table in tables])
        .agg(digest_rows("file_id"))
        .first()[0]
    )


def find_changed_keys(current: Fingerprints, previous: Fingerprints) -> list[str]:
    """Return the keys that were added, changed or removed."""
    return sorted(
        key for key in {*current, *previous} if current.get(key) != previous.get(key)
    )
