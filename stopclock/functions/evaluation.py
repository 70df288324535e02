"""Helpers that control where expensive expressions are evaluated.

Spark pushes a filter on a derived column down to the scan and re-evaluates the column's expression
for each reference to it. It does not push such filters through a generator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, however often downstream filters reference it."""
    return F.explode(F.array(value))


def explode_non_null(*values: Column) -> Column:
    """Generate one row for each non-null value in ``values``."""
    return F.explode(F.array_compact(F.array(*values)))


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
