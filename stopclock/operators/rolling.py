"""Rolling seven-day metrics over a table that has one row per key and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from stopclock.functions.numbers import ratio

ROLLING_DATES = 7


class RollingWeekWindow:
    """A window over a row's date and the six preceding dates present for its key; missing dates are skipped.

    Each key has one row per date, so a window partition is bounded by the number of dates regardless of data volume.
    """

    def __init__(self, keys: Sequence[str], date_column: str) -> None:
        self._window = (
            Window.partitionBy(*keys)
            .orderBy(date_column)
            .rowsBetween(1 - ROLLING_DATES, 0)
        )
        self._is_full = F.count("*").over(self._window) == ROLLING_DATES

    def ratio(self, numerator: str, denominator: str) -> Column:
        """Return the ratio of two columns' rolling sums, or null until the window has seven dates."""
        sums = (F.sum(column).over(self._window) for column in (numerator, denominator))
        return F.when(self._is_full, ratio(*sums))
