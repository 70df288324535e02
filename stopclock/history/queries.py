"""History coverage reports, computed from a directory of input tables.

If ``root`` is given, a report reads that warehouse's live history instead of the ``departures`` table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stopclock.history.coverage import find_date_gaps, compute_stop_coverage
from stopclock.inputs import read_departures
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.sources.tables import read_table

# A whitelisted stop gets the status "silent" after this long without a departure.
INACTIVITY_THRESHOLD = timedelta(weeks=1)


def whitelist_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Report which whitelisted stops have no data or are inactive, and which recorded stops are not whitelisted."""
    route_stops = read_table(spark, data_dir, "route_stops")
    history = read_departures(spark, data_dir, root)
    return compute_stop_coverage(
        route_stops, history, as_of.date() - INACTIVITY_THRESHOLD
    )


def collection_gaps(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report the date ranges in which a line has no data. Seven-day metrics silently skip these dates."""
    return find_date_gaps(read_departures(spark, data_dir, root))
