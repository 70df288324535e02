"""Entry points that fit each model to a directory of input tables.

If ``root`` is given, a report reads that warehouse's live history instead of the ``departures`` table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stopclock.analysis.estimates import build_estimate_pairs
from stopclock.inputs import read_history_tallies
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.models.calibration import fit_calibration_lines
from stopclock.models.clusters import assign_punctuality_clusters
from stopclock.models.effects import fit_additive_effects
from stopclock.models.forecasts import cancellation_forecasts, delay_forecasts
from stopclock.sources.tables import read_table

# The most recent period of the history, which is excluded from forecast training.
HOLDOUT_PERIOD = timedelta(weeks=2)


def delay_effects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Decompose delay into stop, service, hour and date effects so that routes can be compared fairly."""
    return fit_additive_effects(read_history_tallies(spark, data_dir, root=root))


def predict_delay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Predict delays for the last two weeks, training on the earlier history."""
    return delay_forecasts(
        read_history_tallies(spark, data_dir, root=root), as_of.date() - HOLDOUT_PERIOD
    )


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Predict cancellation risk for the last two weeks, training on the earlier history."""
    return cancellation_forecasts(
        read_history_tallies(spark, data_dir, root=root), as_of.date() - HOLDOUT_PERIOD
    )


def calibrate_live_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration from early live estimates to the final delay, per service and lead time."""
    return fit_calibration_lines(
        build_estimate_pairs(read_table(spark, data_dir, "daily_extracts"))
    )


def cluster_stops_by_punctuality(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group stops into four clusters of similar punctuality."""
    return assign_punctuality_clusters(read_history_tallies(spark, data_dir, root=root))
