"""Forecast delay and cancellation from a departure's service, stop and planned time.

A forecast is the training mean plus a few corrections, applied from coarse to fine. Each is the
mean residual of the previous ones, shrunk towards 0 where data is sparse, so a stop or service
unseen in training gets no correction. Corrections are stored as tables rather than coefficient
arrays, so the model scales to as many stops as the cluster can join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.moments import hour_of, moment_to_timestamp
from stopclock.functions.numbers import ratio
from stopclock.marts.tallies import filter_plausible_delays
from stopclock.operators.lookup import LookupTable
from stopclock.workspace import materialize_with_metrics


@dataclass(frozen=True)
class Correction:
    """The grouping keys of a correction, and the row count at which it is shrunk by half."""

    keys: Sequence[str]
    prior_rows: int


DELAY_CORRECTIONS = (
    Correction(["hour", "weekend"], 20),
    Correction(["service_name"], 20),
    Correction(["service_name", "origin_id"], 10),
)

# Cancellations are rare and affect a whole journey at once, so estimating their rates needs far more rows.
CANCELLATION_CORRECTIONS = (
    Correction(["service_name"], 200),
    Correction(["hour", "weekend"], 20_000),
    Correction(["service_name", "origin_id"], 2_000),
)


def delay_forecasts(departure_tallies: DataFrame, first_test_day: date) -> DataFrame:
    """Return the predicted and actual delay of each departure on or after ``first_test_day``."""
    departures_df = filter_plausible_delays(departure_tallies)
    forecasts_df = _fit_and_forecast(
        departures_df, F.col("delay_minutes"), first_test_day, DELAY_CORRECTIONS
    )
    return forecasts_df.select(
        *_forecast_output_columns(),
        ratio("total", "row_count").alias("mean_delay"),
        F.col("forecast").alias("predicted_delay"),
    )


def cancellation_forecasts(
    departure_tallies: DataFrame, first_test_day: date
) -> DataFrame:
    """Return cancellation risk and outcome from ``first_test_day`` on, for departures with a non-null ``cancelled``."""
    departures_df = departure_tallies.filter("cancelled IS NOT NULL")
    forecasts_df = _fit_and_forecast(
        departures_df,
        F.col("cancelled").cast("long"),
        first_test_day,
        CANCELLATION_CORRECTIONS,
    )
    risk = F.least(F.greatest("forecast", F.lit(0.0)), F.lit(1.0))
    return forecasts_df.select(
        *_forecast_output_columns(),
        F.col("total").alias("cancelled_count"),
        risk.alias("cancel_risk"),
    )


def _fit_and_forecast(
    df: DataFrame,
    target: Column,
    first_test_day: date,
    corrections: Sequence[Correction],
) -> DataFrame:
    """Return the test departures with their ``row_count``, target ``total`` and ``forecast``.

    The history is scanned once: test rows keep their planned time, and training rows are aggregated by hour.
    """
    test_moment = F.when(
        F.col("planned_date") >= first_test_day.isoformat(), F.col("planned_moment")
    )
    agg_df = (
        df.withColumns(
            {"hour": hour_of(F.col("planned_minute")), "test_moment": test_moment}
        )
        .groupBy("origin_id", "service_name", "hour", "weekend", "test_moment")
        .agg(F.count("*").alias("row_count"), F.sum(target).alias("total"))
    )
    is_training = F.col("test_moment").isNull()
    training_mean = ratio(
        *(
            F.sum(F.when(is_training, F.col(column)))
            for column in ("total", "row_count")
        )
    )
    agg_df, metrics = materialize_with_metrics(agg_df, mean=training_mean)

    agg_df = agg_df.withColumn("forecast", F.lit(metrics["mean"] or 0.0))
    for correction in corrections:
        residual_sum = F.sum(F.col("total") - F.col("row_count") * F.col("forecast"))
        smoothed_residual = residual_sum / (F.sum("row_count") + correction.prior_rows)
        correction_df = (
            agg_df.filter(is_training)
            .groupBy(*correction.keys)
            .agg(smoothed_residual.alias("shift"))
        )
        joined_df = LookupTable.of_computed(correction_df, correction.keys).join(
            agg_df, "left"
        )
        agg_df = joined_df.withColumn(
            "forecast", F.col("forecast") + F.zeroifnull("shift")
        ).drop("shift")
    return agg_df.filter(~is_training)


def _forecast_output_columns() -> list[Column | str]:
    return [
        "origin_id",
        "service_name",
        moment_to_timestamp(F.col("test_moment")).alias("planned_at"),
        "row_count",
    ]
