"""Sigma-clipped means: iteratively exclude outliers based on the standard deviation.

Departures are aggregated into one histogram per service in a single scan. The iterations then run
on that histogram, whose size depends on the number of distinct delays rather than of departures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once
from stopclock.functions.numbers import ratio
from stopclock.marts.tallies import (
    DELAY,
    SERVICE_NAME,
    filter_known_delays,
    rollup_by_dimensions,
)

CLIP_STDDEVS = 3

_EXACT_INTEGER_TYPE = "decimal(38,0)"


def compute_clipped_means(tallies: DataFrame) -> DataFrame:
    """Compute delay statistics per service after sigma clipping to convergence."""
    histogram = F.collect_list(
        F.struct(
            F.col("delay_minutes").alias("delay"), F.col("row_count").alias("rows")
        )
    )
    services = (
        rollup_by_dimensions(filter_known_delays(tallies), SERVICE_NAME, DELAY)
        .groupBy("service_name")
        .agg(F.sum("row_count").alias("delay_count"), histogram.alias("bins"))
        .withColumn("clipped", evaluate_once(_sigma_clip(F.col("bins"))))
    )
    inlier_moments = _histogram_moments(F.col("clipped.bins"))
    return services.select(
        "service_name",
        "delay_count",
        inlier_moments["count"].cast("long").alias("kept_count"),
        ratio(
            inlier_moments["total"].cast("double"),
            inlier_moments["count"].cast("double"),
        ).alias("clipped_mean"),
        F.array_min("clipped.bins.delay").alias("kept_min"),
        F.array_max("clipped.bins.delay").alias("kept_max"),
        F.col("clipped.passes").alias("rounds"),
    )


def _sigma_clip(bins: Column) -> Column:
    """Return a struct of the remaining ``bins`` and the number of ``passes`` that removed outliers."""

    def make_state(remaining_bins: Column, passes: Column) -> Column:
        return F.struct(remaining_bins.alias("bins"), passes.alias("passes"))

    def clip_once(state: Column, pass_no: Column) -> Column:
        # Single-element arrays act as local variables, so the moments are computed only once per pass.
        inliers = F.transform(
            F.array(_histogram_moments(state["bins"])),
            lambda moments: F.filter(
                state["bins"], lambda entry: ~_is_outlier(entry["delay"], moments)
            ),
        )
        next_state = F.transform(
            inliers,
            lambda x: F.when(
                F.size(x) < F.size(state["bins"]), make_state(x, pass_no)
            ).otherwise(state),
        )
        return F.when(state["passes"] == pass_no - 1, next_state[0]).otherwise(state)

    # Every pass before convergence removes at least one bin, so the bin count bounds the number of passes.
    return F.aggregate(
        F.sequence(F.lit(1), F.size(bins)), make_state(bins, F.lit(0)), clip_once
    )


def _histogram_moments(bins: Column) -> Column:
    """Return the exact ``count``, sum (``total``) and sum of squares (``squares``) of a histogram's delays."""

    def make_moments(count: Column, total: Column, squares: Column) -> Column:
        return F.struct(
            count.alias("count"), total.alias("total"), squares.alias("squares")
        )

    def add_bin(acc: Column, entry: Column) -> Column:
        rows = entry["rows"].cast(_EXACT_INTEGER_TYPE)
        delay = entry["delay"]
        return make_moments(
            acc["count"] + rows,
            acc["total"] + rows * delay,
            acc["squares"] + rows * delay * delay,
        )

    zero = F.lit(0).cast(_EXACT_INTEGER_TYPE)
    return F.aggregate(bins, make_moments(zero, zero, zero), add_bin)


def _is_outlier(delay: Column, moments: Column) -> Column:
    """Test ``|delay - mean| > 3 * stddev`` using exact arithmetic, so a delay on the threshold is kept.

    Falls back to doubles only when the products overflow 38 digits.
    """

    def exceeds_threshold(numeric_type: str) -> Column:
        count, total, squares = (
            moments[name].cast(numeric_type) for name in ("count", "total", "squares")
        )
        scaled_diff = count * delay - total
        scaled_variance = F.try_multiply(count, squares) - F.try_multiply(total, total)
        return F.try_multiply(scaled_diff, scaled_diff) > F.try_multiply(
            scaled_variance, F.lit(CLIP_STDDEVS**2)
        )

    return F.coalesce(
        exceeds_threshold(_EXACT_INTEGER_TYPE), exceeds_threshold("double")
    )
