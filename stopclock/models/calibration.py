"""Calibration of early real-time delay estimates against final delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.numbers import ratio
from stopclock.operators.timetable import MAX_PLAUSIBLE_DELAY_MINUTES

DECIMALS = 6


def fit_calibration_lines(delay_pairs_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of final delay on early delay per service and lead time, with its RMSE.

    The sums are integers and are centred with exact arithmetic, so a perfect fit has an RMSE of exactly 0.
    """
    x, y = F.col("early_delay"), F.col("final_delay")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums_df = (
        delay_pairs_df.filter(
            F.greatest(F.abs(x), F.abs(y)) <= MAX_PLAUSIBLE_DELAY_MINUTES
        )
        .groupBy("service_name", "lead_minutes")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    scaled_sxx, scaled_sxy, scaled_syy = (
        F.expr(
            f"double(CAST(n AS decimal(19)) * {a}{b} - CAST({a} AS decimal(19)) * {b})"
        )
        for a, b in ("xx", "xy", "yy")
    )
    n = F.col("n")
    slope = F.zeroifnull(ratio(scaled_sxy, scaled_sxx))
    scaled_sse = F.coalesce(
        ratio(scaled_sxx * scaled_syy - scaled_sxy * scaled_sxy, scaled_sxx), scaled_syy
    )
    fit_exprs = {
        "slope": slope,
        "intercept": (F.col("y") - slope * F.col("x")) / n,
        "rmse": F.sqrt(F.greatest(scaled_sse, F.lit(0.0))) / n,
    }
    rounded_columns = [
        F.round(expr, DECIMALS).alias(name) for name, expr in fit_exprs.items()
    ]
    return sums_df.select(
        "service_name", "lead_minutes", n.alias("pair_count"), *rounded_columns
    )
