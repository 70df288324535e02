"""Conjugate gradient solver for linear systems whose vectors are DataFrames.

This is the Chronopoulos and Gear (1989) variant, which needs one matrix-vector product and one
reduction per iteration. Each iteration is therefore a single Spark job, and is materialized to
shared storage, so losing an executor costs only part of one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.workspace import materialize_with_metrics


def solve_linear_system(
    equations_df: DataFrame, key: str, matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve a symmetric positive definite system and return ``equations_df`` with a ``solution`` column.

    There is one equation per ``key``, with its right-hand side ``target``, its ``diagonal``
    entry, and its residual ``tolerance``. ``matvec`` takes a vector ``(key, value)`` and
    returns the matrix-vector product as ``(key, product)``.
    """
    zero = F.lit(0.0)
    state_df = equations_df.withColumns(
        {
            "residual": F.col("target"),
            "solution": zero,
            "direction": zero,
            "image": zero,
        }
    )
    residual = F.col("residual")
    product = F.col("product")
    preconditioned = residual / F.col("diagonal")
    alpha = prev_gamma = None
    while True:
        state_df, metrics = materialize_with_metrics(
            state_df.join(
                matvec(state_df.select(key, preconditioned.alias("value"))), key
            ),
            unmet=F.count_if(F.abs(residual) > F.col("tolerance")),
            energy=F.sum(preconditioned * residual),
            curvature=F.sum(preconditioned * product),
        )
        if not metrics["unmet"]:
            return state_df.select(*equations_df.columns, "solution")

        gamma = metrics["energy"]
        curvature = metrics["curvature"]
        beta = 0.0
        if prev_gamma is not None:
            beta = gamma / prev_gamma
            curvature -= beta * gamma / alpha
        alpha, prev_gamma = gamma / curvature, gamma
        direction = preconditioned + beta * F.col("direction")
        direction_product = product + beta * F.col("image")
        state_df = state_df.withColumns(
            {
                "solution": F.col("solution") + alpha * direction,
                "residual": residual - alpha * direction_product,
                "direction": direction,
                "image": direction_product,
            }
        ).drop("product")
