"""Integer arithmetic helpers, including ratios and rounding.

Every ratio is computed as a single division of integers, so the result is the double closest to
the exact value. An exact tie such as 2.675 therefore keeps its decimal representation, and
``bround``, which rounds that representation half-even, matches exact arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return ratio(part * 100, total)


def share_as_percent(share: Column) -> Column:
    """Convert a fraction from 0 to 1 to a percentage, using decimals to avoid floating-point error."""
    return share.cast("decimal(18,17)") * 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Round ``value`` half-even and cast it to double."""
    return F.bround(value, decimals).cast("double")


def whole(value: Column) -> Column:
    """Round ``value`` half-even to an integer."""
    return F.bround(value).cast("int")


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, step)


def has_three_distinct(column: str) -> Column:
    """Return an aggregate that checks whether an integer column has at least three distinct values.

    A third value exists strictly between the minimum and maximum if and only if
    ``sum((x - min) * (max - x))`` is positive. The expanded form needs only simple aggregates, so
    unlike a distinct count it supports map-side partial aggregation and adds no shuffle.
    """
    x = f"CAST({column} AS decimal(38))"
    min_sql, max_sql = (
        f"CAST({agg_func}({column}) AS decimal(38))" for agg_func in ("min", "max")
    )
    return F.expr(
        f"({min_sql} + {max_sql}) * sum({x}) > sum({x} * {x}) + count({column}) * {min_sql} * {max_sql}"
    )
