"""Exact quantiles for groups that have too many distinct values for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Return ``value_count`` and each named quantile per key, interpolated at position ``p * (n - 1)``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function
    builds a histogram with bins of ``bin_width``, finds the bins that contain the target ranks,
    and sorts only those. The bin width affects performance, never the result.
    """
    bin_keys = [*keys, "_bin"]
    binned_df = df.filter(F.col(value_column).isNotNull()).withColumn(
        "_bin", F.floor(F.col(value_column) / bin_width)
    )
    counts_df = materialize(
        binned_df.groupBy(*bin_keys, value_column).agg(F.count("*").alias("_size"))
    )
    positions = {name: (F.col("value_count") - 1) * p for name, p in quantiles.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*keys)
    target_bins_df = (
        counts_df.groupBy(*bin_keys)
        .agg(F.sum("_size").alias("_size"))
        .withColumns(
            {
                "value_count": F.sum("_size").over(group_window),
                "_before": _preceding_count(keys, "_bin"),
            }
        )
        .filter(reduce(or_, map(_contains_rank, ranks)))
        .drop("_size")
    )
    candidates_df = counts_df.join(target_bins_df, bin_keys).withColumn(
        "_before", F.col("_before") + _preceding_count(bin_keys, value_column)
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(_contains_rank(round_fn(position)), F.col(value_column)))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return candidates_df.groupBy(*keys, "value_count").agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _preceding_count(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("_size").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - F.col("_size")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_size"))
