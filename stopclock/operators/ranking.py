"""Top-N row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Because the filter is directly on the row number, Spark also applies the limit before the
    shuffle: each task emits at most ``n`` rows per key, however many rows the key has.
    """
    # Sort by the hash first, which resolves most comparisons without reading long string keys.
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    row_number = F.row_number().over(
        Window.partitionBy("_key_hash", *keys).orderBy(*order_by)
    )
    return (
        hashed_df.withColumn(rank_column, row_number)
        .filter(F.col(rank_column) <= n)
        .drop("_key_hash")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")
