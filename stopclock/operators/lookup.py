"""Joins between a large, skewed table and a smaller lookup table that still grows with the transit network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import all_not_null, evaluate_once
from stopclock.operators.bloom import BloomFilter
from stopclock.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.stopclock.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024**2
NUM_SALTS = 16

_BYTES_PER_VALUE = 16

# Rows are counted per hash bucket, which bounds the collected result regardless of key cardinality.
_KEY_BUCKETS = 1 << 16
_BUCKET_EXPR = f"pmod(_key_hash, {_KEY_BUCKETS})"


@dataclass(frozen=True)
class LookupTable:
    """The smaller side of a join, with one row per join key and a measured size.

    Within the broadcast limit it is broadcast and the large side is not shuffled. Above the limit,
    a Bloom filter of its keys excludes rows that cannot match from the shuffle. The remaining rows
    are counted first, and hot keys are salted across :data:`NUM_SALTS` partitions, which adaptive
    execution splits further if they are still too large. Only lookup rows for hot keys are replicated.
    """

    table: DataFrame
    keys: Sequence[str]
    size_in_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Create a lookup from a table that is cheap to read twice."""
        return cls(table, keys, table.agg(size_in_bytes(table)).collect()[0][0])

    @classmethod
    def of_computed(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Create a lookup from a table that is expensive to compute, materializing it first."""
        materialized_df, metrics = materialize_with_metrics(
            table, size=size_in_bytes(table)
        )
        return cls(materialized_df, keys, metrics["size"])

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Create a lookup of the distinct keys in ``df``, using their size before deduplication as an upper bound."""
        key_lookup = cls.of(df.select(*keys), keys)
        return cls(key_lookup.table.distinct(), keys, key_lookup.size_in_bytes)

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup (left semi join)."""
        return self.join(df, "left_semi")

    def matched_in_place(self, df: DataFrame) -> DataFrame:
        """Like :meth:`matched`, for a table that has many rows per key and is not worth shuffling by key.

        Above the broadcast limit only its distinct keys are shuffled, to find the Bloom filter's few false
        positives. These are removed with a separate anti join, so the result is exact.
        """
        if self._can_be_broadcast(df) or self._filter is None:
            return self.matched(df)
        candidates_df = self._hashed(df).filter(self._might_match()).drop("_key_hash")
        # Use a left join: Spark may push an anti join below `distinct`, which would shuffle every row's key.
        lookup_keys_df = self.table.select(
            *self.keys, F.lit(True).alias("_listed")
        ).hint("merge")
        flagged_keys_df = (
            candidates_df.select(*self.keys)
            .distinct()
            .join(lookup_keys_df, list(self.keys), "left")
        )
        false_positives_df = flagged_keys_df.filter("_listed IS NULL").drop("_listed")
        return LookupTable.of_computed(false_positives_df, self.keys).unmatched(
            candidates_df
        )

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup (left anti join)."""
        return self.join(df, "left_anti")

    def flagged(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether each row's key is in the lookup."""
        flag_lookup = LookupTable(
            self.table.select(*self.keys, F.lit(True).alias(flag_column)),
            self.keys,
            self.size_in_bytes,
        )
        return flag_lookup.join(df, "left").withColumn(
            flag_column, F.col(flag_column).isNotNull()
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` with the lookup using an inner, left, left semi or left anti join.

        Above the broadcast limit ``df`` is read more than once, so it must be deterministic.
        """
        if self._can_be_broadcast(df):
            return df.join(F.broadcast(self.table), list(self.keys), how)
        hashed_df = self._hashed(df)
        if self._filter is None:
            return self._shuffled_join(hashed_df, how)
        might_match = self._might_match()
        joined_df = self._shuffled_join(hashed_df.filter(might_match), how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(
            hashed_df.filter(~might_match).drop("_key_hash"), allowMissingColumns=True
        )

    def _can_be_broadcast(self, df: DataFrame) -> bool:
        limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        return self.size_in_bytes <= limit

    def _might_match(self) -> Column:
        return all_not_null(*self.keys) & self._filter.might_contain("_key_hash")

    @cached_property
    def _filter(self) -> BloomFilter | None:
        n_keys = self.table.count()
        return (
            BloomFilter.of(self._hashed(self.table), "_key_hash", n_keys)
            if BloomFilter.can_hold(n_keys)
            else None
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        typed_keys = (
            F.col(key).try_cast(self.table.schema[key].dataType) for key in self.keys
        )
        return df.withColumn("_key_hash", evaluate_once(F.xxhash64(*typed_keys)))

    def _shuffled_join(self, hashed_df: DataFrame, how: str) -> DataFrame:
        n_salts = F.when(_is_hot_key(hashed_df), NUM_SALTS).otherwise(1)
        # Salting by input partition also spreads exact duplicates, and a retried task gets the same salt.
        salted_df = hashed_df.withColumn(
            "_salt", F.spark_partition_id() % n_salts
        ).drop("_key_hash")
        replicated_df = self._hashed(self.table).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(
            replicated_df.drop("_key_hash").hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def _is_hot_key(hashed_df: DataFrame) -> Column:
    """Flag keys whose bucket has enough rows to fill half a shuffle partition. In a stream, all keys are treated as hot."""
    if hashed_df.isStreaming:
        return F.lit(True)
    max_hot_buckets = min(
        2 * int(hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _KEY_BUCKETS // 16,
    )
    bucket_counts = dict(hashed_df.groupBy(F.expr(_BUCKET_EXPR)).count().collect())
    skew_threshold = sum(bucket_counts.values()) / max_hot_buckets
    return F.expr(_BUCKET_EXPR).isin(
        [bucket for bucket, count in bucket_counts.items() if count > skew_threshold]
    )


def size_in_bytes(table: DataFrame) -> Column:
    """Return an aggregate estimating the uncompressed size of a table of numeric, date, string, binary and array columns."""
    variable_width_columns = [
        name
        for name, sql_type in table.dtypes
        if sql_type.startswith(("string", "binary", "array"))
    ]
    length_exprs = [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_columns
    ]
    row_size = " + ".join([str(_BYTES_PER_VALUE * len(table.columns)), *length_exprs])
    return F.expr(f"coalesce(sum({row_size}), 0)")
