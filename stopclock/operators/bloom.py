"""A blocked Bloom filter that Spark builds by aggregation and probes in generated code.

All bits of a key are in one 64-bit word, so the build is a ``bit_or`` per word and a probe is one memory read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.workspace import materialize

# The filter is sent to every task. At this size the false positive rate is 0.5% up to 16 million keys, and higher beyond.
MAX_FILTER_BYTES = 32 * 1024**2
KEYS_PER_WORD = 4

# At this many keys per word, the false positive rate exceeds 50% and the filter is not worth its cost.
_MAX_KEYS_PER_WORD = 32

_BITS_SET_PER_KEY = 4
_WORDS_PER_PAGE = 64


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    words: DataFrame
    n_words: int

    @staticmethod
    def can_hold(n_keys: int) -> bool:
        """Return whether a maximum-size filter of ``n_keys`` keys would have a useful false positive rate."""
        return n_keys <= _MAX_KEYS_PER_WORD * MAX_FILTER_BYTES // 8

    @classmethod
    def of(cls, df: DataFrame, hash_column: str, n_keys: int) -> BloomFilter:
        """Build a filter from a column of about ``n_keys`` distinct hashes, materialized so it is computed only once."""
        n_pages = min(
            1 + n_keys // (KEYS_PER_WORD * _WORDS_PER_PAGE),
            MAX_FILTER_BYTES // (8 * _WORDS_PER_PAGE),
        )
        n_words = n_pages * _WORDS_PER_PAGE
        zeros_df = df.sparkSession.range(n_words).selectExpr(
            "int(id) AS place", "0L AS bits"
        )
        masks_df = df.selectExpr(
            _word_index_sql(hash_column, n_words), _bit_mask_sql(hash_column)
        )
        words_df = (
            zeros_df.union(masks_df)
            .groupBy("place")
            .agg(F.bit_or("bits").alias("bits"))
        )
        ordered_bits = F.sort_array(F.collect_list(F.struct("place", "bits")))["bits"]
        pages_df = (
            words_df.groupBy(F.expr(f"place DIV {_WORDS_PER_PAGE}"))
            .agg(ordered_bits)
            .toDF("place", "bits")
        )
        return cls(
            materialize(pages_df.agg(F.flatten(ordered_bits).alias("words"))), n_words
        )

    def might_contain(self, hash_column: str) -> Column:
        """Return a predicate that is false only if the hash is definitely not in the set."""
        word = F.get(
            self.words.scalar(), F.expr(_word_index_sql(hash_column, self.n_words))
        )
        return F.bitwise_not(word).bitwiseAND(F.expr(_bit_mask_sql(hash_column))) == 0


def _word_index_sql(hash_column: str, n_words: int) -> str:
    return (
        f"int(shiftrightunsigned({hash_column}, {6 * _BITS_SET_PER_KEY}) % {n_words})"
    )


def _bit_mask_sql(hash_column: str) -> str:
    positions = (
        f"int(shiftright({hash_column}, {6 * i}) & 63)"
        for i in range(_BITS_SET_PER_KEY)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in positions)
