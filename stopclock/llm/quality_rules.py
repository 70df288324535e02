"""Quality filtering with two heuristics (length and repetition) and a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data selection for language models via importance resampling"
(NeurIPS 2023). Unigrams and bigrams are hashed into buckets, and the trusted texts and the raw corpus
each define a multinomial over the buckets. Here the log ratio is normalized by the text's n-gram count
and compared with a fixed threshold, so the result is deterministic and independent of length. Only
built-in Spark functions are used, and only bucket counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.columns import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    constant,
    let,
    text_or_empty,
    words,
)
from stopclock.operators.lookup import LookupTable

MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20

NUM_BUCKETS = 1 << 16
PSEUDO_COUNT = 2.0
# Text resembling the trusted text scores about 0 or higher, regardless of how noisy the corpus is. A text
# fails if its typical n-gram is at least about 1.5 times as frequent in the raw corpus as in trusted text.
MIN_LOG_RATIO = -0.4

# Matches alphanumeric runs and runs of other visible characters. Case is preserved: all caps is a quality signal.
# The leading space and the first alternative do not affect the tokens; they let the regex skip slower checks.
_TOKEN_PATTERN = (
    r" ?([a-z]+[\p{L}\p{M}\p{N}]*|[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+)"
)
_START_TOKEN = ""
# Enough bits for any array index. The remaining bits of the long hold part of the window hash.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality filter based on per-bucket log probability ratios of trusted text to the raw corpus."""

    log_ratios: list[float]
    min_log_ratio: float = MIN_LOG_RATIO

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        trusted: DataFrame,
        buckets: int = NUM_BUCKETS,
        min_log_ratio: float = MIN_LOG_RATIO,
    ) -> QualityRules:
        """Fit the log ratios from n-gram counts in the ``text`` column of both tables, including duplicate rows.

        Raw counts are scaled to the trusted total and both are smoothed with the same pseudo-count, so
        sparse buckets are neutral. If either table has no text, all buckets are neutral.
        """
        texts_df = corpus.selectExpr("text", "1 AS raw", "0 AS target").union(
            trusted.selectExpr("text", "0", "1")
        )
        return cls._of_counts(
            *_count_ngrams_by_bucket(texts_df, buckets), min_log_ratio
        )

    @classmethod
    def fit_labelled(
        cls,
        corpus: DataFrame,
        labels: DataFrame,
        buckets: int = NUM_BUCKETS,
        min_log_ratio: float = MIN_LOG_RATIO,
    ) -> QualityRules:
        """Like :meth:`fit`, but in one pass, trusting documents that have any ``labels`` row with ``quality`` 1."""
        trusted_ids = LookupTable.of_keys(labels.filter("quality = 1"), ["doc_id"])
        flagged_df = trusted_ids.flagged(corpus.select("doc_id", "text"), "good")
        texts_df = flagged_df.selectExpr("text", "1 AS raw", "int(good) AS target")
        return cls._of_counts(
            *_count_ngrams_by_bucket(texts_df, buckets), min_log_ratio
        )

    @classmethod
    def _of_counts(
        cls, raw_counts: list[int], target_counts: list[int], min_log_ratio: float
    ) -> QualityRules:
        if not sum(raw_counts):
            return cls([0.0] * len(raw_counts), min_log_ratio)
        scale = sum(target_counts) / sum(raw_counts)
        ratios = (
            (target + PSEUDO_COUNT) / (raw * scale + PSEUDO_COUNT)
            for target, raw in zip(target_counts, raw_counts)
        )
        return cls([round(math.log(ratio), 6) for ratio in ratios], min_log_ratio)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the quality metrics and the filter decision for each row.

        * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
        * ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
        * ``n_repeat_words``: words covered by a five-word window that occurs more than once in the text.
        * ``base_failed``: fewer than ten words, or more than 20% of words in repeated windows.
        * ``log_ratio``: the mean log-likelihood ratio of the text's n-grams, or 0 if it has none.
        * ``kept``: the heuristics pass and the ratio is greater than or equal to the threshold.

        Null text is treated as empty and fails. Texts are evaluated in full, in O(n log n) time. Rows are
        processed independently, so duplicate rows and null ids are preserved. Other columns are ignored.
        """
        return documents.select(
            "doc_id", F.inline(F.array(self._verdict(text_or_empty())))
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`judge` marks as ``kept``, preserving all columns."""
        text = text_or_empty()
        failed = let(
            words(text),
            lambda word_array: _fails_heuristics(
                F.size(word_array), _count_repeated_words(word_array)
            ),
        )
        return documents.filter(~failed & (self._log_ratio(text) >= self.min_log_ratio))

    def weight(self, text: Column) -> Column:
        """Return the geometric mean trusted-to-corpus likelihood ratio of the text's n-grams, or 1 if it has none."""
        return F.exp(self._log_ratio(text))

    def _verdict(self, text: Column) -> Column:
        def add_decision(stats: Column, log_ratio: Column) -> Column:
            failed = _fails_heuristics(stats["n_words"], stats["n_repeat_words"])
            passed = ~failed & (log_ratio >= self.min_log_ratio)
            return (
                stats.withField("base_failed", failed)
                .withField("kept", passed)
                .withField("log_ratio", log_ratio)
            )

        return let(
            _text_stats(text),
            lambda stats: let(
                self._log_ratio(text), lambda ratio: add_decision(stats, ratio)
            ),
        )

    def _log_ratio(self, text: Column) -> Column:
        def mean_log_ratio(log_ratios: Column, tokens: Column) -> Column:
            def score_token(token: Column, index: Column) -> Column:
                unigram_bucket, bigram_bucket = _ngram_buckets(
                    tokens, token, index, len(self.log_ratios)
                )
                return log_ratios[unigram_bucket] + log_ratios[bigram_bucket]

            total = F.aggregate(
                F.transform(tokens, score_token), F.lit(0.0), lambda acc, x: acc + x
            )
            return total / F.greatest(2.0 * F.size(tokens), F.lit(1.0))

        # Bind the literal with let() so it is sent once per task rather than once per reference.
        return let(
            constant(self.log_ratios, "array<double>"),
            lambda ratios: let(_tokenize(text), partial(mean_log_ratio, ratios)),
        )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1)


def _ngram_buckets(
    tokens: Column, token: Column, index: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the buckets of the unigram and bigram ending at ``index``. The first bigram uses the start token."""

    def hash_to_bucket(*ngram: Column) -> Column:
        # For a power of two, a bit mask is equivalent to pmod and avoids the division.
        return (
            F.hash(*ngram).bitwiseAND(buckets - 1)
            if buckets.bit_count() == 1
            else F.pmod(F.hash(*ngram), buckets)
        )

    return hash_to_bucket(token), hash_to_bucket(
        F.coalesce(F.get(tokens, index - 1), F.lit(_START_TOKEN)), token
    )


def _count_ngrams_by_bucket(
    texts_df: DataFrame, buckets: int
) -> tuple[list[int], list[int]]:
    """Sum ``raw`` and ``target`` over each bucket's n-grams. Tokens are exploded so that Spark can use codegen."""
    tokenized_df = texts_df.select(
        "raw", "target", _tokenize(text_or_empty()).alias("tokens")
    )
    # Use an outer explode: for an inner one, Spark would tokenize each text again to check that it has tokens.
    tokens_df = tokenized_df.select(
        "*", F.posexplode_outer("tokens").alias("index", "token")
    ).filter("token IS NOT NULL")
    bucket_ids = F.array(
        *_ngram_buckets(F.col("tokens"), F.col("token"), F.col("index"), buckets)
    )
    counts_df = (
        tokens_df.select("raw", "target", F.explode(bucket_ids).alias("bucket"))
        .groupBy("bucket")
        .sum("raw", "target")
    )
    raw_counts = [0] * buckets
    target_counts = [0] * buckets
    for bucket, raw_count, target_count in counts_df.collect():
        raw_counts[bucket], target_counts[bucket] = raw_count, target_count
    return raw_counts, target_counts


def _fails_heuristics(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("bigint")
    )


def _text_stats(text: Column) -> Column:
    def compute_stats(word_array: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(word_array),
            "word_chars": F.length(F.array_join(word_array, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(word_array),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(words(text), compute_stats)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Hashes are only a prefilter. Windows that share a hash are compared by their words to rule out collisions.
    """

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        window = F.concat_ws(
            " ",
            *(
                F.get(word_array, start + offset)
                for offset in range(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.struct(window.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, non_overlapping_length),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes,
            lambda value, start: F.shiftleft(value, _START_BITS).bitwiseOR(start),
        )
        candidates = _filter_duplicate_keys(
            packed, lambda entry: F.shiftright(entry, _START_BITS)
        )
        repeated = _filter_duplicate_keys(
            F.transform(candidates, unpack_window), lambda entry: entry["words"]
        )
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(F.sort_array(repeated["start"]), count_covered_words)
        )

    return let(
        let(F.transform(word_array, lambda word: F.xxhash64(word)), _window_hashes),
        count_from_hashes,
    ).cast("bigint")


def _window_hashes(of_words: Column, width: int = REPEAT_WINDOW_WORDS) -> Column:
    """Hash each sliding window of ``width`` words by recursively combining its two halves and any leftover word."""

    def merge_windows(heads: Column, head_width: int, tails: Column) -> Column:
        def combine(head: Column, tail: Column) -> Column:
            return head.bitwiseXOR(F.shiftleft(tail, head_width))

        num_windows = F.greatest(F.size(tails) - head_width, F.lit(0))
        return F.zip_with(
            F.slice(heads, 1, num_windows),
            F.slice(tails, head_width + 1, num_windows),
            combine,
        )

    if width == 1:
        return of_words
    if width % 2:
        return merge_windows(_window_hashes(of_words, width - 1), width - 1, of_words)
    return let(
        _window_hashes(of_words, width // 2),
        lambda halves: merge_windows(halves, width // 2, halves),
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. ``key`` must be the entries' leading sort key."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def equals_neighbour(entry: Column, index: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, index - 1))) | (
                key(entry) == key(F.get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, equals_neighbour)

    return let(F.sort_array(entries), filter_sorted)
