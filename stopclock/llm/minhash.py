"""MinHash LSH primitives: shingling, band keys, signatures, candidate pruning and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from stopclock.llm.batches import RaggedArray, find_run_starts, concat_ranges
from stopclock.llm.hashing import hash_pairs, hash_sequences, hash_words

_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and the LSH parameters that control recall.

    A pair becomes a candidate if all ``band_hashes`` MinHash values match in any of the ``bands`` bands.
    Candidates then go through up to ``tests`` pruning rounds, each comparing ``hashes_per_test`` more
    values. A pair is pruned once its probability of reaching the threshold falls below ``tolerance``.
    With the defaults, the false negative rate is about 1 in 100,000 at the threshold and below 1 in
    10 million at a similarity of 0.85. Pairs below the threshold are never returned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    tests: int = 6
    hashes_per_test: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1], and tolerance in (0, 1).")

    @property
    def band_hashes(self) -> int:
        """The largest band size, up to 16, with a false negative rate below 1e-5 at the threshold."""
        return max(
            (
                size
                for size in range(1, 17)
                if (1 - self.threshold**size) ** self.bands < 1e-5
            ),
            default=1,
        )

    def least_matches(self, num_hashes: int) -> int:
        """Return the minimum number of matches out of ``num_hashes`` for a pair to remain a candidate.

        Under a uniform prior, the similarity after m matches in n follows Beta(m + 1, n - m + 1). Its
        mass above t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        trials, p = num_hashes + 1, self.threshold
        binomial_pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(num_hashes)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(binomial_pmf))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    word_hashes = hash_words(RaggedArray.of_bytes(texts))
    widths = np.minimum(word_hashes.lengths, shingle_words)
    counts = np.where(widths > 0, word_hashes.lengths - widths + 1, 0)
    hashes = hash_sequences(
        word_hashes.values,
        concat_ranges(word_hashes.offsets[:-1], counts),
        np.repeat(widths, counts),
    )
    for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        text_hashes.sort()
    shingles = RaggedArray.of_lengths(hashes, counts)
    distinct_indices = find_run_starts(hashes, shingles.rows())
    return RaggedArray(
        hashes[distinct_indices], np.searchsorted(distinct_indices, shingles.offsets)
    )


def compute_min_hashes(shingle_sets: RaggedArray, seeds: range) -> np.ndarray:
    """Return MinHash values with one row per seed and one column per set. Values for empty sets are undefined."""
    multipliers = hash_pairs(np.array(seeds, np.uint64), 1).astype(np.uint32) | 1
    hashes = (shingle_sets.values >> 32).astype(np.uint32) | 1
    non_empty = shingle_sets.lengths > 0
    permuted = np.empty_like(hashes)
    starts = shingle_sets.offsets[:-1][non_empty]
    min_hashes = np.zeros((len(seeds), len(non_empty)), np.uint32)
    min_hashes[:, non_empty] = [
        np.minimum.reduceat(np.multiply(hashes, m, out=permuted), starts)
        for m in multipliers
    ]
    return min_hashes


def compute_band_keys(
    shingle_sets: RaggedArray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return LSH band keys with one row per set and one column per band."""
    min_hashes = compute_min_hashes(
        shingle_sets, range(similarity.bands * similarity.band_hashes)
    )
    keys = np.arange(1, similarity.bands + 1, dtype=np.uint64)[:, None]
    for band_values in min_hashes.reshape(similarity.band_hashes, similarity.bands, -1):
        keys = hash_pairs(keys, band_values)
    return keys.T


def compute_signatures(
    shingle_sets: RaggedArray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return one MinHash signature per set for candidate pruning, independent of the band hashes.

    Values are truncated to 16 bits. A collision can only retain an extra candidate, which is verified later.
    """
    first_seed = similarity.bands * similarity.band_hashes
    seeds = range(
        first_seed, first_seed + similarity.tests * similarity.hashes_per_test
    )
    return (compute_min_hashes(shingle_sets, seeds) >> 1).astype(np.int16).T


def prune_candidate_pairs(
    candidates: np.ndarray,
    row_sigs: np.ndarray,
    col_sigs: np.ndarray,
    min_matches: list[int],
) -> np.ndarray:
    """Return a copy of the ``candidates`` mask without the pairs whose signatures fail any pruning round."""
    candidates, matches = candidates.copy(), np.zeros(candidates.shape, np.int16)
    num_rounds = len(min_matches)
    for required, row_values, col_values in zip(
        min_matches, np.split(row_sigs.T, num_rounds), np.split(col_sigs.T, num_rounds)
    ):
        # Only compare sets that still belong to a candidate pair.
        active_rows = np.flatnonzero(candidates.any(axis=1))
        active_cols = np.flatnonzero(candidates.any(axis=0))
        is_match = (
            row_values.take(active_rows, axis=1)[:, :, None]
            == col_values.take(active_cols, axis=1)[:, None, :]
        )
        matches[np.ix_(active_rows, active_cols)] += is_match.sum(
            axis=0, dtype=np.int16
        )
        candidates &= matches >= required
    return candidates


def compute_jaccard_matrix(
    shingle_sets: RaggedArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity between the sets indexed by ``rows`` and ``columns``.

    Intersection sizes are computed by multiplying indicator matrices over the shingles present on both sides.
    """
    set_indices = np.concatenate([rows, columns])
    sizes = shingle_sets.lengths[set_indices]
    shingles = shingle_sets.values[
        concat_ranges(shingle_sets.offsets[set_indices], sizes)
    ]
    set_ids = np.repeat(np.arange(len(set_indices)), sizes)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    row_counts = np.bincount(shingle_ids, set_ids < len(rows))
    is_shared = (row_counts > 0) & (row_counts < np.bincount(shingle_ids))
    set_ids = set_ids[is_shared[shingle_ids]]
    shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersections = np.zeros((len(rows), len(columns)))
    num_shared = is_shared.sum()
    chunk_size = max(1, min(num_shared, _MAX_MATRIX_CELLS // len(set_indices)))
    for start in range(0, num_shared, chunk_size):
        in_chunk = (shingle_ids >= start) & (shingle_ids < start + chunk_size)
        indicators = np.zeros((len(set_indices), chunk_size), np.float32)
        indicators[set_ids[in_chunk], shingle_ids[in_chunk] - start] = 1
        intersections += indicators[: len(rows)] @ indicators[len(rows) :].T
    return intersections / (
        sizes[: len(rows), None] + sizes[None, len(rows) :] - intersections
    )
