"""Hash functions for words and byte windows. Hashes depend only on content, so they are consistent across tasks."""

from __future__ import annotations

import numpy as np

from stopclock.llm.batches import RaggedArray, concat_ranges

# The odd constants of the SplitMix64 generator (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

WHITE_SPACE = b" \t\n\v\f\r"

# Number of windows hashed at a time, small enough to fit in the CPU cache.
STRIP_SIZE = 1 << 15


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values: a bijection in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIER_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIER_2)
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered ``(left, right)`` pair."""
    return mixed(
        left * np.uint64(GOLDEN_RATIO_64)
        + np.asarray(right).astype(np.uint64, copy=False)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lane_counts = (lengths + 7) // 8
    lane_offsets = 8 * concat_ranges(np.zeros_like(lane_counts), lane_counts)
    remaining = (np.repeat(lengths, lane_counts) - lane_offsets).astype(np.uint64)
    lane_values = uint64_view[np.repeat(starts, lane_counts) + lane_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        hash_pairs(mixed(lane_values), remaining), np.cumsum(lane_counts) - lane_counts
    )


def hash_words(texts: RaggedArray, apart: bytes = b"") -> RaggedArray:
    """Hash each word of each text. Runs of the bytes in ``apart`` are treated as separate words."""
    class_by_byte = np.ones(256, np.uint8)
    class_by_byte[list(WHITE_SPACE)], class_by_byte[list(apart)] = 0, 2
    byte_classes = class_by_byte.take(texts.values)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    return RaggedArray(
        hash_spans(texts.values, starts, lengths),
        np.searchsorted(starts, texts.offsets),
    )


def hash_sequences(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 1
) -> np.ndarray:
    """Combine each short sequence of hashes, such as the words of an n-gram, into a single hash."""
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in range(np.max(lengths, initial=0)):
        np.copyto(
            hashes,
            hash_pairs(hashes, values.take(starts + offset, mode="clip")),
            where=offset < lengths,
        )
    return hashes


class RollingHash:
    """Rabin-Karp rolling hash: the sum of ``byte[j] * GOLDEN_RATIO_64 ** (j + 1)`` over a window, modulo 2 ** 64.

    A window's hash is the difference of two prefix sums, multiplied by a power of the base's modular
    inverse to make it independent of position.
    """

    def __init__(self, width: int, max_windows: int = STRIP_SIZE) -> None:
        self._width = width
        self._powers = np.cumprod(
            np.full(max_windows + width, GOLDEN_RATIO_64, np.uint64)
        )
        inverse = pow(GOLDEN_RATIO_64, -1, 1 << 64)
        self._back = np.cumprod(np.full(max_windows, inverse, np.uint64)) * np.uint64(
            GOLDEN_RATIO_64
        )

    def of_all(self, data: np.ndarray) -> np.ndarray:
        """Hash every window in ``data``, which must contain at most ``max_windows`` windows."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (prefix_sums[self._width :] - prefix_sums[: -self._width]) * self._back[
            : len(prefix_sums) - self._width
        ]

    def at(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the windows that begin at ``starts``. ``data`` may be of any length."""
        order = np.argsort(starts, kind="stable")
        starts, hashes, cursor = starts[order], np.empty(len(starts), np.uint64), 0
        while cursor < len(starts):
            strip_start = starts[cursor]
            stop = np.searchsorted(starts, strip_start + len(self._back))
            strip_hashes = self.of_all(
                data[strip_start : starts[stop - 1] + self._width]
            )
            hashes[order[cursor:stop]] = strip_hashes[starts[cursor:stop] - strip_start]
            cursor = stop
        return hashes
