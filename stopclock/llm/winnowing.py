"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every k-gram of a text's UTF-8 bytes is hashed, and the minimum is selected from each window of
consecutive hashes, with ties going to the rightmost. Selection depends only on the window, so two
texts that share ``gram + window - 1`` bytes select a common k-gram whose positions locate the match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.llm.batches import RaggedArray, find_run_starts, chunks, concat_ranges
from stopclock.llm.columns import let, text_or_empty
from stopclock.llm.hashing import STRIP_SIZE, RollingHash, hash_spans
from stopclock.llm.skew import salted_join

# Matches of at least 64 bytes are always detected; matches under 16 bytes are ignored.
GRAM_BYTES = 16
WINDOW_GRAMS = 49


class SelectedGrams(NamedTuple):
    """Selected k-grams in text order. Positions are byte offsets into the concatenated texts."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def fingerprint_documents(
    documents: DataFrame, gram: int = GRAM_BYTES, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (see :func:`fingerprint`) for each row.

    Rows are processed independently, so duplicates and null IDs are preserved. Other columns are ignored.
    """
    return documents.select(
        "doc_id", fingerprint("text", gram, window).alias("fingerprint")
    )


def fingerprint(
    text_column: str, gram: int = GRAM_BYTES, window: int = WINDOW_GRAMS
) -> Column:
    """Return a text column's selected k-grams as an array of ``hash`` and byte ``position``, in text order.

    Null or empty text yields an empty array. Text shorter than one window keeps all its k-grams, and
    text shorter than a k-gram yields a single hash of all its bytes. Long texts are hashed in chunks,
    so memory usage scales with the size of the result.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1.")

    @F.arrow_udf("array<struct<hash: bigint, position: int>>")
    def winnow(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _compute_fingerprints(RaggedArray.of_bytes(batch["text"]), gram, window)
                for batch in batches
            ]
        )

    return winnow(text_or_empty(text_column))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def fingerprint_to_hex(fingerprint_col: Column) -> Column:
    """Encode the upper 32 bits of each hash as eight hex digits, for display and equality checks."""

    def hash_to_hex(value: Column) -> Column:
        return F.lpad(F.hex(F.shiftrightunsigned(value, 32)), 8, "0")

    return let(
        fingerprint_col["hash"],
        lambda hashes: F.array_join(F.transform(hashes, hash_to_hex), ""),
    )


def find_earlier_matches(fingerprints_df: DataFrame) -> DataFrame:
    """Return matches with earlier documents as ``doc_id``, ``position``, ``source_id`` and ``source_position``.

    The input is the output of :func:`fingerprint_documents` and is scanned twice. Each selected k-gram
    is joined only to its first occurrence, ordered by ID and position. Rows with a null ID are dropped.
    """
    grams_df = fingerprints_df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.inline("fingerprint")
    )
    first_occurrences_df = grams_df.groupBy("hash").agg(
        F.count("*").alias("n_rows"),
        F.min(F.struct("doc_id", "position")).alias("source"),
    )
    matched_df = salted_join(
        grams_df, first_occurrences_df.filter("n_rows > 1"), "hash", spread_by="doc_id"
    )
    return matched_df.filter("doc_id > source.doc_id").selectExpr(
        "doc_id",
        "position",
        "source.doc_id AS source_id",
        "source.position AS source_position",
    )


def select_grams(texts: RaggedArray, gram: int, window: int) -> SelectedGrams:
    """Return each text's selected k-grams, along with the range of windows that select each one."""
    window_bytes = gram + window - 1
    empty_arrays = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, np.uint64),
    )
    first_windows, positions, hashes = map(
        np.concatenate,
        zip(empty_arrays, *_select_grams_by_chunk(texts.values, gram, window)),
    )
    run_starts = find_run_starts(positions)
    first_windows, positions, hashes = (
        first_windows[run_starts],
        positions[run_starts],
        hashes[run_starts],
    )

    # The texts were scanned as a single buffer, so exclude windows that cross a text boundary.
    rows = texts.rows_at(positions)
    last_windows = np.minimum(
        np.append(first_windows, len(texts.values))[1:] - 1,
        texts.offsets[rows + 1] - window_bytes,
    )
    first_windows = np.maximum(first_windows, texts.offsets[rows])
    return SelectedGrams(
        *(
            column[first_windows <= last_windows]
            for column in (rows, positions, hashes, first_windows, last_windows)
        )
    )


def _select_grams_by_chunk(
    data: np.ndarray, gram: int, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, the windows where the selected k-gram changes, with its new position and hash."""
    window_bytes = gram + window - 1
    hasher = RollingHash(gram, STRIP_SIZE + window - 1)
    for start in range(0, len(data) - window_bytes + 1, STRIP_SIZE):
        hashes = hasher.of_all(data[start : start + STRIP_SIZE + window_bytes - 1])
        min_positions = _rightmost_minima(hashes, window)
        run_starts = find_run_starts(min_positions)
        yield start + run_starts, start + min_positions[run_starts], hashes[
            min_positions[run_starts]
        ]


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's rightmost minimum hash, by repeatedly doubling the window width."""
    min_offsets = np.zeros(len(hashes), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        right_is_min = hashes[step:] <= hashes[:-step]
        min_offsets = min_offsets[:-step] + right_is_min * (
            min_offsets[step:] + step - min_offsets[:-step]
        )
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return np.arange(len(min_offsets)) + min_offsets


def _hash_short_text_grams(
    texts: RaggedArray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-gram positions and hashes of texts shorter than a window. Texts under k bytes are hashed whole."""
    short_rows = np.flatnonzero(
        (texts.lengths > 0) & (texts.lengths < gram + window - 1)
    )
    gram_counts = np.maximum(texts.lengths[short_rows] - gram + 1, 1)
    starts = concat_ranges(texts.offsets[short_rows], gram_counts)
    lengths = np.repeat(texts.lengths[short_rows], gram_counts)
    is_partial_gram = lengths < gram
    hashes = np.empty(len(starts), np.uint64)
    hashes[is_partial_gram] = hash_spans(
        texts.values, starts[is_partial_gram], lengths[is_partial_gram]
    )
    hashes[~is_partial_gram] = RollingHash(gram).at(
        texts.values, starts[~is_partial_gram]
    )
    return starts, hashes


def _compute_fingerprints(texts: RaggedArray, gram: int, window: int) -> pa.ListArray:
    selected = select_grams(texts, gram, window)
    short_positions, short_hashes = _hash_short_text_grams(texts, gram, window)
    insert_indices = np.searchsorted(selected.positions, short_positions)
    rows = np.insert(selected.rows, insert_indices, texts.rows_at(short_positions))
    hashes = np.insert(selected.hashes, insert_indices, short_hashes)
    positions = (
        np.insert(selected.positions, insert_indices, short_positions)
        - texts.offsets[rows]
    )
    gram_structs = pa.StructArray.from_arrays(
        [hashes.view(np.int64), positions.astype(np.int32)], ["hash", "position"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts.offsets))).astype(np.int32),
        gram_structs,
    )
