"""Substring deduplication by recompression (Jez, "Recompression", JACM 2016).

Each level shortens a text's symbol sequence in one of two ways. Run compression replaces each run
of one symbol with a new symbol. Pair compression partitions symbols into left and right sets and
replaces each left-right pair. A new symbol is the hash of its parts, and the partition is also
hash-based, so symbols are consistent across the corpus without shuffling a dictionary. At each level,
context can only affect a substring's outermost symbols. Its *interior* is the same in every occurrence.

1. Candidate generation: a window's *anchor* is the prefix of its interior at the highest level where
   the interior is still long enough. Adjacent windows share anchors, and equal windows have equal
   anchors, so grouping anchors by hash finds every window that may be a duplicate.
2. Verification: candidate windows are recompressed until their interior is empty. The symbols popped
   from both ends along the way determine the window and are the same in every occurrence. They form its
   *signature*, whose size is logarithmic in the window length. Grouping signatures by hash confirms
   the duplicates and identifies the first document that contains each one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.batches import (
    RaggedArray,
    find_run_starts,
    chunks,
    iter_gaps,
    flatten_list_fields,
    merge_spans,
    python_values,
    concat_ranges,
)
from stopclock.llm.columns import select_keyed_texts, join_findings
from stopclock.llm.exchange import find_hit_spans, record_type
from stopclock.llm.hashing import hash_pairs, hash_sequences, hash_words
from stopclock.llm.scratch import materialize_and_clean_shuffles, temporary_table
from stopclock.llm.skew import get_shuffle_partitions

WINDOW_WORDS = 13
MAX_WINDOW_WORDS = 10_000
# Run compression always trims a symbol from both ends of a window's interior, so most levels compress pairs.
LEVELS_PER_RUN_LEVEL = 5
SHARDS_PER_INPUT_PARTITION = 4

_ANCHOR_DTYPE = record_type(1, "row_key")
_WINDOW_DTYPE = record_type(2, "doc_id", "row_key")
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: int, stop: int>>, text string"


def remove_repeated_windows(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ID.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based word indices, ``stop`` exclusive) and ``text``, the remaining words joined by spaces. Windows
    are matched against the original input and never cross documents. Repeats within one document are kept.

    Null text is treated as empty, and no words are removed from a text shorter than a window. Rows with
    the same ID are not deduplicated against each other, and each produces an output row. Rows with a null
    ID are excluded from matching. A task needs memory of about 30 times the size of its longest text.
    Other columns are ignored.
    """
    if not 1 <= window <= MAX_WINDOW_WORDS:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW_WORDS}.")
    texts = select_keyed_texts(documents)
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession),
        SHARDS_PER_INPUT_PARTITION * texts.rdd.getNumPartitions(),
    )

    candidate_spans = materialize_and_clean_shuffles(
        find_hit_spans(
            texts_with_id,
            partial(_build_anchor_records, window=window),
            _ANCHOR_DTYPE,
            _flag_duplicates,
            num_shards,
        )
    )
    with temporary_table(
        texts_with_id.join(candidate_spans, "row_key").dropDuplicates(
            ["row_key", "doc_id"]
        )
    ) as candidates:
        duplicate_spans = materialize_and_clean_shuffles(
            find_hit_spans(
                candidates,
                partial(_build_window_records, window=window),
                _WINDOW_DTYPE,
                _flag_later_duplicates,
                num_shards,
            )
        )
    return join_findings(texts, duplicate_spans).mapInArrow(
        partial(_remove_spans, window=window), _RESULT_SCHEMA
    )


def window_anchors(
    words: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and the anchor's starting word index for each window of word hashes."""
    min_anchor_words = max(1, 2 * window // 5)
    hashes = np.empty(len(starts), np.uint64)
    positions = np.empty(len(starts), np.int64)
    # ``offsets`` holds each symbol's starting word index. An interior is ``symbols[interior_starts:interior_stops]``.
    symbols = words
    offsets = np.arange(len(words) + 1)
    active = np.arange(len(starts))
    interior_starts = starts
    interior_stops = starts + window
    for level in count():
        if not len(active):
            break
        next_symbols, is_boundary, next_starts, next_stops = _compress_level(
            symbols, interior_starts, interior_stops, level
        )
        next_offsets = offsets[np.flatnonzero(is_boundary)]
        stays_active = (
            next_offsets[next_stops] - next_offsets[next_starts] >= min_anchor_words
        )

        anchor_starts = interior_starts[~stays_active]
        finished = active[~stays_active]
        lengths = (
            np.searchsorted(offsets, offsets[anchor_starts] + min_anchor_words)
            - anchor_starts
        )
        hashes[finished], positions[finished] = (
            hash_sequences(symbols, anchor_starts, lengths),
            offsets[anchor_starts],
        )
        symbols, offsets = next_symbols, next_offsets
        active = active[stays_active]
        interior_starts = next_starts[stays_active]
        interior_stops = next_stops[stays_active]
    return hashes, positions


def window_signatures(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the signature hash of each window of word hashes, as a row of two 64-bit halves."""
    hashes = np.repeat(np.array([[1], [2]], np.uint64), len(starts), axis=1)
    symbols = words
    active = np.arange(len(starts))
    interior_starts = starts
    interior_stops = starts + window
    for level in count():
        if not len(active):
            break
        next_symbols, is_boundary, next_starts, next_stops = _compress_level(
            symbols, interior_starts, interior_stops, level
        )
        boundaries = np.flatnonzero(is_boundary)
        # The symbols popped from each end form a possibly empty run of its outermost symbol.
        left_stops = np.minimum(boundaries[next_starts], interior_stops)
        right_starts = np.maximum(boundaries[next_stops], left_stops)
        left = hash_pairs(symbols[interior_starts], left_stops - interior_starts)
        right = hash_pairs(symbols[interior_stops - 1], interior_stops - right_starts)
        for half in hashes:
            half[active] = hash_pairs(hash_pairs(half[active], left), right)
        stays_active = next_stops > next_starts
        symbols = next_symbols
        active = active[stays_active]
        interior_starts = next_starts[stays_active]
        interior_stops = next_stops[stays_active]
    return hashes.T


def _compress_level(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, level: int
) -> tuple[np.ndarray, ...]:
    if level % LEVELS_PER_RUN_LEVEL:
        return _compress_pairs(symbols, starts, stops, level)
    return _compress_runs(symbols, starts, stops)


def _compress_runs(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compress runs and return the next level's symbols, their boundary mask, and the new interior bounds.

    Both outermost runs are excluded from the interior because they may extend beyond it.
    """
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = symbols[1:] != symbols[:-1]
    boundaries = np.flatnonzero(is_boundary)
    next_index = np.cumsum(is_boundary) - 1
    return (
        hash_pairs(symbols[boundaries[:-1]], np.diff(boundaries)),
        is_boundary,
        next_index[starts] + 1,
        next_index[stops - 1],
    )


def _compress_pairs(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, level: int
) -> tuple[np.ndarray, ...]:
    """Compress left-right pairs, with the same return values as :func:`_compress_runs`.

    A leading right symbol or trailing left symbol is excluded from the interior because it may pair outside it.
    """
    is_left = hash_pairs(symbols, level) >> 63 == 0
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    right_indices = np.flatnonzero(~is_boundary)
    merged = symbols.copy()
    merged[right_indices - 1] = hash_pairs(
        symbols[right_indices - 1], symbols[right_indices]
    )
    next_index = np.cumsum(is_boundary) - 1
    return (
        merged[is_boundary[:-1]],
        is_boundary,
        next_index[starts] + ~is_left[starts],
        next_index[stops - 1] + ~is_left[stops - 1],
    )


def _build_anchor_records(chunk: pa.RecordBatch, window: int) -> np.ndarray:
    """Build one record per run of consecutive windows that share an anchor."""
    words = hash_words(RaggedArray.of_bytes(chunk["text"]))
    starts = words.window_starts(window)
    hashes, positions = window_anchors(words.values, starts, window)
    run_starts = find_run_starts(positions, hashes)
    rows = words.rows_at(starts[run_starts])
    records = np.zeros(len(run_starts), _ANCHOR_DTYPE)
    records["name"][:, 0], records["row_key"] = (
        hashes[run_starts],
        chunk["row_key"].to_numpy()[rows],
    )
    records["start"], records["length"] = starts[run_starts] - words.offsets[
        rows
    ], np.diff(run_starts, append=len(starts))
    return records


def _build_window_records(chunk: pa.RecordBatch, window: int) -> np.ndarray:
    """Build one record per window that starts in a candidate span."""
    words = hash_words(RaggedArray.of_bytes(chunk["text"]))
    rows, span_starts, span_stops = flatten_list_fields(chunk["spans"])
    # On a row key collision, each text also receives the other's spans, which may be out of bounds.
    lengths = np.maximum(
        np.minimum(span_stops, words.lengths[rows] - window + 1) - span_starts, 0
    )
    starts = concat_ranges(span_starts, lengths)
    rows = np.repeat(rows, lengths)
    records = np.zeros(len(starts), _WINDOW_DTYPE)
    records["name"] = window_signatures(
        words.values, words.offsets[rows] + starts, window
    )
    records["doc_id"], records["row_key"] = (
        chunk["doc_id"].to_numpy()[rows],
        chunk["row_key"].to_numpy()[rows],
    )
    records["start"], records["length"] = starts, 1
    return records


def _flag_duplicates(records: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Flag records with a duplicate hash as hits. Return a mask of each hash's first record, which represents the rest."""
    records["hit"] |= np.bincount(names)[names] > 1
    return np.diff(np.maximum.accumulate(names), prepend=-1) > 0


def _flag_later_duplicates(records: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Flag records whose hash also occurs with a smaller ID as hits. Return a mask of the rest, which still need comparing."""
    min_doc_ids = np.full(len(records), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, names, np.ascontiguousarray(records["doc_id"]))
    records["hit"] |= records["doc_id"] > min_doc_ids[names]
    return ~records["hit"]


def _remove_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    def remove_from_text(text: bytes, spans: list[list[int]]) -> tuple[int, int, bytes]:
        words = text.split()
        retained_runs = [words[gap] for gap in iter_gaps(spans, len(words))]
        return (
            len(words),
            len(words) - sum(map(len, retained_runs)),
            b" ".join(b" ".join(run) for run in retained_runs if run),
        )

    for chunk in chunks(batches):
        spans = merge_spans(chunk["spans"], longer_by=window - 1)
        n_words, n_removed, deduplicated_texts = zip(
            *map(
                remove_from_text,
                python_values(chunk["text"].cast(pa.binary())),
                spans.lists(),
            )
        )
        columns = [
            chunk["doc_id"],
            n_words,
            n_removed,
            spans.to_span_column(),
            pa.array(deduplicated_texts, pa.string()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "spans", "text"]
        )
