"""Helpers that expose Arrow batches as flat numpy arrays for vectorized text processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1024**2
ROWS_PER_BATCH = 2048

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric list column, which must not contain nulls."""
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every sliding window of ``width`` values that fits within a single row."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def lists(self) -> list[list]:
        """Return the rows as Python lists."""
        values = self.values.tolist()
        return [values[start:stop] for start, stop in pairwise(self.offsets.tolist())]

    def to_span_column(self) -> pa.ListArray:
        """Convert rows of pairs to an Arrow list column of ``(start, stop)`` structs."""
        spans = pa.StructArray.from_arrays(list(self.values.T), ["start", "stop"])
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), spans)

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def flatten_list_fields(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into row indices and one array per field. Null lists are treated as empty."""
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0)
    )
    return row_indices, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def python_values(column: pa.Array) -> list:
    """Convert a flat column to a Python list. Equivalent to ``to_pylist`` but several times faster."""
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def merge_spans(spans: pa.Array, longer_by: int = 0) -> RaggedArray:
    """Merge each row's overlapping or adjacent spans into sorted ``(start, stop)`` pairs.

    ``spans`` contains lists of structs whose first two fields are start and stop. The stop is exclusive.
    """
    row_indices, starts, stops, *_ = flatten_list_fields(spans)
    # Pack the row index into the upper 32 bits so that a single sort orders the spans of all rows.
    starts = np.sort((row_indices << 32) + starts)
    stops = np.sort((row_indices << 32) + stops + longer_by)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    merged = np.stack([starts[is_boundary[:-1]], stops[is_boundary[1:]]], axis=1)
    return RaggedArray.of_lengths(
        merged.astype(np.int32), np.bincount(merged[:, 0] >> 32, minlength=len(spans))
    )


def iter_gaps(spans: list[list[int]], length: int) -> Iterator[slice]:
    """Iterate over the slices of a sequence of the given length that the merged spans do not cover."""
    boundaries = [0, *(boundary for span in spans for boundary in span), length]
    return map(slice, boundaries[::2], boundaries[1::2])


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about :data:`CHUNK_BYTES` of text, to bound memory usage."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        for start, stop in pairwise(
            [*find_run_starts(np.cumsum(row_sizes) // CHUNK_BYTES), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group an iterator of tuples into record batches of up to :data:`ROWS_PER_BATCH` rows."""
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
