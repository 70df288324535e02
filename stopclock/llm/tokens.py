"""Vectorized tokenization and lowercasing of large text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stopclock.llm.batches import RaggedArray, chunks
from stopclock.llm.columns import text_or_empty

SPACE, LINE_FEED = b" \n"


def terminated_text() -> Column:
    """Return ``text`` as bytes with a trailing line feed to delimit concatenated texts. Null is treated as empty."""
    return F.concat(text_or_empty(), F.lit("\n")).cast("binary").alias("text")


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of roughly ``target_bytes`` of text. Individual texts are never split."""
    buffered_chunks, buffered_bytes = [], 0
    for chunk in chunks(batches):
        buffered_chunks.append(chunk)
        buffered_bytes += chunk["text"].nbytes
        if buffered_bytes >= target_bytes:
            block = pa.concat_batches(buffered_chunks)
            buffered_chunks = []
            buffered_bytes = 0
            yield block
            pa.default_memory_pool().release_unused()
    if buffered_chunks:
        yield pa.concat_batches(buffered_chunks)
    # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle.
    pa.default_memory_pool().release_unused()


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Extract sorted, non-overlapping spans of ``data`` as a binary array."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, stops
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans_with_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    return spans_with_gaps.take(np.arange(1, len(spans_with_gaps), 2))


@dataclass(frozen=True)
class Tokens:
    """Tokens from a batch of newline-terminated texts, with ASCII letters lowercased.

    The tokens of text ``i`` are ``values[text_offsets[i]:text_offsets[i + 1]]``. ``piece_offsets``
    indexes the pieces (delimited segments of a text, lines by default) in the same way.
    """

    values: pa.Array
    text_offsets: np.ndarray
    piece_offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes, piece_delimiters: bytes = b"\n"
    ) -> Tokens:
        """Split texts into pieces on any byte in ``piece_delimiters``, then into tokens on ``separators``."""
        raw_bytes = RaggedArray.of_bytes(texts)
        translation_table = bytes.maketrans(
            separators + piece_delimiters,
            b" " * len(separators) + b"\n" * len(piece_delimiters),
        )
        data = np.frombuffer(
            raw_bytes.values.tobytes().translate(translation_table.lower()), np.uint8
        )
        token_boundaries = np.flatnonzero(
            np.diff((data != SPACE) & (data != LINE_FEED), prepend=False)
        )
        starts = token_boundaries[::2].copy()
        piece_end_offsets = np.searchsorted(starts, np.flatnonzero(data == LINE_FEED))
        return cls(
            extract_byte_spans(data, starts, token_boundaries[1::2]),
            np.searchsorted(starts, raw_bytes.offsets),
            np.append(0, piece_end_offsets),
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )
