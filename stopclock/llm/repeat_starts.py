"""Choosing the few suffixes of a corpus that its suffix array has to hold.

A maximal repeat starts with a *window* of ``min_length`` bytes that occurs after two different bytes,
or twice and once at the start of a text. Two filters find all occurrences of such windows:

1. Each window has a winnowed k-gram as its anchor. Windows whose anchor occurs once are not repeats.
   The others form *stretches*, and no repeat leaves its stretch. An anchor is *open* if the text
   before it is not the same everywhere.
2. The windows of open anchors are taken eight at a time, as a *cell*. Cells whose windows have the same
   bytes in common are compared on the eight bytes before those, and a repeat can start where they fork.

A suffix is cut at the end of its stretch or after ``max_length`` bytes. So that longer repeats are
still covered in full, every text also asks for a window at regular steps, where a repeat *resumes*.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.llm.batches import (
    RaggedArray,
    chunks,
    flatten_list_fields,
    merge_spans,
    python_values,
    concat_ranges,
    rows_to_batches,
)
from stopclock.llm.hashing import GOLDEN_RATIO_64, RollingHash
from stopclock.llm.scratch import materialize_and_clean_shuffles, temporary_table
from stopclock.llm.skew import salted_join
from stopclock.llm.winnowing import select_grams
from stopclock.operators.sequences import with_global_row_number

# In place of the byte before or after a repeat: not the same for all occurrences, or the end of a text.
# UTF-8 has no such byte.
LEFT_DIVERSE = 0xFF

WINDOWS_PER_CELL = 8
# A cell that follows this many different contexts is taken to fork at every window, so none is sorted whole.
MAX_SORTED_CONTEXTS = 1_000

SAMPLES_PER_BLOCK = 100

_ANCHOR_SCHEMA = (
    "row_key bigint, hash bigint, before bigint, start int, stop int, anchor int"
)
_SEGMENT_SCHEMA = (
    "doc_id bigint, row_key bigint, offset int, text binary, "
    "open array<struct<start: int, stop: int, anchor: int, asks: boolean>>"
)
_CELL_SCHEMA = (
    "stretch bigint, hash bigint, before bigint, asked int, last int, present int"
)
_SUFFIX_SCHEMA = pa.schema(
    {
        "suffix": pa.binary(),
        "left": pa.int16(),
        "resumes": pa.bool_(),
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "positions": pa.list_(pa.int32()),
        "draw": pa.int64(),
        "block": pa.int32(),
    }
)


@dataclass(frozen=True)
class RepeatLengths:
    """Repeats have ``min_length`` bytes or more, and suffixes are first compared up to ``max_length`` bytes."""

    min_length: int = 200
    max_length: int = 1024

    def __post_init__(self) -> None:
        if self.min_length < WINDOWS_PER_CELL or self.max_length < 2 * self.min_length:
            raise ValueError(
                f"min_length must be at least {WINDOWS_PER_CELL}, and max_length at least twice as large."
            )

    @property
    def gram(self) -> int:
        """The bytes of an anchor."""
        return self.min_length // 3

    @property
    def grams_per_window(self) -> int:
        """The k-grams that a window chooses its anchor from."""
        return self.min_length - self.gram + 1

    def asks(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Whether a text asks for the first of an anchor's windows, because they include its start or a step."""
        step = self.max_length - self.min_length - self.grams_per_window + 1
        return (starts - 1) // step != (stops - 1) // step


@contextmanager
def chosen_suffixes(
    texts: DataFrame, lengths: RepeatLengths, blocks: int
) -> Iterator[DataFrame]:
    """The suffixes of keyed texts at which a maximal repeat may start or resume, while the context lasts.

    Each has its ``positions`` in the document and the byte to its ``left``. There is more than one
    position where a stretch has the same cut suffix several times, as periodic text does. ``block``
    cuts the suffixes' order into so many ranges of about equal size, even among equal suffixes.
    """
    with temporary_table(
        texts.mapInArrow(partial(_generate_anchors, lengths=lengths), _ANCHOR_SCHEMA)
    ) as anchors:
        suspects = texts.join(
            materialize_and_clean_shuffles(_find_repeated_anchors(anchors)), "row_key"
        )
    cut_out = suspects.mapInArrow(
        partial(_generate_segments, lengths=lengths), _SEGMENT_SCHEMA
    )
    with temporary_table(
        cut_out.withColumn("stretch", F.xxhash64("row_key", "offset"))
    ) as stretches:
        forks = _find_branch_points(
            stretches.mapInArrow(
                partial(_generate_cells, lengths=lengths), _CELL_SCHEMA
            )
        )
        yield _extract_suffixes(
            stretches.join(forks, "stretch"),
            lengths,
            _sample_block_bounds(stretches, forks, lengths, blocks),
        )


def _extract_suffixes(
    chosen: DataFrame, lengths: RepeatLengths, bounds: list[tuple[bytes, int]]
) -> DataFrame:
    cut = partial(
        _generate_suffixes,
        lengths=lengths,
        bounds=chosen.sparkSession.sparkContext.broadcast(bounds),
    )
    return chosen.mapInArrow(cut, from_arrow_schema(_SUFFIX_SCHEMA))


def _sample_block_bounds(
    stretches: DataFrame, forks: DataFrame, lengths: RepeatLengths, blocks: int
) -> list[tuple]:
    """The suffix and draw with which each block but the first begins.

    Range partitioning would cut all suffixes twice and collect its whole sample. Here only sampled
    starts are cut, the executors sort them, and one suffix per block is collected.
    """
    total = forks.agg(F.sum(F.size("starts"))).first()[0] or 0
    stride = max(1, total // (blocks * SAMPLES_PER_BLOCK))
    drawn = F.filter(
        "starts", lambda start: F.pmod(F.xxhash64("stretch", start), F.lit(stride)) == 0
    )
    sample = forks.withColumn("starts", drawn).where(F.size("starts") > 0)
    with temporary_table(
        _extract_suffixes(stretches.join(sample, "stretch"), lengths, [])
    ) as suffixes:
        step = suffixes.count() // blocks + 1
        ranked = with_global_row_number(
            suffixes.select("suffix", "draw"), ["suffix", "draw"], "rank", first=1
        )
    return sorted(
        (bytes(row.suffix), row.draw)
        for row in ranked.where(F.col("rank") % step == 0).collect()
    )


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """For each text, the windows of those anchors that occur again. A null ``before`` differs from all."""
    is_open = (F.count("before") < F.count("*")) | (F.min("before") != F.max("before"))
    hashes = anchors.groupBy("hash").agg(
        F.count("*").alias("n_rows"), is_open.alias("open")
    )
    shared = salted_join(
        anchors.drop("before"), hashes.where("n_rows > 1"), "hash", spread_by="row_key"
    )
    return shared.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "stop", "anchor", "open")).alias("anchors")
    )


def _find_branch_points(cells: DataFrame) -> DataFrame:
    """For each stretch, the ``starts`` of the windows at which equal cells fork or that one of them asks for.

    Bit i of a mask stands for the window that starts i bytes before a cell's last.
    """
    counted = cells.groupBy("hash", "before").agg(
        F.count("*").alias("n_rows"), F.bit_or("asked").alias("asked")
    )
    with temporary_table(counted) as contexts:
        chosen = salted_join(
            cells.drop("before", "asked"),
            _candidate_window_masks(contexts),
            "hash",
            spread_by="stretch",
        )
    windows = chosen.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(WINDOWS_PER_CELL - 1)))
    )
    starts = windows.where("getbit(wanted & present, bit) = 1").groupBy("stretch")
    return materialize_and_clean_shuffles(
        starts.agg(F.collect_set(F.col("last") - F.col("bit")).alias("starts"))
    )


def _candidate_window_masks(contexts: DataFrame) -> DataFrame:
    """For each repeated cell, the mask of its wanted windows, if it has any.

    The nearest byte of a context is its most significant, so contexts fork where neighbours in order first differ.
    """
    totals = contexts.groupBy("hash").agg(
        F.sum("n_rows").alias("n_rows"), F.bit_or("asked").alias("asked")
    )
    order = Window.partitionBy("hash").orderBy("before")
    ranked = contexts.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= MAX_SORTED_CONTEXTS
    )
    differing = F.col("before").bitwiseXOR(F.lag("before").over(order))
    fork = F.call_function(
        "shiftleft", F.lit(1), ((16 - F.length(F.hex(differing))) / 2).cast("int")
    )
    masks = ranked.withColumn(
        "fork", F.when(F.col("rank") == MAX_SORTED_CONTEXTS, -1).otherwise(fork)
    )
    forks = totals.where("n_rows > 1").join(
        masks.groupBy("hash").agg(F.bit_or("fork").alias("forks")), "hash"
    )
    return forks.selectExpr(
        "hash", "n_rows", "asked | coalesce(forks, 0) AS wanted"
    ).where("wanted != 0")


def _generate_anchors(
    batches: Iterator[pa.RecordBatch], lengths: RepeatLengths
) -> Iterator[pa.RecordBatch]:
    """Each anchor with its windows, and a hash of the text that holds the byte before any such window."""
    reach = lengths.grams_per_window
    context = RollingHash(reach)
    for chunk in chunks(batches):
        texts = RaggedArray.of_bytes(chunk["text"])
        rows, positions, hashes, firsts, lasts = select_grams(
            texts, lengths.gram, reach
        )
        origins = texts.offsets[rows]
        starts, stops, anchors = (
            (each - origins).astype(np.int32) for each in (firsts, lasts + 1, positions)
        )
        before = context.at(texts.values, np.maximum(positions - reach, 0)).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(rows),
                "hash": hashes.view(np.int64),
                "before": pa.array(
                    before, mask=(anchors < reach) | lengths.asks(starts, stops)
                ),
                "start": starts,
                "stop": stops,
                "anchor": anchors,
            }
        )


def _generate_segments(
    batches: Iterator[pa.RecordBatch], lengths: RepeatLengths
) -> Iterator[pa.RecordBatch]:
    """Each stretch with the eight bytes before it, from ``offset`` on, and with its open anchors."""
    padding = bytes([LEFT_DIVERSE]) * WINDOWS_PER_CELL
    for chunk in chunks(batches):
        merged = merge_spans(chunk["anchors"])
        rows, (firsts, ends) = merged.rows(), merged.values.T
        texts = [
            padding + text for text in python_values(chunk["text"].cast(pa.binary()))
        ]
        tail = WINDOWS_PER_CELL + lengths.min_length - 1
        pieces = [
            texts[row][first : end + tail]
            for row, (first, end) in zip(rows.tolist(), merged.values.tolist())
        ]

        owners, starts, stops, anchors, is_open = flatten_list_fields(chunk["anchors"])
        places = (owners << 32) + starts
        # Should two texts ever have one row key, each gets the other's anchors too, and these may overrun it.
        inside = stops + tail <= np.array(list(map(len, texts)))[owners]
        picked = np.flatnonzero(is_open & inside)
        picked = picked[np.argsort(places[picked])]
        homes = np.searchsorted((rows << 32) + firsts, places[picked], side="right") - 1
        offsets = firsts - WINDOWS_PER_CELL
        fields = [each[picked] - offsets[homes] for each in (starts, stops, anchors)]
        fields.append(lengths.asks(starts[picked], stops[picked]))
        opened = pa.ListArray.from_arrays(
            np.searchsorted(homes, np.arange(len(rows) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(fields, ["start", "stop", "anchor", "asks"]),
        )
        columns = [
            chunk["doc_id"].take(rows),
            chunk["row_key"].take(rows),
            offsets,
            pieces,
            opened,
        ]
        yield pa.record_batch(columns, ["doc_id", "row_key", "offset", "text", "open"])


def _generate_cells(
    batches: Iterator[pa.RecordBatch], lengths: RepeatLengths
) -> Iterator[pa.RecordBatch]:
    """The cells of open anchors. They are counted back from the anchor, so equal windows lie in equal cells."""
    common = RollingHash(lengths.min_length - WINDOWS_PER_CELL + 1)
    bits = np.arange(WINDOWS_PER_CELL)
    for chunk in chunks(batches):
        texts = RaggedArray.of_bytes(chunk["text"])
        fields = _, starts, stops, anchors, _ = flatten_list_fields(chunk["open"])
        nearest = (anchors - stops + 1) // WINDOWS_PER_CELL
        counts = (anchors - starts) // WINDOWS_PER_CELL - nearest + 1
        rows, starts, stops, anchors, asks = (
            np.repeat(field, counts) for field in fields
        )
        lasts = anchors - WINDOWS_PER_CELL * concat_ranges(nearest, counts)
        positions = texts.offsets[rows] + lasts
        windows = lasts[:, None] - bits
        present = (windows >= starts[:, None]) & (windows < stops[:, None])
        asked = (windows == starts[:, None]) & asks[:, None]
        yield pa.record_batch(
            {
                "stretch": chunk["stretch"].take(rows),
                "hash": common.at(texts.values, positions).view(np.int64),
                "before": texts.values[positions[:, None] - WINDOWS_PER_CELL + bits]
                .view("<i8")
                .ravel(),
                "asked": np.packbits(asked, bitorder="little").astype(np.int32),
                "last": lasts.astype(np.int32),
                "present": np.packbits(present, bitorder="little").astype(np.int32),
            }
        )


def _generate_suffixes(
    batches: Iterator[pa.RecordBatch], lengths: RepeatLengths, bounds: Broadcast
) -> Iterator[pa.RecordBatch]:
    def suffixes_in(chunk: pa.RecordBatch) -> Iterator[tuple]:
        chosen = RaggedArray.of_lists(chunk["starts"])
        rows, firsts, _, _, asks = flatten_list_fields(chunk["open"])
        asked = RaggedArray.of_lengths(
            firsts[asks], np.bincount(rows[asks], minlength=len(chunk))
        )
        columns = (
            python_values(chunk[name])
            for name in ("doc_id", "row_key", "offset", "text")
        )
        for doc_id, row_key, offset, text, starts, resuming in zip(
            *columns, chosen.lists(), map(set, asked.lists())
        ):
            starts_of = defaultdict(list)
            for start in sorted(starts):
                if start + lengths.min_length <= len(text):
                    starts_of[text[start : start + lengths.max_length]].append(start)
            for suffix, same in starts_of.items():
                left = text[same[0] - 1]
                if len(same) > 1 and any(text[start - 1] != left for start in same):
                    left = LEFT_DIVERSE
                positions = [offset + start for start in same]
                draw = (row_key + positions[0]) * GOLDEN_RATIO_64 % 2**63
                block = bisect(bounds.value, (suffix, draw))
                yield suffix, left, not resuming.isdisjoint(
                    same
                ), doc_id, row_key, positions, draw, block

    for chunk in chunks(batches):
        yield from rows_to_batches(suffixes_in(chunk), _SUFFIX_SCHEMA)
