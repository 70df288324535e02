"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Candidate suffixes (see :mod:`stopclock.llm.repeat_starts`) are range-partitioned into equal-sized
*blocks* and sorted. Each task scans its block once, computes the longest common prefix (LCP) of
adjacent suffixes, and traverses the LCP interval tree with a stack. An interval contains all
occurrences of a right-maximal repeat. If they are not all preceded by the same byte, the repeat is
also left-maximal, and therefore maximal.

A very frequent passage can span many blocks. Each block therefore emits a partial interval for every
prefix of its first and last suffix, and the partial intervals are aggregated by prefix hash.

Suffixes that are equal up to the comparison depth are *tied*. To enumerate their repeats, they are
sorted and scanned again, keyed by the hash of the common prefix followed by their next bytes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.functions.evaluation import evaluate_once
from stopclock.llm.batches import (
    RaggedArray,
    chunks,
    iter_gaps,
    merge_spans,
    python_values,
    rows_to_batches,
)
from stopclock.llm.columns import select_keyed_texts, row_key, join_findings
from stopclock.llm.repeat_starts import LEFT_DIVERSE, RepeatLengths, chosen_suffixes
from stopclock.llm.scratch import materialize_and_clean_shuffles, temporary_table
from stopclock.llm.skew import get_shuffle_partitions
from stopclock.operators.layout import repartition_by_keys, union_by_name

# Each pass over tied suffixes doubles the comparison depth. Cap the increase to keep rows small.
MAX_BYTES_PER_PASS = 16 * 1024

# Adjacent leaves are shuffled in tiles of this size, so a repeat needs one join row per tile instead of one per leaf.
LEAVES_PER_TILE = 256

_PREFIX_HASH_BYTES = 16
_TILE_KEYS = ["depth", "block", "tile"]
_LEAF_TYPE = pa.struct(
    {
        "rank": pa.int32(),
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "positions": pa.list_(pa.int32()),
        "repeated": pa.int32(),
    }
)
_INTERVAL_TYPE = pa.struct(
    {
        "repeat_id": pa.binary(),
        "length": pa.int32(),
        "first": pa.int32(),
        "last": pa.int32(),
        "occurrences": pa.int64(),
        "left": pa.int16(),
        "right": pa.int16(),
        "at_edge": pa.bool_(),
    }
)
_TREE_SCHEMA = pa.schema({"leaf": _LEAF_TYPE, "interval": _INTERVAL_TYPE})
_CONTINUATION_SCHEMA = pa.schema(
    {
        "suffix": pa.binary(),
        "left": pa.int16(),
        "resumes": pa.bool_(),
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "positions": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Repeats:
    """Repeated UTF-8 byte sequences within and between the documents of a corpus.

    Occurrences may overlap but never cross a document boundary. Null text is treated as empty, and
    text shorter than ``min_length`` has no repeats. Every row counts as a document, even if its id is
    null or duplicated, so the entire text of a duplicate row is a repeat. Texts may be of any length,
    and columns other than id and text are ignored.
    """

    tree: DataFrame
    lengths: RepeatLengths
    texts: DataFrame

    @classmethod
    def find(
        cls, documents: DataFrame, lengths: RepeatLengths = RepeatLengths()
    ) -> Repeats:
        """Build and scan the suffix array, and materialize the intervals to shared storage."""
        texts = select_keyed_texts(documents)
        num_blocks = get_shuffle_partitions(documents.sparkSession)
        with chosen_suffixes(texts, lengths, num_blocks) as suffixes:
            partitioned_suffixes = (
                suffixes.drop("draw").repartitionById(num_blocks, "block").drop("block")
            )
            return cls(
                _build_interval_tree(partitioned_suffixes, lengths.min_length),
                lengths,
                texts,
            )

    def groups(self) -> DataFrame:
        """Return one row per occurrence of each maximal repeat, regardless of length.

        The columns are ``repeat_id`` (a hash of its bytes), ``length``, ``n_occurrences``, ``doc_id``
        and the byte ``position``. Texts with repeats of at least ``max_length`` bytes are reread and
        compared iteratively until no suffixes are tied.

        Repeats can be nested, so the output can grow faster than the corpus. Each repeat is represented
        as a suffix array range until the final step, so its occurrences are never shuffled or materialized.
        """
        tree = self.tree
        depth = self.lengths.max_length
        length_offset = 0
        texts = self.texts
        resolved_ranges, leaves = [], []
        while True:
            ranges = materialize_and_clean_shuffles(
                _maximal_interval_ranges(tree).withColumns(
                    {"length": F.col("length") + length_offset, "depth": F.lit(depth)}
                )
            )
            resolved_ranges.append(ranges.where(F.col("length") < depth))
            leaves.append(_part(tree, "leaf").withColumn("depth", F.lit(depth)))
            if (tied_ranges := ranges.where(F.col("length") == depth)).isEmpty():
                break
            texts_with_ties = _join_tied_suffixes(
                texts, _leaves_in_ranges(tied_ranges, leaves[-1])
            )
            step = min(depth, MAX_BYTES_PER_PASS)
            tree = _refine_ties(texts_with_ties, depth, step)
            texts = texts_with_ties.drop("ties")
            depth, length_offset = depth + step, depth - _PREFIX_HASH_BYTES
        return _leaves_in_ranges(
            union_by_name(resolved_ranges), union_by_name(leaves)
        ).select(
            F.lower(F.hex("repeat_id")).alias("repeat_id"),
            "length",
            "n_occurrences",
            "doc_id",
            F.explode("positions").alias("position"),
        )

    def cut(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the remaining ``kept`` bytes for each row.

        All occurrences are removed, regardless of length. Spans are maximal, and ``stop`` is exclusive.
        """
        texts_with_spans = join_findings(select_keyed_texts(documents), self._spans())
        n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
        cleaned = texts_with_spans.select(
            "doc_id",
            n_bytes,
            _remove_spans(F.col("text"), whole_characters=False).alias("cut"),
        )
        return cleaned.select("doc_id", "n_bytes", "cut.*")

    def remove_from(self, documents: DataFrame) -> DataFrame:
        """Remove repeats from ``text``, preserving all other columns.

        A character split by a span boundary is removed entirely. Documents emptied by the removal are dropped.
        """
        keyed_documents = documents.select(
            F.struct("*").alias("document"), F.col("doc_id").cast("bigint"), row_key()
        )
        has_repeats = F.col("spans").isNotNull()
        removal_result = _remove_spans(
            F.when(has_repeats, F.col("document.text")).otherwise(""),
            whole_characters=True,
        )
        remaining_text = evaluate_once(removal_result["kept"].cast("string"))
        cleaned = (
            join_findings(keyed_documents, self._spans())
            .withColumn("kept", remaining_text)
            .where(~has_repeats | (F.col("kept") != ""))
        )
        text = F.when(has_repeats, F.col("kept")).otherwise(F.col("document.text"))
        return cleaned.select(
            F.col("document").withField("text", text).alias("document")
        ).select("document.*")

    def _spans(self) -> DataFrame:
        """Collect the span of the longest repeat at each indexed suffix, grouped by document."""
        boundary_intervals = _part(self.tree, "interval").where("at_edge")
        # Only a block's first and last suffix can have a longer match in another block, so at most two rows per block are broadcast.
        cross_block_matches = boundary_intervals.where("first = last").join(
            _merge_partial_intervals(boundary_intervals), "repeat_id", "left_semi"
        )
        longest_matches = cross_block_matches.groupBy(
            "block", F.col("first").alias("rank")
        ).agg(F.max("length").alias("outside"))
        leaves = _part(self.tree, "leaf").join(
            F.broadcast(longest_matches), ["block", "rank"], "left"
        )
        repeats = leaves.withColumn("length", F.greatest("repeated", "outside")).where(
            "length > 0"
        )
        spans = repeats.select(
            "doc_id", "row_key", "length", F.explode("positions").alias("start")
        )
        span = F.struct("start", (F.col("start") + F.col("length")).alias("stop"))
        return spans.groupBy("doc_id", "row_key").agg(
            F.collect_set(span).alias("spans")
        )


class _Suffix(NamedTuple):
    text: bytes
    left: int = LEFT_DIVERSE
    resumes: bool = False
    doc_id: int | None = None
    row_key: int = 0
    positions: Sequence[int] = ()


@dataclass(slots=True)
class _LcpInterval:
    """Running aggregate of the suffixes that share a ``length``-byte prefix, starting at rank ``first``."""

    length: int
    first: int
    left: int
    occurrences: int = 0
    resumes: bool = False

    def add(self, occurrences: int, left: int, resumes: bool) -> None:
        self.occurrences += occurrences
        self.resumes |= resumes
        if left != self.left:
            self.left = LEFT_DIVERSE


def _build_interval_tree(partitioned_suffixes: DataFrame, min_length: int) -> DataFrame:
    """Compute and materialize the leaves and LCP intervals of range-partitioned suffixes."""
    sorted_suffixes = partitioned_suffixes.sortWithinPartitions("suffix")
    nodes = sorted_suffixes.mapInArrow(
        partial(_scan_suffix_batches, min_length=min_length),
        from_arrow_schema(_TREE_SCHEMA),
    )
    return materialize_and_clean_shuffles(
        nodes.withColumn("block", F.spark_partition_id())
    )


def _part(tree: DataFrame, kind: str) -> DataFrame:
    return tree.where(F.col(kind).isNotNull()).select("block", f"{kind}.*")


def _maximal_interval_ranges(tree: DataFrame) -> DataFrame:
    """Return the per-block rank ranges of the intervals that are maximal at the current comparison depth."""
    partial_intervals = _part(tree, "interval")
    maximal_repeats = (
        _merge_partial_intervals(partial_intervals)
        .where("left_diverse")
        .select("repeat_id", "n_occurrences")
    )
    return partial_intervals.join(maximal_repeats, "repeat_id").select(
        "repeat_id", "length", "n_occurrences", "block", "first", "last"
    )


def _leaves_in_ranges(ranges: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the leaves in each range by slicing the tiles it overlaps. Relies on contiguous ranks within a block."""

    def tile_index(rank_column: str) -> Column:
        return F.expr(f"int({rank_column} DIV {LEAVES_PER_TILE})")

    sorted_leaves = F.sort_array(
        F.collect_list(F.struct("rank", "doc_id", "row_key", "positions"))
    )
    tiles = (
        leaves.withColumn("tile", tile_index("rank"))
        .groupBy(*_TILE_KEYS)
        .agg(sorted_leaves.alias("leaves"))
    )
    tiled_ranges = ranges.withColumn(
        "tile", F.explode(F.sequence(tile_index("first"), tile_index("last")))
    )
    first_rank = F.greatest("first", F.col("tile") * LEAVES_PER_TILE)
    leaf_slice = F.slice(
        "leaves", first_rank % LEAVES_PER_TILE + 1, F.col("last") - first_rank + 1
    )
    joined = repartition_by_keys(tiled_ranges, *_TILE_KEYS).join(
        tiles.hint("merge"), _TILE_KEYS
    )
    return joined.select("repeat_id", "length", "n_occurrences", F.inline(leaf_slice))


def _join_tied_suffixes(texts: DataFrame, tied_leaves: DataFrame) -> DataFrame:
    """Join texts to their tied suffixes (``ties``), then deduplicate and materialize the result."""
    ties = tied_leaves.groupBy("doc_id", "row_key").agg(
        F.collect_list(F.struct("repeat_id", "positions")).alias("ties")
    )
    return materialize_and_clean_shuffles(
        join_findings(texts, ties, "inner").dropDuplicates(["doc_id", "row_key"])
    )


def _refine_ties(texts_with_ties: DataFrame, depth: int, step: int) -> DataFrame:
    """Build the interval tree over the next ``step`` bytes of the suffixes tied at ``depth`` bytes."""
    continuations = texts_with_ties.mapInArrow(
        partial(_generate_continuations, depth=depth, step=step),
        from_arrow_schema(_CONTINUATION_SCHEMA),
    )
    with temporary_table(continuations) as suffixes:
        # Salt the range key so that equal suffixes can be split across blocks.
        salt = F.xxhash64("row_key", "positions")
        return _build_interval_tree(
            suffixes.repartitionByRange(
                get_shuffle_partitions(texts_with_ties.sparkSession), "suffix", salt
            ),
            _PREFIX_HASH_BYTES,
        )


def _generate_continuations(
    batches: Iterator[pa.RecordBatch], depth: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tied suffix as the hash of its first ``depth`` bytes followed by its next ``step`` bytes."""

    def iter_suffixes(chunk: pa.RecordBatch) -> Iterator[_Suffix]:
        columns = map(
            python_values,
            (chunk["doc_id"], chunk["row_key"], chunk["text"].cast(pa.binary())),
        )
        for doc_id, key, text, ties in zip(*columns, chunk["ties"].to_pylist()):
            for tie in ties:
                starts_by_continuation = defaultdict(list)
                for start in tie["positions"]:
                    starts_by_continuation[
                        text[start + depth : start + depth + step]
                    ].append(start)
                for continuation, starts in starts_by_continuation.items():
                    preceding_bytes = {
                        text[start - 1] if start else LEFT_DIVERSE for start in starts
                    }
                    left = (
                        preceding_bytes.pop()
                        if len(preceding_bytes) == 1
                        else LEFT_DIVERSE
                    )
                    yield _Suffix(
                        tie["repeat_id"] + continuation,
                        left,
                        False,
                        doc_id,
                        key,
                        starts,
                    )

    for chunk in chunks(batches):
        yield from rows_to_batches(iter_suffixes(chunk), _CONTINUATION_SCHEMA)


def _scan_suffix_batches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    def iter_suffixes(chunk: pa.RecordBatch) -> Iterator[_Suffix]:
        return map(
            _Suffix,
            *map(python_values, chunk.columns[:-1]),
            RaggedArray.of_lists(chunk["positions"]).lists(),
        )

    suffixes = chain.from_iterable(map(iter_suffixes, chunks(batches, "suffix")))
    return rows_to_batches(_walk_intervals(suffixes, min_length), _TREE_SCHEMA)


def _walk_intervals(suffixes: Iterator[_Suffix], min_length: int) -> Iterator[tuple]:
    """Yield interval rows in post-order, and leaf rows with the length of their longest repeat."""
    stack = [_LcpInterval(0, 0, LEFT_DIVERSE)]
    previous_text = b""
    pending_leaves: list[tuple] = []
    for rank, suffix in enumerate(chain(suffixes, [_Suffix(b"")])):
        lcp = (
            _common_prefix_length(previous_text, suffix.text)
            if previous_text[:min_length] == suffix.text[:min_length]
            else 0
        )
        while stack[-1].length > lcp:
            interval = stack.pop()
            if stack[-1].length < lcp:
                stack.append(_LcpInterval(lcp, interval.first, interval.left))
            stack[-1].add(interval.occurrences, interval.left, interval.resumes)

            at_edge = interval.first == 0 or not suffix.text
            is_maximal = interval.occurrences > 1 and interval.left == LEFT_DIVERSE
            if is_maximal or at_edge:
                min_prefix_length = (
                    max(stack[-1].length + 1, min_length)
                    if at_edge
                    else interval.length
                )
                yield from _interval_rows(
                    interval, rank - 1, previous_text, min_prefix_length, at_edge
                )
            if is_maximal or (
                interval.occurrences > 1 and (interval.resumes or at_edge)
            ):
                while pending_leaves and pending_leaves[-1][0] >= interval.first:
                    yield (*pending_leaves.pop(), interval.length), None
        while pending_leaves and not lcp:
            yield (*pending_leaves.pop(), 0), None

        if stack[-1].length < len(suffix.text):
            stack.append(_LcpInterval(len(suffix.text), rank, suffix.left))
        stack[-1].add(len(suffix.positions), suffix.left, suffix.resumes)
        pending_leaves.append((rank, suffix.doc_id, suffix.row_key, suffix.positions))
        previous_text = suffix.text


def _interval_rows(
    interval: _LcpInterval,
    last: int,
    text: bytes,
    min_prefix_length: int,
    at_edge: bool,
) -> Iterator[tuple]:
    """Yield one row per prefix length, from ``min_prefix_length`` up to the interval's full common prefix."""
    for length in range(min_prefix_length, interval.length + 1):
        prefix_hash = hashlib.blake2b(
            text[:length], digest_size=_PREFIX_HASH_BYTES
        ).digest()
        right = text[length] if length < interval.length else LEFT_DIVERSE
        yield None, (
            prefix_hash,
            length,
            interval.first,
            last,
            interval.occurrences,
            interval.left,
            right,
            at_edge,
        )


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    one, other = one[:length], other[:length]
    if one == other:
        return length
    differing_bits = int.from_bytes(one, "big") ^ int.from_bytes(other, "big")
    return length - (differing_bits.bit_length() + 7) // 8


def _merge_partial_intervals(partial_intervals: DataFrame) -> DataFrame:
    """Merge partial intervals and keep the right-maximal repeats. A block emits at most one row per ``repeat_id``."""

    def is_diverse(side: str) -> Column:
        return ((F.max(side) == LEFT_DIVERSE) | (F.min(side) != F.max(side))).alias(
            f"{side}_diverse"
        )

    total_occurrences = F.sum("occurrences").alias("n_occurrences")
    merged = partial_intervals.groupBy("repeat_id").agg(
        total_occurrences, is_diverse("left"), is_diverse("right")
    )
    return merged.where("n_occurrences > 1 AND right_diverse")


def _remove_spans(text: Column, whole_characters: bool) -> Column:
    """Return a struct of the merged ``spans`` column and the bytes of ``text`` outside those spans."""

    def strip_spans(data: bytes, spans: list[list[int]]) -> bytes:
        segments = (data[gap] for gap in iter_gaps(spans, len(data)))
        return b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )

    @F.arrow_udf("spans array<struct<start: int, stop: int>>, kept binary")
    def cut_repeats(texts: pa.Array, repeat_spans: pa.Array) -> pa.Array:
        spans = merge_spans(repeat_spans)
        remaining_bytes = pa.array(
            map(strip_spans, (data.as_py() for data in texts), spans.lists()),
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [spans.to_span_column(), remaining_bytes], ["spans", "kept"]
        )

    return cut_repeats(text.cast("binary"), "spans")
