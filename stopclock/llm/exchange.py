"""Shuffle tens of millions of small records by key, packed into a compact binary format.

Each record has a key (``name``) and covers the half-open span from ``start`` to ``stop`` in a document. A rule
marks some records of each key as hits. It must be monotonic: seeing more records never clears a hit. The rule
runs map-side first, on each block of a task's records. Records resolved there are not shuffled by key, which
limits skew: a key found in a third of the corpus reaches its shard only about once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.batches import RaggedArray, find_run_starts, chunks
from stopclock.llm.skew import get_shuffle_partitions

RECORDS_PER_BLOCK = 1 << 20

HitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes records and their factorized keys, sets ``hit``, and returns a mask of those to shuffle by key. All others must be hits."""


def record_type(key_words: int, *document_fields: str) -> np.dtype:
    """Build a record dtype with a key of ``key_words`` 64-bit words and 64-bit fields identifying the document."""
    document_dtypes = [(field, "<i8") for field in document_fields]
    return np.dtype(
        [
            ("name", "<u8", (key_words,)),
            *document_dtypes,
            ("hit", "?"),
            ("length", "<u2"),
            ("start", "<i4"),
        ]
    )


def find_hit_spans(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    rule: HitRule,
    shards: int,
) -> DataFrame:
    """Return ``spans`` and the identifying fields, which must include ``row_key``, for each document with a hit."""
    document_fields = list(dtype.names[1:-3])

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _concat_into_blocks(map(extract_records, chunks(batches))):
            shuffle_by_key = rule(block, _factorize_names(block))
            # The remaining records are hits regardless of key, and compress far better with it zeroed.
            block["name"][~shuffle_by_key] = 0
            salted_key = block["row_key"] + TaskContext.get().partitionId()
            yield _pack_by_shard(
                block,
                np.where(
                    shuffle_by_key, block["name"][:, 0].astype(np.int64), salted_key
                )
                % shards,
            )

    def reduce_shard(shard: pa.Table) -> pa.Table:
        records = np.concatenate(
            [RaggedArray.of_bytes(part).values for part in shard["records"].chunks]
        ).view(dtype)
        rule(records, _factorize_names(records))
        return _merge_hits_into_spans(records[records["hit"]], document_fields)

    # Sort so that a retried task produces the same blocks regardless of input row order.
    packed = texts.sortWithinPartitions("row_key").mapInArrow(
        partition_records, "shard int, records binary"
    )
    schema = ", ".join(
        [*(f"{field} bigint" for field in document_fields), "start int", "stop int"]
    )
    # Hash partitioning would give some partitions several times as many shards as others.
    repartitioned = packed.repartitionById(
        get_shuffle_partitions(texts.sparkSession), "shard"
    )
    hits = repartitioned.groupBy("shard").applyInArrow(reduce_shard, schema)
    return hits.groupBy(*document_fields).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )


def _concat_into_blocks(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    block, size = [], 0
    for part in parts:
        block.append(part)
        size += len(part)
        if size >= RECORDS_PER_BLOCK:
            yield np.concatenate(block)
            block, size = [], 0
    if size:
        yield np.concatenate(block)


def _factorize_names(records: np.ndarray) -> np.ndarray:
    """Encode the record keys as integers from 0, in order of first occurrence."""
    keys = np.ascontiguousarray(records["name"])
    column = pa.Array.from_buffers(
        pa.binary(keys[0].nbytes), len(keys), [None, pa.py_buffer(keys)]
    )
    return column.dictionary_encode().indices.to_numpy()


def _pack_by_shard(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shards, kind="stable")
    run_starts = find_run_starts(shards[order])
    payloads = [
        part.tobytes() for part in np.split(records.take(order), run_starts[1:])
    ]
    return pa.record_batch(
        {"shard": shards[order[run_starts]].astype(np.int32), "records": payloads}
    )


def _merge_hits_into_spans(hits: np.ndarray, document_fields: list[str]) -> pa.Table:
    """Convert hits to spans, merging contiguous hits within each document."""
    hits = hits.take(
        np.lexsort([hits["start"], *(hits[field] for field in document_fields)])
    )
    lengths = hits["length"].astype(np.int64)
    run_starts = find_run_starts(
        hits["start"] - (np.cumsum(lengths) - lengths),
        *(hits[field] for field in document_fields),
    )
    stops = hits["start"][run_starts] + np.add.reduceat(lengths, run_starts).astype(
        np.int32
    )
    return pa.table(
        {
            **{field: hits[field][run_starts] for field in [*document_fields, "start"]},
            "stop": stops,
        }
    )
