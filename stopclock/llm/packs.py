"""Shuffle many small records as compressed Parquet blobs (packs), a third of the size of the equivalent rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from stopclock.llm.batches import find_run_starts
from stopclock.llm.skew import get_shuffle_partitions

# Maximum number of packs per block, so that packs stay large regardless of the shard count.
FAN_OUT = 256

_PACK_SCHEMA = "address bigint, pack binary"


def pack_records(records: pa.Table) -> bytes:
    """Serialize a table to compressed Parquet, sorting by its binary columns so shared prefixes are stored once."""
    binary_columns = [
        field.name
        for field in records.schema
        if field.type in (pa.binary(), pa.large_binary())
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        (
            records.sort_by([(name, "ascending") for name in binary_columns])
            if binary_columns
            else records
        ),
        sink,
        compression="zstd",
        compression_level=4,
        use_dictionary=[
            name for name in records.column_names if name not in binary_columns
        ],
        column_encoding=dict.fromkeys(binary_columns, "DELTA_BYTE_ARRAY"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack_records(packs: Iterable[bytes]) -> pa.Table:
    """Deserialize one or more packs into a single table."""
    return pa.concat_tables(
        pq.ParquetFile(pa.BufferReader(pack)).read(use_threads=False) for pack in packs
    )


def map_reduce_by_shard(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    reduce_fn: Callable[[pa.Table], pa.Table],
    shards: int,
    schema: str,
) -> DataFrame:
    """Map ``df`` to blocks of records with ``map_fn``, shuffle them by shard and apply ``reduce_fn`` to each shard.

    Each record must have a ``shard`` in ``[0, shards)``. Each shuffle narrows a record's shard range by
    a factor of :data:`FAN_OUT`, so 256 shards need one shuffle and 16 million need three. ``map_fn``
    must be deterministic for a given partition so that task retries are safe.
    """
    span = 1
    while span * FAN_OUT < shards:
        span *= FAN_OUT

    def map_and_pack(
        batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(map_fn(batches)):
            yield from _pack_by_address(
                block, span, hash((TaskContext.get().partitionId(), block_index))
            ).to_batches()

    def make_repacker(span: int) -> Callable[[pa.Table], pa.Table]:
        return lambda packs: _pack_by_address(
            _unpack_table(packs), span, packs["address"][0].as_py()
        )

    packs_df = df.mapInArrow(partial(map_and_pack, span=span), _PACK_SCHEMA)
    while span := span // FAN_OUT:
        packs_df = _group_by_address(packs_df).applyInArrow(
            make_repacker(span), _PACK_SCHEMA
        )
    return _group_by_address(packs_df).applyInArrow(
        lambda packs: reduce_fn(_unpack_table(packs)), schema
    )


def _pack_by_address(records: pa.Table, span: int, salt: int) -> pa.Table:
    """Build one pack per range of ``span`` shards. ``salt`` picks the address within the range to spread the load."""
    range_ids = records["shard"].to_numpy().astype(np.int64) // span
    order = np.argsort((range_ids % FAN_OUT).astype(np.uint16), kind="stable")
    records, starts = records.take(order), find_run_starts(range_ids[order])
    packs = [
        pack_records(records[start:stop])
        for start, stop in pairwise([*starts, len(order)])
    ]
    return pa.table(
        {
            "address": range_ids[order[starts]] * span + salt % span,
            "pack": pa.array(packs, pa.binary()),
        }
    )


def _unpack_table(packs: pa.Table) -> pa.Table:
    return unpack_records(packs["pack"].to_pylist()).combine_chunks()


def _group_by_address(packs_df: DataFrame) -> GroupedData:
    # Assign partition ids explicitly: hash partitioning would give some several times as many addresses as others.
    num_partitions = get_shuffle_partitions(packs_df.sparkSession)
    assigned_df = packs_df.withColumn(
        "place", (packs_df.address % num_partitions).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "place").groupBy(
        "place", "address"
    )
