"""Writer for bzip2-compressed CSV files.

Spark's CSV writer sorts each task's rows by partition and compresses them with Hadoop's Java codec, which is
slow on highly repetitive text such as departures. Here Spark formats the CSV lines, each task compresses them
with the native bzip2 library, and Spark writes the compressed part files. Input rows are never sorted or shuffled.
"""

from __future__ import annotations

import bz2
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.csv_text import format_csv_field
from stopclock.sources.filesystem import Folder

# Spark's text writer copies bytes verbatim but appends a separator to each value, so use an empty bzip2 stream as the separator.
CONCATENATED_STREAM_OPTIONS = {
    "lineSep": bz2.compress(b"").decode("latin-1"),
    "encoding": "ISO-8859-1",
    "compression": "none",
}

# Uncompressed bytes a task buffers before flushing its largest partition. This also roughly bounds the size of a part.
MAX_WAITING_BYTES = 32 * 1024**2

# 200 kB blocks fit in the CPU cache. They decompress twice as fast as the largest block size, for about 14% more bytes.
_BLOCK_SIZE = 2


def write_bzip2_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), header: bool = True
) -> None:
    """Write string, numeric and date columns to partitioned ``part-*.csv.bz2`` files in the new directory ``path``.

    Nulls are written as empty fields and empty strings as ``""``. With ``header``, each file starts with a header row.
    """
    column_types = {
        name: sql_type for name, sql_type in df.dtypes if name not in partition_by
    }
    fields = (
        (
            format_csv_field(F.col(name))
            if column_types[name] == "string"
            else F.col(name).cast("string")
        )
        for name in column_types
    )
    line = F.concat(
        F.array_join(F.array(*fields), ",", null_replacement=""), F.lit("\n")
    )
    # The constant column provides a grouping key when there are no partition columns.
    lines = df.select(
        *partition_by, F.lit(True).alias("_all"), line.cast("binary").alias("_content")
    )
    header_line = f"{','.join(column_types)}\n".encode() if header else b""
    parts = lines.mapInArrow(
        _make_compressor(lines.columns[:-1], header_line), lines.schema
    )
    writer = parts.select(
        *partition_by, F.col("_content").cast("string")
    ).write.partitionBy(*partition_by)
    writer.save(path, "text", maxRecordsPerFile=1, **CONCATENATED_STREAM_OPTIONS)

    # Rename the part files, because readers infer the codec from the file extension.
    folder = Folder(df.sparkSession, path)
    for part in folder.matching("*/" * len(partition_by) + "part-*.txt"):
        folder.move(part, folder, f"{part.removesuffix('.txt')}.csv.bz2")


def _make_compressor(
    keys: list[str], header_line: bytes
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that compresses lines into parts. It is a closure, so executors do not need this package."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[tuple, bytearray] = defaultdict(lambda: bytearray(header_line))

        def flush_largest_buffer(schema: pa.Schema) -> pa.RecordBatch:
            partition = max(buffers, key=lambda key: len(buffers[key]))
            values = *partition, bz2.compress(buffers.pop(partition), _BLOCK_SIZE)
            return pa.record_batch([[value] for value in values], schema=schema)

        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([("_content", "list")])
            )
            chunks = pc.binary_join(
                grouped["_content_list"], pa.scalar(b"", batch["_content"].type)
            )
            for *partition, chunk in zip(
                *(grouped[key].to_pylist() for key in keys), chunks.to_pylist()
            ):
                buffers[tuple(partition)] += chunk
            while sum(map(len, buffers.values())) > MAX_WAITING_BYTES:
                yield flush_largest_buffer(batch.schema)
        while buffers:
            yield flush_largest_buffer(batch.schema)

    return compress_batches
