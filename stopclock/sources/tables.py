"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stopclock.sources.schemas import INPUT_SCHEMAS, to_ddl

# Limits the work lost to a failed micro-batch when a stream has a large backlog.
MAX_BYTES_PER_BATCH = 64 * 1024**3

UNLIMITED_FILE_AGE = "36500000d"

_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_FILE_METADATA_EXPRS = (f"{_FILE_ID_EXPR} AS file_id", "_metadata.file_path AS file")


@dataclass(frozen=True)
class InputTable:
    """The Parquet files or folders of an input table, for jobs that need change detection.

    Every call lists the files again. Compute the fingerprint before reading, so that a file arriving
    in between is at worst processed twice.
    """

    spark: SparkSession
    name: str
    paths: Sequence[str]

    @classmethod
    def within(cls, spark: SparkSession, data_dir: str, name: str) -> InputTable:
        """Return the input table ``name`` under ``data_dir``."""
        return cls(spark, name, [f"{data_dir}/{name}.parquet"])

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(to_ddl(INPUT_SCHEMAS[self.name])).parquet(
            *self.paths
        )

    def files(self) -> DataFrame:
        """List each ``file`` without opening it, with a ``file_id`` hashed from its path, size and modification time."""
        return self.spark.read.load(list(self.paths), "binaryFile").selectExpr(
            *_FILE_METADATA_EXPRS
        )

    def read_by_file(self, file_ids: Collection[int] | None = None) -> DataFrame:
        """Read the table with ``file`` and ``file_id`` columns. If ``file_ids`` is given, only those files are opened."""
        df = self.read()
        if file_ids is not None:
            df = df.filter(
                f"{_FILE_ID_EXPR} IN ({', '.join(map(str, file_ids))})"
                if file_ids
                else "false"
            )
        return df.selectExpr("*", *_FILE_METADATA_EXPRS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return InputTable.within(spark, data_dir, name).read()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    Files are processed regardless of modification time, for example when an old archive is moved in. As a
    result, Spark never evicts entries from its seen-files map, which grows with the table's file count.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
    reader = reader.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # The file stream source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
