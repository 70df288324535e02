"""Write web pages to WARC archives and read potentially corrupt archives.

Tasks stream files through ``pyarrow.fs``, so any file system it supports can be used: a mounted
disk, HDFS or an object store. Only one record at a time needs to fit in memory.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.llm.batches import CHUNK_BYTES, ROWS_PER_BATCH, chunks, rows_to_batches
from stopclock.llm.columns import text_or_empty
from stopclock.llm.warc_records import (
    FileSegment,
    serialize_record,
    recover_records,
    sha1_base32,
)
from stopclock.operators.layout import repartition_by_keys
from stopclock.operators.lookup import LookupTable
from stopclock.sources.filesystem import get_file_system, to_hadoop_path
from stopclock.workspace import materialize

MAX_RECORD_BYTES = 1024**3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 1024**2
_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_READ_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
    "page-id",
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write options. Each record is a separate gzip member, or uncompressed if ``gzip_level`` is None."""

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc)
    min_revisit_bytes: int = 0
    max_file_bytes: int = 1024**3
    gzip_level: int | None = 1


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row, and return a file manifest.

    The manifest has ``path``, ``n_records`` and ``n_bytes``. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest id is written as a response record, and the others as
    revisit records without a payload. Null ids sort last, and ties are broken by a hash of the URL.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and a null id is omitted
    from the header. Invalid URI characters are percent-encoded. Duplicate rows are written with the
    same record type and id. Empty input produces no files, and other columns are ignored. Files are
    committed atomically, and a retried task only overwrites files from its own earlier attempts.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    keyed_pages = hashed_pages.withColumn(
        "name", F.md5(F.to_json(F.struct("page_id", "url", "sha1")))
    )
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "name")
    dedup_candidates = keyed_pages.where(
        F.length("payload") >= layout.min_revisit_bytes
    )
    payload_groups = dedup_candidates.groupBy("sha1").agg(
        F.min(sort_key)["name"].alias("original"), F.count("*").alias("pages")
    )
    originals = LookupTable.of_computed(
        payload_groups.where("pages > 1").drop("pages"), ["sha1"]
    )
    # Qualify the path: without a scheme, executors would write to their local disks.
    prefix = to_hadoop_path(
        pages.sparkSession, f"{output_dir}/pages-{uuid.uuid4().hex[:12]}"
    )
    qualified_prefix = (
        get_file_system(pages.sparkSession, prefix).makeQualified(prefix).toString()
    )
    write_partition = partial(_write_files, prefix=qualified_prefix, layout=layout)
    return materialize(
        originals.join(keyed_pages, "left").mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a directory."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(input_dir).select("path")


def read_archives(
    files: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files listed in ``path``, returning one row per valid record or quarantined byte range (gap).

    All rows have ``path``, ``offset`` and ``length``. Gaps additionally have only ``problem``, the first
    validation failure in the range. Records have ``record_type``, ``record_id``, ``refers_to_record``,
    ``url``, ``date``, ``page_id``, ``payload_digest`` (base32 SHA-1) and ``payload``. Files and gzip
    members may be of any size, but a record larger than ``max_record_bytes`` is reported as a gap. Null
    paths are skipped, duplicate paths are read once, and empty files produce no rows.
    """
    paths = repartition_by_keys(files.select("path").dropna(), "path").distinct()
    segments = paths.mapInArrow(
        partial(_read_files, max_record_bytes=max_record_bytes),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    return segments.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def index_archives(
    files: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return the rows of :func:`read_archives` with revisits resolved and ``payload_bytes`` replacing ``payload``.

    A revisit gets its payload size from the response it references, and that response's page id in
    ``refers_to``. Both are null if the response is missing.
    """
    segments = read_archives(files, max_record_bytes)
    index = materialize(
        segments.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    revisits = index.where(_is_revisit())
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = index.where(~_is_revisit()).join(
        referenced_ids, "record_id", "left_semi"
    )
    originals_by_id = originals.groupBy(
        F.col("record_id").alias("refers_to_record")
    ).agg(
        F.min("payload_bytes").alias("payload_bytes"),
        F.min("page_id").alias("refers_to"),
    )
    resolved_revisits = LookupTable.of_computed(
        originals_by_id, ["refers_to_record"]
    ).join(revisits.drop("payload_bytes"), "left")
    return index.where(~_is_revisit()).unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _is_revisit() -> Column:
    return F.col("record_type").eqNullSafe("revisit")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path (a URI without percent-encoding) to a PyArrow file system and a path within it."""
    if not re.match(r"[A-Za-z][\w+.-]*:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _serialize_page(page: dict, layout: ArchiveLayout) -> bytes:
    is_revisit = page["original"] not in (None, page["name"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["name"]),
        "WARC-Date": f"{layout.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    payload = page["payload"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record = serialize_record(
        fields, http_header if is_revisit else http_header + payload
    )
    return (
        record
        if layout.gzip_level is None
        else gzip.compress(record, layout.gzip_level, mtime=0)
    )


def _format_record_id(record_hash: str) -> str:
    return f"<{uuid.UUID(record_hash, version=3).urn}>"


def _write_files(
    batches: Iterator[pa.RecordBatch], prefix: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page(page, layout)
        for chunk in chunks(batches, "payload")
        for page in chunk.to_pylist()
    )
    task_context = TaskContext.get()
    manifest_rows = []
    extension = "warc" if layout.gzip_level is None else "warc.gz"
    record = next(records, None)
    while record:
        path = f"{prefix}-{task_context.partitionId():05}-{len(manifest_rows):03}.{extension}"
        filesystem, final_path = _resolve_filesystem(path)
        directory, _, filename = final_path.rpartition("/")
        temp_path = f"{directory}/_{filename}.attempt-{task_context.taskAttemptId()}"
        filesystem.create_dir(directory)
        n_records = n_bytes = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            while record and (
                not n_records or n_bytes + len(record) <= layout.max_file_bytes
            ):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
                record = next(records, None)
        filesystem.move(temp_path, final_path)
        manifest_rows.append((path, n_records, n_bytes))
    return rows_to_batches(iter(manifest_rows), _MANIFEST_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, resolved_path = _resolve_filesystem(path)
        with io.BufferedReader(
            filesystem.open_input_file(resolved_path), _BUFFER_BYTES
        ) as file:
            for segment in recover_records(file, max_record_bytes):
                rows.append(
                    (
                        path,
                        segment.offset,
                        segment.length,
                        segment.problem,
                        *_extract_record_columns(segment),
                    )
                )
                buffered_bytes += len(segment.record.payload) if segment.record else 0
                if buffered_bytes >= CHUNK_BYTES or len(rows) >= ROWS_PER_BATCH:
                    yield from rows_to_batches(iter(rows), _SEGMENT_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield from rows_to_batches(iter(rows), _SEGMENT_SCHEMA)


def _extract_record_columns(segment: FileSegment) -> tuple:
    if not segment.record:
        return (None,) * (len(_READ_FIELDS) + 2)
    fields, payload = segment.record
    if fields["warc-type"] != "revisit":
        return *map(fields.get, _READ_FIELDS), sha1_base32(payload), payload
    digest_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    return *map(fields.get, _READ_FIELDS), digest_match and digest_match[1], None
