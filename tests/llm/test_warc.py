"""Tests for WARC round trips and record recovery from synthetically corrupted files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stopclock.llm import warc
from stopclock.llm.warc_records import (
    READ_CHUNK_BYTES,
    serialize_record,
    recover_records,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text, table

SMALL_UNCOMPRESSED_LAYOUT = warc.ArchiveLayout(
    min_revisit_bytes=4, max_file_bytes=900, gzip_level=None
)
PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "pack", [bytes, gzip.compress], ids=["plain", "gzip"]
)


def record(payload: bytes) -> bytes:
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:made-up>"}, payload
    )


def salvaged(data: bytes, limit: int = 10_000) -> list[bytes | str]:
    """Return each segment's payload or error code, asserting that the segments cover the whole file."""
    segments = list(recover_records(io.BytesIO(data), limit))
    byte_ranges = sorted(
        {(segment.offset, segment.offset + segment.length) for segment in segments}
    )
    assert [0, *(stop for _, stop in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]
    return [segment.problem or segment.record.payload for segment in segments]


def make_pages(spark, rows):
    pages_df = table(spark, rows, page_id="int64", url="string", html="string")
    return pages_df.withColumns(
        dict.fromkeys(["payload", "sha1", "name", "original"], F.lit(1))
    )


@PARAMETRIZE_COMPRESSION
def test_truncation_or_byte_corruption_does_not_affect_adjacent_records(pack):
    first, middle, last = (
        pack(record(payload)) for payload in (b"first", b"middle", b"last")
    )
    for offset in range(1, len(middle) - 1):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        for corrupted in (middle[:offset], flipped):
            before, between, after = salvaged(first + corrupted + last)
            assert (before, after) == (b"first", b"last") and (
                between == b"middle" or isinstance(between, str)
            )


@PARAMETRIZE_COMPRESSION
def test_gap_reports_first_failed_check(pack):
    valid_record = record(b"sound")
    corrupt_records = {
        "no_version_line": b"junk " * 100,
        "bad_header": valid_record.replace(b"WARC-Type:", b"WARC-Type "),
        "bad_length": valid_record.replace(b"Length: 5", b"Length: 4"),
        "bad_block_digest": valid_record.replace(b"sound", b"found"),
        "oversized": record(bytes(10_001)),
    }
    data = (
        b"".join(
            pack(corrupted) + pack(valid_record)
            for corrupted in corrupt_records.values()
        )
        + pack(valid_record)[:-3]
    )
    assert salvaged(data) == [
        *(item for error in corrupt_records for item in (error, b"sound")),
        "truncated",
    ]


def test_recovers_record_across_read_chunk_boundary():
    for length in range(READ_CHUNK_BYTES - 12, READ_CHUNK_BYTES + 14):
        assert salvaged(bytes(length) + record(b"x")) == ["no_version_line", b"x"]


def test_valid_files_of_any_layout_have_no_gaps():
    nested_record = record(record(b"inner") + gzip.compress(record(b"inner")))
    folded_header_record = record(b"x").replace(
        b"WARC-Type:", b"Note: a\r\n b\r\nwarc-type:"
    )
    assert salvaged(b"") == []
    assert salvaged(
        folded_header_record + gzip.compress(record(b"a") + record(b""))
    ) == [b"x", b"a", b""]
    assert len(salvaged(nested_record)) == 1


def test_single_gzip_stream_is_read_with_bounded_memory():
    payloads = [b"%d" % i * 1000 for i in range(8000)]
    compressed = gzip.compress(
        b"junk".join(
            b"".join(map(record, batch)) for batch in (payloads[:99], payloads[99:])
        ),
        1,
    )
    assert salvaged(compressed) == [*payloads[:99], "no_version_line", *payloads[99:]]
    tracemalloc.start()
    count = sum(1 for _ in recover_records(io.BytesIO(compressed), 10_000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 8001 and peak_bytes < sum(map(len, payloads)) / 5


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_stream_yields_each_digest_verified_record_once(level):
    payloads = [generate_text(seed, 60).encode() for seed in range(200)]
    record_without_digest = record(b"unchecked").replace(b"WARC-Block-Digest", b"Note")
    truncated = gzip.compress(
        record_without_digest + b"".join(map(record, payloads)), level
    )[:-20]
    assert salvaged(truncated) == [*payloads[:-1], "truncated"]
    *before, gap, after = salvaged(truncated + gzip.compress(record(b"after")))
    assert (before, after) == (payloads[:-1], b"after") and isinstance(gap, str)


@pytest.mark.parametrize("layout", [warc.ArchiveLayout(), SMALL_UNCOMPRESSED_LAYOUT])
def test_pages_round_trip_with_revisits_resolved(spark, tmp_path, layout):
    html_by_id = dict.fromkeys([7, 3, 9, None], "sämé")
    html_by_id |= {
        1: None,
        2: "",
        4: "\r\n\r\nWARC/1.1\r\n",
        5: generate_text(1, 400_000),
    }
    url = "http://a.example/ä\r\nWARC-Type: x"
    rows = [
        (page_id, None if page_id == 1 else url, html)
        for page_id, html in html_by_id.items()
    ]
    files_df = warc.write_archives(
        make_pages(spark, [*rows, rows[1]]), f"file:{tmp_path}/new 100%", layout
    )

    original_ids = {7: 3, 9: 3, None: 3, 2: None if layout.min_revisit_bytes else 1}
    expected = []
    for page_id, _, html in [*rows, rows[1]]:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    index_df = warc.index_archives(files_df)
    assert_same_rows(
        index_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )
    assert files_df.filter(
        f"n_records > 1 AND n_bytes > {layout.max_file_bytes}"
    ).isEmpty()


def test_corrupted_archive_reports_gap_and_recovers_later_records(spark, tmp_path):
    pages_df = make_pages(
        spark, [(1, "u", "lost"), (2, "u", "kept"), (3, "u", "lost")]
    ).coalesce(1)
    scheme, _, local_path = (
        warc.write_archives(pages_df, str(tmp_path)).first().path.partition(":")
    )
    archive = Path(local_path)
    assert scheme == "file", "tasks have to be told which storage is meant"
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 3
    archive.write_bytes(archive.read_bytes()[:40] + archive.read_bytes()[60:])

    gap, recovered, revisit = (
        warc.index_archives(warc.list_archives(spark, str(tmp_path)))
        .orderBy("offset")
        .collect()
    )
    assert gap.problem and (gap.offset, gap.length) == (0, recovered.offset)
    assert (
        recovered.page_id,
        revisit.record_type,
        revisit.refers_to,
        revisit.payload_bytes,
    ) == (2, "revisit", None, None)


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert warc.index_archives(
        warc.write_archives(make_pages(spark, []), str(tmp_path))
    ).isEmpty()
