"""Serialize and parse WARC records (ISO 28500), and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 1024**2
READ_CHUNK_BYTES = 16 * 1024

# zlib discards the output of a call that hits corrupt data, so corrupt members are decompressed in small chunks.
_SMALL_CHUNK_BYTES = 256

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.DOTALL)
_NON_REPEATABLE_FIELDS = ("warc-type", "warc-record-id", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when validation fails. The message names the check; data before offset ``salvaged_to`` was already recovered."""

    def __init__(self, problem: str, salvaged_to: int = 0) -> None:
        super().__init__(problem)
        self.salvaged_to = salvaged_to


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its payload (the block without any HTTP header)."""

    fields: dict[str, str]
    payload: bytes


class FileSegment(NamedTuple):
    """A byte range of a file: either a valid record, or an unreadable gap with its first validation error."""

    offset: int
    length: int
    record: WarcRecord | None
    problem: str | None


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest commonly used in WARC files, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block's length and digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def recover_records(file: BinaryIO, max_record_bytes: int) -> Iterator[FileSegment]:
    """Yield records and gaps covering every byte of a file of gzip members, uncompressed records or both.

    After a validation failure, parsing resumes at the next gzip header or version line that passes
    all checks. The same applies within a gzip member, which may be of any size; its records and gaps
    report the member's offset and length. A truncated or corrupt member is reported as a gap. If it
    contained multiple records, those verified by their own digests are yielded before the gap, with
    a length of 0.
    """
    size = file.seek(0, io.SEEK_END)
    return _scan_segments(
        file, partial(_read_segments_at, size=size, limit=max_record_bytes)
    )


def _scan_segments(
    source: BinaryIO, read_segments: Callable[[BinaryIO, int], Iterator[FileSegment]]
) -> Iterator[FileSegment]:
    offset, gap = 0, None
    while _peek(source, offset, 1):
        try:
            for segment in read_segments(source, offset):
                if gap:
                    yield gap._replace(length=segment.offset - gap.offset)
                offset, gap = segment.offset + segment.length, None
                yield segment
        except CorruptRecordError as error:
            gap = gap or FileSegment(offset, 0, None, str(error))
            offset = _find_next_record_start(source, max(offset + 1, error.salvaged_to))
    if gap:
        yield gap._replace(length=offset - gap.offset)


def _peek(source: BinaryIO, offset: int, n_bytes: int) -> bytes:
    """Read bytes at ``offset`` and leave the source positioned there. Earlier data must not be read again."""
    if isinstance(source, _GzipMemberReader):
        source.forget_before(offset)
    source.seek(offset)
    data = source.read(n_bytes)
    source.seek(offset)
    return data


def _find_next_record_start(file: BinaryIO, offset: int) -> int:
    while True:
        data = _peek(file, offset, READ_CHUNK_BYTES + _VERSION_BYTES)
        if match := _RECORD_START_PATTERN.search(data):
            return offset + match.start()
        if len(data) <= READ_CHUNK_BYTES:
            return offset + len(data)
        offset += READ_CHUNK_BYTES


def _read_segments_at(
    file: BinaryIO, offset: int, size: int, limit: int
) -> Iterator[FileSegment]:
    """Read the uncompressed record, or the contents of the gzip member, at ``offset``."""
    if _peek(file, offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_plain_record_at(file, offset, size, limit)
    read_records = partial(_read_plain_record_at, size=sys.maxsize, limit=limit)
    probe = _GzipMemberReader(file, offset)
    # A member's length and validity are only known once it is fully read, so large members are decompressed twice.
    head = probe.read(MAX_HEADER_BYTES)
    probe.forget_before(sys.maxsize)
    if probe.problem:
        return _recover_verified_records(
            file,
            offset,
            _scan_segments(
                _GzipMemberReader(file, offset, _SMALL_CHUNK_BYTES), read_records
            ),
            probe.problem,
        )
    if not head:
        raise CorruptRecordError("no_version_line")
    content = (
        io.BytesIO(head)
        if len(head) < MAX_HEADER_BYTES
        else _GzipMemberReader(file, offset)
    )
    return (
        segment._replace(offset=offset, length=probe.consumed - offset)
        for segment in _scan_segments(content, read_records)
    )


def _read_plain_record_at(
    source: BinaryIO, offset: int, size: int, limit: int
) -> Iterator[FileSegment]:
    record = _read_record(source, size, limit)
    yield FileSegment(offset, source.tell() - offset, record, None)


def _recover_verified_records(
    file: BinaryIO, offset: int, segments: Iterator[FileSegment], problem: str
) -> Iterator[FileSegment]:
    """Yield the digest-verified records of a corrupt multi-record member, then raise :class:`CorruptRecordError`."""
    first_segments = list(islice(segments, 3))
    recovery_reader = _GzipMemberReader(file, offset)
    if sum(segment.problem != "no_version_line" for segment in first_segments) > 1:
        for segment in chain(first_segments, segments):
            if segment.record and _has_supported_digest(segment.record.fields):
                recovery_reader.forget_before(segment.offset + 1)
                yield segment._replace(offset=offset, length=0)
    raise CorruptRecordError(problem, recovery_reader.consumed)


def _has_supported_digest(fields: Mapping[str, str]) -> bool:
    payload_digest = (
        fields.get("warc-payload-digest", "")
        if fields["warc-type"] != "revisit"
        else ""
    )
    return (
        fields.get("warc-block-digest", payload_digest).lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


class _GzipMemberReader:
    """File-like reader for the gzip member at an offset. It reaches EOF when decompression ends or fails.

    ``consumed`` is the offset reached in the compressed file, and ``problem`` is the error, if any, that
    stopped decompression early.
    """

    def __init__(
        self, file: BinaryIO, offset: int, step: int = READ_CHUNK_BYTES
    ) -> None:
        self.consumed, self.problem = offset, None
        self._file = file
        self._step = step
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._held = bytearray()
        self._held_from = 0
        self._position = 0

    def tell(self) -> int:
        return self._position

    def seek(self, position: int) -> None:
        self._position = position

    def read(self, n_bytes: int) -> bytes:
        start = self._position - self._held_from
        while len(self._held) < start + n_bytes and self._unpack(self._step):
            pass
        data = bytes(self._held[start : start + n_bytes])
        self._position += len(data)
        return data

    def readline(self, max_bytes: int) -> bytes:
        start = self._position - self._held_from
        while (end := self._held.find(b"\n", start)) < 0 and len(
            self._held
        ) < start + max_bytes:
            if not self._unpack(self._step):
                break
        return self.read(max_bytes if end < 0 else min(max_bytes, end + 1 - start))

    def forget_before(self, position: int) -> None:
        """Decompress up to ``position`` and discard all buffered data before it."""
        while True:
            n_discarded = min(position - self._held_from, len(self._held))
            del self._held[:n_discarded]
            self._held_from += n_discarded
            if self._held_from == position or not self._unpack(
                min(self._step, position - self._held_from)
            ):
                return

    def _unpack(self, max_bytes: int) -> bool:
        if self._inflater.eof or self.problem:
            return False
        self._file.seek(self.consumed)
        compressed = self._file.read(self._step)
        try:
            decompressed = self._inflater.decompress(compressed, max_bytes)
        except zlib.error:
            self.problem = "bad_gzip_member"
            return False
        self._held += decompressed
        self.consumed += len(compressed) - len(
            self._inflater.unused_data or self._inflater.unconsumed_tail
        )
        if not compressed and not decompressed:
            self.problem = "truncated"
        return True


def _read_record(source: BinaryIO, size: int, limit: int) -> WarcRecord:
    if not _VERSION_LINE_PATTERN.fullmatch(source.read(_VERSION_BYTES)):
        raise CorruptRecordError("no_version_line")
    fields = _read_fields(source)
    if not all(map(fields.get, _NON_REPEATABLE_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    length = int(fields["content-length"])
    if length > limit:
        raise CorruptRecordError("oversized")

    # Check the record terminator first to avoid loading a large block when Content-Length is wrong.
    block_start = source.tell()
    source.seek(min(block_start + length, size))
    if (terminator := source.read(len(_BLANK_LINE))) != _BLANK_LINE:
        raise CorruptRecordError(
            "truncated" if len(terminator) < len(_BLANK_LINE) else "bad_length"
        )
    source.seek(block_start)
    block = source.read(length + len(_BLANK_LINE))[:length]
    _verify_digest(fields.get("warc-block-digest"), block, "bad_block_digest")

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if fields["warc-type"] != "revisit" and "warc-block-digest" not in fields:
        _verify_digest(fields.get("warc-payload-digest"), payload, "bad_payload_digest")
    return WarcRecord(fields, payload)


def _read_fields(source: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := source.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not line.endswith(b"\n") and remaining_bytes:
            raise CorruptRecordError("truncated")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip()
        elif field_match := _FIELD_PATTERN.fullmatch(text):
            name = field_match[1].lower()
            if name in fields and name in _NON_REPEATABLE_FIELDS:
                raise CorruptRecordError("bad_header")
            fields[name] = field_match[2].strip()
        else:
            raise CorruptRecordError("bad_header")
    return fields


def _verify_digest(digest_header: str | None, data: bytes, problem: str) -> None:
    """Verify ``data`` against an ``algorithm:value`` digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise CorruptRecordError(problem)
