"""Serialize and validate WARC records (ISO 28500), and recover them from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from gamegraph.llm.byte_stream import ByteStream

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_BITS = 31
_VERSION_LINE = rb"WARC/\d\.\d{1,2}\r\n"
_RECORD_START = re.compile(_VERSION_LINE)
_MEMBER_OR_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_HEADER = re.compile(_VERSION_LINE + b"(?:" + _FIELD.pattern + b")*")
_HEADER_CONTINUATION = re.compile(rb"\r\n[ \t]+")
_REQUIRED_FIELDS = frozenset(
    ("warc-type", "warc-record-id", "warc-date", "content-length")
)
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_STEP, _HEADER_STEP = 2**14, 2**10


class Record(NamedTuple):
    """A validated record. The byte range covers the record itself, or its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, without the HTTP header if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A corrupt byte range in an archive, with the validation error raised at its start."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_digest(data: bytes) -> str:
    """Return the digest header value (base32-encoded SHA-1) for ``data``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers that are None and adding the block digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def recover_records(
    data: bytes | ByteStream, start_pattern: re.Pattern = _MEMBER_OR_RECORD_START
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, in order.

    After a validation failure, scanning resumes at the next byte because a corrupt length can't be
    trusted. A gap ends at the first gzip member or version line that starts a valid record. For a
    stream, only the member or record being validated is buffered.
    """
    stream = data if isinstance(data, ByteStream) else ByteStream([data], len(data))
    position, pending_gap = 0, None
    while stream.read(position, 1):
        stream.release(position)
        try:
            parsed = _read_record_or_member(stream, position, start_pattern)
        except _CorruptRecordError as error:
            pending_gap = pending_gap or Gap(position, position, str(error))
            position = stream.skip_to(start_pattern, position + 1)
            continue
        if pending_gap:
            yield pending_gap._replace(end=position)
        pending_gap, (position, items) = None, parsed
        yield from items
    if pending_gap:
        yield pending_gap._replace(end=position)


def _read_record_or_member(
    stream: ByteStream, start: int, start_pattern: re.Pattern
) -> tuple[int, list[Record | Gap]]:
    """Read the record or gzip member at ``start`` and return its end offset and contents."""
    prefix = stream.read(start, _HEADER_STEP)
    if not start_pattern.match(prefix):
        raise _CorruptRecordError("no record starts here")
    if not prefix.startswith(_GZIP_MAGIC):
        record = _parse_record(stream, start)
        return record.end, [record]
    content, end = _decompress_member(stream, start)
    items = [
        item._replace(start=start, end=end)
        for item in recover_records(content, _RECORD_START)
    ]
    if len(items) == 1 and isinstance(items[0], Gap):
        raise _CorruptRecordError(items[0].reason)
    return end, items


def _decompress_member(stream: ByteStream, start: int) -> tuple[ByteStream, int]:
    decompressor = zlib.decompressobj(_GZIP_BITS)
    parts = []
    end = start
    while not decompressor.eof:
        chunk = stream.read(end, _INFLATE_STEP)
        if not chunk:
            raise _CorruptRecordError("gzip member is cut off")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("gzip member is corrupt") from None
        end += len(chunk)
    return ByteStream(parts, sum(map(len, parts))), end - len(decompressor.unused_data)


def _parse_record(stream: ByteStream, start: int) -> Record:
    raw_header = _read_header_lines(stream, start)
    headers = _fields(raw_header)
    header_end = start + len(raw_header)
    is_complete = (
        stream.read(header_end, 2) == b"\r\n" and _REQUIRED_FIELDS <= headers.keys()
    )
    if not (is_complete and re.fullmatch("[0-9]{1,18}", headers["content-length"])):
        raise _CorruptRecordError("header is malformed")
    length = int(headers["content-length"])
    block_end = header_end + 2 + length
    if (
        block_end > stream.size
        or stream.read(block_end, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise _CorruptRecordError("block doesn't have its stated length")
    block = stream.read(header_end + 2, length)
    if not _is_digest_valid(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block doesn't match its digest")
    return Record(start, block_end + len(_BLANK_LINE), headers, block)


def _read_header_lines(stream: ByteStream, start: int) -> bytes:
    """Read the version line and header fields, up to the first full line that is not a field."""
    read_size = _HEADER_STEP
    while True:
        buffer = stream.read(start, read_size)
        raw_header = _HEADER.match(buffer)[0]
        if len(buffer) < read_size or b"\n" in buffer[len(raw_header) :]:
            return raw_header
        read_size *= 2


def _fields(raw_header: bytes) -> dict[str, str]:
    fields = {}
    for raw_name, raw_value in _FIELD.findall(raw_header):
        name = raw_name.decode().lower()
        # A header truncated mid-value runs into the next record's, duplicating required fields.
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("header is malformed")
        value = (
            _HEADER_CONTINUATION.sub(b" ", raw_value).strip().decode(errors="replace")
        )
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _is_digest_valid(digest_header: str, block: bytes) -> bool:
    """Return whether the block matches its digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected_digest = digest_header.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected_digest.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
