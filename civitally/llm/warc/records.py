"""Encode and parse WARC records (ISO 28500), recovering valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_BOUNDARY = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_LINE_BREAKS = re.compile(rb"[\r\n]*")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date"}
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record and its byte range in the file, or that of its enclosing gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest commonly used in WARC headers, with no algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete record, adding the block digest and content length to the headers."""
    fields = {**headers, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines after the first line into a dict keyed by lowercase name."""
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def content_length(fields: Mapping[str, str]) -> int | None:
    """Return the Content-Length value, or None if it is missing or malformed."""
    raw_length = fields.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None


def recover_records(
    data: bytes, max_member_bytes: int = 1 << 30
) -> Iterator[Record | Gap]:
    """Yield an archive's valid records and the gaps between them, in file order.

    Records may be uncompressed or in gzip members. A record must have the required headers and
    match its declared length and block digest. A member must pass its checksum and decompress to at
    most ``max_member_bytes``. After a failure, the reader resynchronizes by trying each subsequent
    gzip signature and version line. Corruption inside a valid member is reported as a gap spanning
    the whole member.
    """
    position, gap = 0, None
    while position < len(data):
        try:
            entries, end = _read_at(data, position, max_member_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(position, 0, str(error))
            boundary = _BOUNDARY.search(data, position + 1)
            position = boundary.start() if boundary else len(data)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position = _LINE_BREAKS.match(data, end).end()
        gap = None
    if gap:
        yield gap._replace(length=len(data) - gap.offset)


def _read_at(
    data: bytes, start: int, max_member_bytes: int
) -> tuple[list[Record | Gap], int]:
    if not data.startswith(_GZIP_MAGIC, start):
        record = _read_plain(data, start)
        return [record], start + record.length
    content, end = _inflate(data, start, max_member_bytes)
    entries = [
        entry._replace(offset=start, length=end - start)
        for entry in recover_records(content, 0)
    ]
    if entries and not any(isinstance(entry, Record) for entry in entries):
        raise _CorruptRecordError(entries[0].reason)
    return entries, end


def _inflate(data: bytes, position: int, byte_budget: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = []
    while not decompressor.eof:
        compressed = data[position : position + _INFLATE_BYTES]
        if not compressed:
            raise _CorruptRecordError("truncated gzip member")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position += len(compressed)
        byte_budget -= len(chunks[-1])
        if byte_budget < 0:
            raise _CorruptRecordError("oversized gzip member")
    return b"".join(chunks), position - len(decompressor.unused_data)


def _read_plain(data: bytes, start: int) -> Record:
    if not _VERSION_LINE.match(data, start):
        raise _CorruptRecordError("no version line")
    header_end = data.find(BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    # A truncated header merges with the next record's header, so WARC-Type is repeated.
    if header_end < 0 or data[start:header_end].lower().count(b"\r\nwarc-type:") > 1:
        raise _CorruptRecordError("unfinished header")
    headers = parse_fields(data[start:header_end])
    length = content_length(headers)
    if length is None or not _REQUIRED_HEADERS <= headers.keys():
        raise _CorruptRecordError("bad header")
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + length
    if not data.startswith(BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong length")
    block = data[block_start:block_end]
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong digest")
    return Record(start, block_end + len(BLANK_LINE) - start, headers, block)


def _digest_matches(labelled_digest: str, block: bytes) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in (digest.hex(), base32_digest)
