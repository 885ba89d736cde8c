"""Encode WARC records (ISO 28500) and parse archives with corruption recovery.

Archives and the contents of their gzip members are streamed, so only one record at a time has to
fit in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple, Protocol

#: Record size limit. Spark cannot hold a 2 GB value.
MAX_RECORD_BYTES = 2**30
#: Maximum number of bytes copied from a corrupt range. Its full length is still reported.
MAX_QUARANTINED_BYTES = 2**24

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_MEMBER_PATTERN = re.compile(_GZIP_MAGIC)
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_PATTERN.pattern)
_HEADER_LINE_PATTERN = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_BLANK_LINE = b"\r\n\r\n"
_HEADER_READ_BYTES = 2**10
_CHUNK_BYTES = 2**14
# Members with more content than this are decompressed twice: to find the end, then to parse them.
_SMALL_MEMBER_BYTES = 2**22


class ByteSource(Protocol):
    """A sliceable source of bytes. Slices that extend past the end are truncated."""

    def __getitem__(self, span: slice, /) -> bytes: ...


class ArchiveEntry(NamedTuple):
    """A record, or a corrupt range if ``damage`` is set, with its byte range in the archive."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting None-valued headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", "".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def extract_payload(entry: ArchiveEntry) -> bytes:
    """Return a record's block, stripping the HTTP headers if its content type is HTTP."""
    if entry.headers.get("content-type", "").startswith("application/http"):
        return entry.block.partition(_BLANK_LINE)[2]
    return entry.block


def recover_records(
    data: ByteSource, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[ArchiveEntry]:
    """Yield the valid records of a plain or gzipped archive and the corrupt ranges between them.

    After a validation failure, parsing resumes at the next gzip member or version line that passes
    all checks. A corrupt range holds the skipped bytes as its block and reports the first failed
    check, so every byte is accounted for. Header names are lowercased.

    A gzip member may be of any size, and its entries are reported with the member's offset and
    length. A corrupt multi-record member yields the records with a valid length and digest,
    followed by a corrupt range. A corrupt single-record member is rejected entirely, because the
    corruption may be in that record's headers.
    """
    return _iter_entries(data, _RESYNC_PATTERN, max_record_bytes)


def _iter_entries(
    data: ByteSource, resync_pattern: re.Pattern, max_bytes: int
) -> Iterator[ArchiveEntry]:
    """Yield records and corrupt ranges, resuming at ``resync_pattern`` after an error.

    Gzip members are only recognized at archive level. Within one, only version lines resync.
    """
    offset = 0
    gap_start = 0
    skipped = bytearray()
    error = None
    while magic := data[offset : offset + len(_GZIP_MAGIC)]:
        try:
            if magic == _GZIP_MAGIC and resync_pattern is _RESYNC_PATTERN:
                entries, end = _read_gzip_member(data, offset, max_bytes)
            else:
                entries = [_parse_record(data, offset, max_bytes)]
                end = offset + entries[0].length
        except _CorruptRecordError as exc:
            error = error or str(exc)
            for chunk in _iter_chunks_until(resync_pattern, data, offset):
                skipped += chunk[: MAX_QUARANTINED_BYTES - len(skipped)]
                offset += len(chunk)
            continue
        if error:
            yield ArchiveEntry(gap_start, offset - gap_start, {}, bytes(skipped), error)
        yield from entries
        offset = end
        gap_start = end
        skipped = bytearray()
        error = None
    if error:
        yield ArchiveEntry(gap_start, offset - gap_start, {}, bytes(skipped), error)


def _iter_chunks_until(
    pattern: re.Pattern, data: ByteSource, start: int
) -> Iterator[bytes]:
    """Yield chunks from ``start`` up to the first match of a short pattern after it, or to EOF."""
    offset = start
    while chunk := data[offset : offset + 2 * _CHUNK_BYTES]:
        if match := pattern.search(chunk, int(offset == start)):
            yield chunk[: match.start()]
            return
        yield chunk[:_CHUNK_BYTES]
        offset += _CHUNK_BYTES


def _read_gzip_member(
    data: ByteSource, start: int, max_bytes: int
) -> tuple[Iterable[ArchiveEntry], int]:
    """Return the entries of the gzip member at ``start`` and the offset to resume reading from."""
    member = _GzipMemberReader(data, start)
    content = member[0:_SMALL_MEMBER_BYTES]
    end = member.skip_to_end()

    def iter_member_entries() -> Iterator[ArchiveEntry]:
        is_fully_buffered = not member.damage and len(content) < _SMALL_MEMBER_BYTES
        stream = (
            content if is_fully_buffered else _GzipMemberReader(data, start, member.end)
        )
        return _iter_entries(stream, _VERSION_LINE_PATTERN, max_bytes)

    entries = iter_member_entries()
    if member.damage:
        if (
            len(
                list(
                    islice(
                        (entry for entry in iter_member_entries() if not entry.damage),
                        2,
                    )
                )
            )
            < 2
        ):
            raise _CorruptRecordError(member.damage)
        entries = chain(entries, [ArchiveEntry(0, 0, {}, b"", member.damage)])
        # The decompressor may have read past a truncated member into the next one.
        next_member_start = start + sum(
            map(len, _iter_chunks_until(_GZIP_MEMBER_PATTERN, data, start))
        )
        end = min(
            next_member_start, _GzipMemberReader(data, start, member.end).skip_to_end()
        )
    return (entry._replace(offset=start, length=end - start) for entry in entries), end


class _GzipMemberReader:
    """A forward-only reader that lazily decompresses a gzip member as it is sliced.

    A slice must never start before the previous one. ``end`` is the archive offset read so far, and
    ``damage`` is the error that stopped decompression, if any.
    """

    def __init__(
        self, data: ByteSource, start: int, bytewise_from: float = float("inf")
    ):
        self._data = data
        self._careful_from = bytewise_from
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._held, self._held_from = bytearray(), 0
        self.end, self.damage = start, None

    def __getitem__(self, span: slice) -> bytes:
        while True:
            num_discarded = min(span.start - self._held_from, len(self._held))
            del self._held[:num_discarded]
            self._held_from += num_discarded
            if self._held_from + len(self._held) >= span.stop or self._is_over():
                return bytes(self._held[: span.stop - span.start])
            self._held += self._inflate()

    def skip_to_end(self) -> int:
        while not self._is_over():
            self._inflate()
        return self.end

    def _is_over(self) -> bool:
        return self._inflater.eof or self.damage is not None

    def _inflate(self) -> bytes:
        # A failed chunk produces no output, so feed a chunk known to be corrupt byte by byte.
        read_size = 1 if self.end >= self._careful_from else _CHUNK_BYTES
        chunk = self._data[self.end : self.end + read_size]
        try:
            content = self._inflater.decompress(chunk)
        except zlib.error:
            self.damage = "corrupt member"
            return b""
        self.end += len(chunk) - len(self._inflater.unused_data)
        self.damage = None if chunk else "truncated member"
        return content


def _parse_record(data: ByteSource, start: int, max_bytes: int) -> ArchiveEntry:
    headers, block_start = _parse_headers(data, start, max_bytes)
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("wrong length")
    block_end = block_start + int(headers["content-length"])
    if block_end > max_bytes:
        raise _CorruptRecordError("oversized record")
    record = data[start : start + block_end + len(_BLANK_LINE)]
    if not record.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong length")
    block = record[block_start:block_end]
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong digest")
    return ArchiveEntry(start, len(record), headers, block)


def _parse_headers(
    data: ByteSource, start: int, max_bytes: int, read_size: int = _HEADER_READ_BYTES
) -> tuple[dict[str, str], int]:
    """Return a record's headers and the offset of its block within the record."""
    buffer = data[start : start + read_size]
    if not (match := _VERSION_LINE_PATTERN.match(buffer)):
        raise _CorruptRecordError("no version line")
    headers, offset = {}, match.end()
    while match := _HEADER_LINE_PATTERN.match(buffer, offset):
        name = match[1].decode().lower()
        offset = match.end()
        if name in headers and name in _REQUIRED_HEADERS:
            raise _CorruptRecordError("malformed header")
        headers[name] = b" ".join(match[2].split()).decode(errors="replace")
    if len(buffer) == read_size < max_bytes and buffer.find(b"\n", offset) < 0:
        return _parse_headers(data, start, max_bytes, 4 * read_size)
    if (
        not buffer.startswith(b"\r\n", offset)
        or not _REQUIRED_HEADERS <= headers.keys()
    ):
        raise _CorruptRecordError("malformed header")
    return headers, offset + 2


def _matches_digest(block: bytes, declared_digest: str) -> bool:
    """Verify a hex or Base32 digest. A missing digest or an unknown algorithm is accepted."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
