"""Serialize WARC 1.1 records and recover valid records from corrupt archives."""

import hashlib
import math
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

WINDOW_BYTES = 4 << 20
INFLATE_BYTES = 16 << 10
MAX_HEADER_BYTES = 1 << 20
MAX_URI_LENGTH = MAX_HEADER_BYTES // 4
COMPRESSION_LEVEL = 4

# Constants defined by the WARC (ISO 28500) and gzip specifications.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ANY_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


class ArchiveSegment(NamedTuple):
    """A byte range of an archive, with either its valid records or its first validation error."""

    start: int
    end: int
    records: list[WarcRecord]
    problem: str | None = None


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset do not form a valid record."""


def build_page_record(
    date: str, page_id, url: str | None, digest: str, payload: bytes, original_id=None
) -> bytes:
    """Serialize a page as one gzip member: a response, or a revisit of `original_id` if given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + BLANK_LINE
        + payload
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _VISIBLE_ASCII)[:MAX_URI_LENGTH],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if original_id is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_FRAMING)


def _record_id(page_id, digest: str) -> str:
    """Return a deterministic id, so revisits can reference responses across tasks and retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


class SalvageReader:
    """Split a seekable file of gzip members or plain records into segments covering every byte."""

    def __init__(self, file: BinaryIO, max_record_bytes: int):
        self._file, self._limit = file, max_record_bytes
        self._size = file.seek(0, 2)
        self._window_start, self._window = 0, b""

    def stretches(
        self, start: int = 0, end: float = math.inf
    ) -> Iterator[ArchiveSegment]:
        """Yield the segments that begin in the byte range ``[start, end)``.

        A record may contain a nested archive whose records would pass validation. Scanning
        therefore begins one maximum record size before `start`, to resynchronize before the range.
        """
        offset = max(start - self._limit - MAX_HEADER_BYTES, 0)
        gap = None
        while offset < self._size and (offset < end or gap and gap.start >= start):
            try:
                valid_segment = self._sound_stretch(offset)
            except CorruptRecordError as error:
                gap = gap or ArchiveSegment(offset, self._size, [], str(error))
                offset = self._next_start(offset + 1)
            else:
                segments = (
                    [gap._replace(end=offset), valid_segment]
                    if gap
                    else [valid_segment]
                )
                yield from (
                    segment for segment in segments if start <= segment.start < end
                )
                offset, gap = valid_segment.end, None
        if gap and gap.start >= start:
            yield gap

    def _sound_stretch(self, start: int) -> ArchiveSegment:
        if self._read(start, len(GZIP_MAGIC)) != GZIP_MAGIC:
            record, end = _parse_record(self._read, start, self._limit)
            return ArchiveSegment(start, end, [record])
        content, end = self._inflate(start)
        offset, records = 0, []
        while offset < len(content):
            record, offset = _parse_record(
                lambda pos, size: content[pos : pos + size], offset, self._limit
            )
            records.append(record)
        return ArchiveSegment(start, end, records)

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress and CRC-check the member at `offset`, returning its content and end offset."""
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        chunks = []
        size = 0
        while not decompressor.eof:
            if not (compressed := self._read(offset, INFLATE_BYTES)):
                raise CorruptRecordError("truncated member")
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error as error:
                raise CorruptRecordError("corrupt member") from error
            offset = offset + len(compressed)
            size = size + len(chunks[-1])
            if size > self._limit:
                raise CorruptRecordError("too large")
        return b"".join(chunks), offset - len(decompressor.unused_data)

    def _next_start(self, offset: int) -> int:
        while offset < self._size:
            if match := _ANY_START.search(
                self._read(offset, INFLATE_BYTES + _START_BYTES)
            ):
                return offset + match.start()
            offset += INFLATE_BYTES
        return self._size

    def _read(self, start: int, size: int) -> bytes:
        end = min(start + size, self._size)
        if start >= end:
            return b""
        if start < self._window_start or end > self._window_start + len(self._window):
            self._file.seek(start)
            self._window_start, self._window = start, self._file.read(
                max(size, WINDOW_BYTES)
            )
        return self._window[start - self._window_start : end - self._window_start]


def _parse_record(read, start: int, limit: int) -> tuple[WarcRecord, int]:
    """Parse the record at `start` using ``read(start, size)`` and return it with its end offset."""
    if not _VERSION_LINE.match(read(start, _START_BYTES)):
        raise CorruptRecordError("no version line")
    for size in (1 << 10, MAX_HEADER_BYTES):
        header, separator, _ = read(start, size).partition(BLANK_LINE)
        if separator:
            break
    else:
        raise CorruptRecordError("unfinished header")
    fields = _parse_header_fields(header[_START_BYTES:])
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("bad length")
    if (length := int(fields["content-length"])) > limit:
        raise CorruptRecordError("too large")

    block_start = start + len(header) + len(BLANK_LINE)
    if read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("bad length")
    block = read(block_start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("wrong digest")
    return WarcRecord(fields, block), block_start + length + len(BLANK_LINE)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    # A truncated header runs into the next record, so it contains that record's version line.
    if _VERSION_LINE.search(header):
        raise CorruptRecordError("unfinished header")
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = [line.partition(":") for line in unfolded.split("\r\n")]
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not all(colon for _, colon, _ in lines) or not fields.keys() >= set(
        MANDATORY_FIELDS
    ):
        raise CorruptRecordError("bad header")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check a block against a hex or base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = labelled_digest.lower().rstrip("=").partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected in (digest.hex(), b32encode(digest).decode().lower().rstrip("="))
