"""Encode WARC 1.1 records (ISO 28500) as one gzip member each, and read them from any byte offset."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13

# Deflate stored blocks are uncompressed, so an archive nested in a payload can look valid for this many bytes.
_STORED_BLOCK_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member containing exactly one WARC record."""


class WarcRecord(NamedTuple):
    """A record's byte range in its file, header fields keyed by lowercase name, and content block."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def encode_record(fields: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0)


def extract_payload(record: WarcRecord) -> bytes:
    """Return the record's HTTP message body, or the whole content block for a non-HTTP record."""
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(_BLANK_LINE)[2] if is_http else record.block


class ArchiveReader:
    """Reads the records that start in a byte range of one archive."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range [start, stop), even if they end beyond it.

        Raises `CorruptArchiveError` on corrupt data. Validation continues past the last record, covering the
        bytes that the next range's reader checks to accept its first record, so no record is silently skipped.
        """
        offset = self._first_member(start, stop)
        if offset is None:
            return
        while offset < min(stop, self._size):
            record = self._record_at(offset)
            yield record
            offset = record.end
        self._check_chain(offset)

    def _first_member(self, start: int, stop: int) -> int | None:
        if start == 0:
            return 0
        for chunk_start in range(start, stop, _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            magic_index = -1
            while (magic_index := data.find(_GZIP_MAGIC, magic_index + 1)) >= 0:
                try:
                    self._check_chain(chunk_start + magic_index)
                except CorruptArchiveError:
                    continue
                return chunk_start + magic_index
        return None

    def _check_chain(self, offset: int) -> None:
        """Validate consecutive records from `offset` until EOF or until they exceed a deflate stored block."""
        limit = min(offset + _STORED_BLOCK_BYTES, self._size)
        while offset < limit:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> WarcRecord:
        content, end = self._inflate(offset)
        header, _, rest = content.partition(_BLANK_LINE)
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        length = fields.get("content-length", "")
        if not length.isdecimal() or rest[int(length) :] != _BLANK_LINE:
            raise CorruptArchiveError(
                f"The member at byte {offset} is not exactly one record"
            )
        return WarcRecord(offset, end, fields, rest[: int(length)])

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the gzip member at `offset` and return its content and end offset. Fail fast on non-WARC data."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            data = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The member at byte {offset} cannot be inflated"
                ) from error
            if not data or not _VERSION.startswith(content[: len(_VERSION)]):
                raise CorruptArchiveError(
                    f"The member at byte {offset} is cut short or holds no record"
                )
            position += len(data)
        return bytes(content), position - len(decompressor.unused_data)

    def _read(self, offset: int, n_bytes: int) -> bytes:
        """Read through a read-ahead buffer to make fewer, larger requests to remote storage."""
        n_bytes = min(n_bytes, self._size - offset)
        if (
            not self._window_start
            <= offset
            <= self._window_start + len(self._window) - n_bytes
        ):
            self._window, self._window_start = (
                self._file.read_at(max(n_bytes, _READ_BYTES), offset),
                offset,
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + n_bytes
        ]
