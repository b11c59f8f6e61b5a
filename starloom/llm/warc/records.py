"""Encode and parse WARC records, either uncompressed or as one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import quote

# A record's headers keyed by lowercase name, and a lazy block reader that is valid until the next record is requested.
Record = tuple[dict[str, str], Callable[[], bytes]]

_GZIP_MAGIC = b"\x1f\x8b"

# Header prefix of a gzip member whose only extra field is "sl" (skip lengths): the member size, then the record size.
_SIZED_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_SIZED_HEADER_PATTERN = re.compile(
    rb"\x1f\x8b\x08\x04.{6}\x0c\x00sl\x08\x00(.{4}).{4}", re.DOTALL
)
_SIZED_HEADER_BYTES = len(_SIZED_HEADER_PREFIX) + 8

_MAX_HEADER_LINE_BYTES = 2**24
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Encode a record, gzipped unless the level is ``None``. Control characters in header values are percent-encoded."""
    values = (
        _UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), value)
        for value in headers.values()
    )
    lines = (f"{quote(name)}: {value}\r\n" for name, value in zip(headers, values))
    record = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    if compression_level is None:
        return record
    body = zlib.compress(record, compression_level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _SIZED_HEADER_PREFIX
        + struct.pack("<II", _SIZED_HEADER_BYTES + len(body), len(record))
        + body
    )


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield each record's parsed headers and a function that reads its block on demand.

    Unread blocks are skipped with a seek in uncompressed files and in gzip members that declare their size. Other
    gzip data must be decompressed to find the next record, but is discarded without being parsed.
    """
    file_size = file.seek(0, io.SEEK_END)
    start = file.seek(0)
    while header_match := _SIZED_HEADER_PATTERN.match(
        prefix := file.read(_SIZED_HEADER_BYTES)
    ):
        size = int.from_bytes(header_match[1], "little")
        if not _SIZED_HEADER_BYTES < size <= file_size - start:
            raise CorruptArchiveError("A compressed record is cut short.")
        file.seek(start)
        member = io.BufferedReader(_GzipMemberReader(file, size), 512)
        headers = _read_headers(member)
        yield headers, lambda: _require_bytes(
            member.read(), int(headers["content-length"])
        )
        start = file.seek(start + size)

    file.seek(start)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )
    while headers := _read_headers(stream):
        length, start = int(headers["content-length"]), stream.tell()
        yield headers, lambda: _require_bytes(stream.read(length), length)
        stream.seek(start + length)
        if not stream.read(1):
            raise CorruptArchiveError("A record is cut short.")


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Return the next record's headers, or an empty dict at EOF. Values of a repeated header are joined by commas."""
    lines = (
        line.rstrip(b"\r\n")
        for line in iter(lambda: stream.readline(_MAX_HEADER_LINE_BYTES), b"")
    )
    version = next(filter(None, lines), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record starts with {version[:20]!r}.")
    headers, name = {}, None
    for line in lines:
        if not line and headers.get("content-length", "").isdecimal():
            return headers
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip(" \t")
        elif ":" in text:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        else:
            break
    raise CorruptArchiveError("A record's headers are incomplete.")


def _require_bytes(data: bytes, length: int) -> bytes:
    if len(data) < length:
        raise CorruptArchiveError("A record is shorter than its Content-Length.")
    return data[:length]


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member of known size."""

    def __init__(self, file: io.BufferedReader, size: int):
        self._file = file
        self._unread = size
        self._state = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._unread, 2**16))
                self._unread -= len(compressed)
            data = self._state.decompress(compressed, len(buffer))
            if not (compressed or data):
                raise CorruptArchiveError("A compressed record is cut short.")
        buffer[: len(data)] = data
        return len(data)
