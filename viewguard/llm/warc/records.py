"""Read and write individual WARC records, uncompressed or as one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", for the member's compressed and uncompressed lengths.
_SIZED_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"sl", 8)
)
_MEMBER_LENGTHS_STRUCT = struct.Struct("<II")
_RAW_DEFLATE_WBITS = -zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**26
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class DamagedArchive(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


# Exceptions that reading a corrupt file can raise.
CORRUPTION_ERRORS = (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, setting Content-Length and percent-encoding header control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": len(block)}.items():
        lines.append(
            _CONTROL_CHAR_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}"
            )
        )
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a standard gzip member that stores its length so readers can skip it."""
    body = zlib.compress(record, level, _RAW_DEFLATE_WBITS)
    lengths = _MEMBER_LENGTHS_STRUCT.pack(
        len(_SIZED_MEMBER_HEADER) + len(body) + 2 * _MEMBER_LENGTHS_STRUCT.size,
        len(record),
    )
    return (
        _SIZED_MEMBER_HEADER
        + lengths
        + body
        + _MEMBER_LENGTHS_STRUCT.pack(zlib.crc32(record), len(record))
    )


def read_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its block.

    The callable is valid only until the iterator advances. An unread block is never held in memory,
    and its decompression is also skipped if the gzip member stores its length.
    """
    start = 0
    while (prefix := file.read(len(_SIZED_MEMBER_HEADER))) == _SIZED_MEMBER_HEADER:
        end = (
            start
            + _MEMBER_LENGTHS_STRUCT.unpack(
                _read_exactly(file, _MEMBER_LENGTHS_STRUCT.size)
            )[0]
        )
        headers = _read_headers(header_buffer := io.BytesIO(_inflate_head(file)))
        if headers is None or end <= start:
            raise DamagedArchive("a gzip member holds no record")
        block = slice(
            header_buffer.tell(), header_buffer.tell() + int(headers["content-length"])
        )
        yield headers, partial(_inflate_block, file, start, end, block)
        _skip_to(file, start := end)

    file.seek(start)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )
    while (headers := _read_headers(stream)) is not None:
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield headers, partial(_read_exactly, stream, length)
        _skip_to(stream, end)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and raw body, dropping the blank line between them."""
    separator = re.search(rb"\r?\n\r?\n", block)
    http_head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    return http_head.decode(errors="replace"), body


def join_http(http_head: str | None, body: bytes | None) -> bytes:
    """Build a record block from an optional HTTP head and a body."""
    return (b"" if http_head is None else http_head.encode() + _BLANK_LINE) + (
        body or b""
    )


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Parse the next record's headers, or return None at the end of the stream."""
    lines = iter(partial(stream.readline, _MAX_LINE_BYTES), b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise DamagedArchive(f"a record starts with {version[:20]!r}")
    headers: Headers = {}
    name = None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            if not headers.get("content-length", "").isdecimal():
                raise DamagedArchive("a record has no valid Content-Length")
            return headers
        if text[0] in " \t" and name is not None:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    raise DamagedArchive("the file ends within a record's headers")


def _inflate_head(file: BinaryIO) -> bytes:
    """Decompress a gzip member through the end of its WARC headers, possibly slightly beyond."""
    decompressor = zlib.decompressobj(_RAW_DEFLATE_WBITS)
    content = b""
    while _BLANK_LINE not in content and not decompressor.eof:
        compressed = decompressor.unconsumed_tail or file.read(1024)
        decompressed = decompressor.decompress(compressed, max(512, len(content)))
        if not compressed and not decompressed:
            break
        content += decompressed
    return content


def _inflate_block(file: BinaryIO, start: int, end: int, block: slice) -> bytes:
    file.seek(start)
    return gzip.decompress(_read_exactly(file, end - start))[block]


def _skip_to(stream: BinaryIO, end: int) -> None:
    if stream.tell() != end:
        stream.seek(end - 1)
        _read_exactly(stream, 1)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise DamagedArchive("the file ends within a record")
    return content
