"""Divide a WARC file with one gzip member per record into independently readable splits."""

from __future__ import annotations

import io
import re
import zlib

import pyarrow as pa

_MEMBER_START_PATTERN = re.compile(b"\x1f\x8b\x08")
_SEARCH_BYTES = 2**20
# Large enough for a gzip header and the Huffman tables that precede a member's first data bytes.
_PROBE_BYTES = 2**12


class SplitStream(io.RawIOBase):
    """A file-like view of the records that start in the byte range ``[start, end)``.

    Adjacent splits resolve to the same boundary. If that boundary is a false positive, as in a
    nested archive, the earlier split ends mid-record and reading it fails. Records are therefore
    never silently dropped or duplicated.
    """

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file, self._position = file, 0
        self._start = _find_next_record_offset(file, start, end) if start else 0
        self._size = (
            _find_next_record_offset(file, end, file.size()) - self._start
            if self._start < end
            else 0
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._size - self._position)
        content = (
            self._file.read_at(read_size, self._start + self._position)
            if read_size > 0
            else b""
        )
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def _find_next_record_offset(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first gzipped WARC record in ``[start, end)``, or ``end``."""
    for offset in range(start, end, _SEARCH_BYTES):
        scan_size = min(_SEARCH_BYTES, end - offset)
        content = file.read_at(scan_size + _PROBE_BYTES, offset)
        for pos in (match.start() for match in _MEMBER_START_PATTERN.finditer(content)):
            if pos < scan_size and _starts_with_warc_record(
                content[pos : pos + _PROBE_BYTES]
            ):
                return offset + pos
    return end


def _starts_with_warc_record(member: bytes) -> bool:
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(member, 5) == b"WARC/"
    except zlib.error:
        return False
