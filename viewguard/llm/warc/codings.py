"""Decode the transfer and content encodings of archived HTTP bodies."""

from __future__ import annotations

import re
import zlib

# Guard against decompression bombs: a few kilobytes can expand beyond a task's memory.
MAX_INFLATED_BYTES = 2**28

_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
_GZIP_OR_ZLIB_WBITS = zlib.MAX_WBITS | 32
_RAW_DEFLATE_WBITS = -zlib.MAX_WBITS


def decode_body(
    http_head: str | None, body: bytes, max_bytes: int = MAX_INFLATED_BYTES
) -> bytes | None:
    """Decode the chunked, gzip and deflate encodings declared in the HTTP headers.

    Returns None if an encoding is unknown, the body is corrupt, or its decompressed size exceeds
    ``max_bytes``.
    """
    encodings = [
        *_parse_header_tokens(http_head, "Content-Encoding"),
        *_parse_header_tokens(http_head, "Transfer-Encoding"),
    ]
    for encoding in reversed(encodings):
        if not body:
            break
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("deflate", "gzip", "x-gzip"):
            body = _inflate(body, max_bytes)
        elif encoding != "identity":
            return None
    return body


def _parse_header_tokens(http_head: str | None, field: str) -> list[str]:
    values = re.findall(rf"(?im)^{field}:(.*)", http_head or "")
    return re.findall(r"[^\s,]+", ",".join(values).lower())


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    return None


def _inflate(body: bytes, max_bytes: int) -> bytes | None:
    """Decompress gzip or zlib, falling back to raw deflate since some servers omit the wrapper."""
    for wbits in (_GZIP_OR_ZLIB_WBITS, _RAW_DEFLATE_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        return content if decompressor.eof and len(content) <= max_bytes else None
    return None
