"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)


class FramingError(ValueError):
    """Raised when a WARC record or HTTP response is malformed or does not match its headers."""


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP 200 response for an HTML payload using chunked transfer encoding."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            headers,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, decoding any chunked transfer encoding. Chunk extensions and trailers are skipped."""
    headers, separator, body = response.partition(2 * _LINE_END)
    if not separator:
        raise FramingError("the HTTP headers do not end")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != _LINE_END:
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    raise FramingError("the chunked framing is broken")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version_line := archive.readline():
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise FramingError("a record does not start with its version")
        fields, name = {}, ""
        while line := archive.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := _read(archive, int(length))) < int(
            length
        ):
            raise FramingError("a record does not have the length that it states")
        yield fields, block


def _read(archive: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := archive.read(min(length, 2**20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
