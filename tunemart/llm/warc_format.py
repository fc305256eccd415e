"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_READ_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


@dataclass(frozen=True)
class Record:
    """A WARC record: raw header (``head``), ``fields`` by lower-case name, and content block."""

    head: bytes
    fields: Mapping[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return self.head + self.block + 2 * _LINE_END

    @property
    def payload(self) -> bytes:
        """The content block without any HTTP headers."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(2 * _LINE_END)[2]
        return self.block


def serialise(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise header ``fields`` and a content ``block`` as a record, omitting ``None`` fields."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + 2 * _LINE_END


def parse(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed ``stream``, delimited by their Content-Length."""
    while line := stream.readline(_MAX_READ_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {line[:20]!r}")
        lines, fields = [line], {}
        while (line := stream.readline(_MAX_READ_BYTES)).strip(_LINE_END):
            lines.append(line)
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not line or not length.isdecimal():
            raise WarcError("a record's head is cut off or states no length")
        yield Record(b"".join([*lines, line]), fields, _read_block(stream, int(length)))


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, the usual encoding in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length can't cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _MAX_READ_BYTES)))
        if not chunks[-1]:
            raise WarcError("a record's block is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)
