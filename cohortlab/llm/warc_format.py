"""Reading WARC records (ISO 28500) from a stream of bytes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**24
_BLANK_LINES = (b"\r\n", b"\n")


class CorruptArchiveError(ValueError):
    """The bytes at hand are not a whole record."""


class Record(NamedTuple):
    """The header as it was written, its fields by lower-case name, and the content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        return b"".join([self.header, self.block, RECORD_END])

    @property
    def payload(self) -> bytes:
        """The body of an HTTP message, or else the whole block."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(b"\r\n\r\n")[2]
        return self.block


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated archive, one at a time."""
    while first := stream.readline(_MAX_LINE_BYTES):
        if first in _BLANK_LINES:
            continue
        if not first.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record cannot begin with {first[:20]!r}")
        lines, fields = [first], {}
        while (line := stream.readline(_MAX_LINE_BYTES)) not in _BLANK_LINES:
            if not line:
                raise CorruptArchiveError("the archive ends inside a header")
            name, _, value = line.decode(errors="replace").partition(":")
            fields.setdefault(name.lower(), value.strip())
            lines.append(line)
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("a record has no length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise CorruptArchiveError("the archive ends inside a record")
        yield Record(b"".join([*lines, line]), fields, block)
