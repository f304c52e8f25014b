"""Locate ZIP members from the central directory so that they can be read without extraction.

Record layouts follow PKWARE's ZIP application note, including the ZIP64 extensions.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from rollbook.errors import RollbookError

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` layout of the required fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, position: int) -> tuple[int, ...]:
        if not data.startswith(self.signature, position) or position + self.size > len(
            data
        ):
            raise CorruptArchiveError(
                f"expected a ZIP record with the signature {self.signature.hex()}"
            )
        return struct.unpack_from(self.layout, data, position)

    def read(self, package: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(package.read_at(self.size, offset), 0)


_EOCD = _RecordFormat(b"PK\x05\x06", "<4x H 4x H I I H")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8x Q 4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<16x I 12x Q Q Q")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8x H H 8x I I H H H 8x I")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26x H H")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_READ_BYTES = 2**20


class CorruptArchiveError(RollbookError):
    """Raised when a package or one of its records is malformed."""


class ZipMember(NamedTuple):
    """A file in a ZIP package, occupying ``size`` bytes from ``offset`` in the package."""

    name: str
    method: int
    offset: int
    size: int


def read_directory(package: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield a package's members, reading only its tail, central directory and local headers."""
    entry_count, size, offset = _locate_directory(package)
    directory = package.read_at(size, offset)
    position = 0
    for _ in range(entry_count):
        entry = _DIRECTORY_ENTRY.parse(directory, position)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        name_offset = position + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + name_len
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_offset : extra_offset + extra_len],
        )
        # The local header's extra fields may differ from those in the central directory entry.
        header_size = _LOCAL_HEADER.size + sum(
            _LOCAL_HEADER.read(package, header_offset)
        )
        yield ZipMember(name, method, header_offset + header_size, compressed_size)
        position = extra_offset + extra_len + comment_len


def open_range(
    package: pa.NativeFile, offset: int, size: int, method: int = STORED
) -> io.BufferedReader:
    """Open a byte range as a stream. A ``DEFLATED`` range must cover a whole member and is decompressed."""
    if method not in (STORED, DEFLATED):
        raise CorruptArchiveError(f"compression method {method} is not supported")
    if offset + size > package.size():
        raise CorruptArchiveError(f"{size} bytes at {offset} lie beyond the end")
    stream = io.BufferedReader(
        package.get_stream(offset, size), min(_READ_BYTES, size + 1)
    )
    return io.BufferedReader(_InflatingReader(stream)) if method == DEFLATED else stream


class _InflatingReader(io.RawIOBase):
    def __init__(self, source: io.BufferedReader) -> None:
        self.source = source
        self.inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.source.read(
                io.DEFAULT_BUFFER_SIZE
            )
            data = self.inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self.inflater.eof):
                raise CorruptArchiveError("a deflated member ends early")
        buffer[: len(data)] = data
        return len(data)


def _locate_directory(package: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        package.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = package.read_at(tail_size, package.size() - tail_size)

    # The signature can also appear in the archive comment. Only the real EOCD record's comment ends at EOF.
    position = tail.rfind(
        _EOCD.signature, 0, max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    )
    while position >= 0 and position + _EOCD.size + _EOCD.parse(tail, position)[
        -1
    ] != len(tail):
        position = tail.rfind(_EOCD.signature, 0, position)
    if position < 0:
        raise CorruptArchiveError("there is no ZIP directory")

    disk_number, *directory_info, _ = _EOCD.parse(tail, position)
    locator_offset = position - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        disk_number, *directory_info = _ZIP64_EOCD.read(
            package, *_ZIP64_LOCATOR.parse(tail, locator_offset)
        )
    if disk_number:
        raise CorruptArchiveError("the package spans several files")
    return directory_info


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the entry's ZIP64 extra field."""
    position = 0
    while _ZIP64_SENTINEL in values and position + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, position)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(
                    f"<{values.count(_ZIP64_SENTINEL)}Q", extra, position + 4
                )
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += 4 + size
    return values
