"""Serialize and parse WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from rollbook.llm.archives.zip_directory import CorruptArchiveError

# Extension header that links a record to its source row.
PAGE_ID_HEADER = "Rollbook-Page-ID"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version_line[:20]!r}")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")

        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"the record {fields.get('warc-record-id')} lacks its length or ends early"
            )
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Strip the HTTP header, if any, from a content block. Transfer and content encodings are not decoded."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    header_end = _BLANK_LINE.search(block)
    return block[header_end.end() :] if header_end else b""
