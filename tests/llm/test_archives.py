"""Tests for WACZ packages: compatibility with Python's ``zipfile`` and page round trips."""

import gzip
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from rollbook.llm.archives.reader import (
    list_packages,
    read_index,
    read_packages,
    read_ranges,
    resolve_revisits,
)
from rollbook.llm.archives.warc import format_record, parse_records
from rollbook.llm.archives.writer import write_packages
from rollbook.llm.archives.zip_directory import (
    CorruptArchiveError,
    open_range,
    read_directory,
)
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import generate_text

# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    *(
        (i, f"https://www.example.org/{i}", f"<p>{generate_text(200, i)}</p>")
        for i in range(20)
    ),
    *((i, f"https://example.org/copy/{i}", "<p>Été 😀</p>") for i in range(20, 40)),
    (
        40,
        "https://example.org/a b\r\nWARC-Type: metadata",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (41, None, None),
    (42, "", ""),
    (43, "https://example.org/long", generate_text(100_000, seed=1)),
    (44, "https://example.org/twice", "twice"),
    (44, "https://example.org/twice", "twice"),
    (None, "https://example.org/no-id", "twice"),
]


def make_pages_df(spark, rows):
    return create_literal_df(
        spark, "page_id bigint, url string, html string", rows
    ).selectExpr("*", "1 AS content", "2 AS payload")


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (content, method) in members.items():
            archive.writestr(name, content, method)
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "é/stored": (b"abc" * 50, 0),
        "empty": (b"", 0),
        "deflated": (generate_text(90_000, seed=1).encode(), 8),
    }
    data = make_zip(members, comment=b"PK\x05\x06" + b"\x00" * 30)
    package = pa.BufferReader(data)
    actual = {
        member.name: (
            open_range(package, member.offset, member.size, member.method).read(),
            member.method,
        )
        for member in read_directory(package)
    }
    assert actual == members and (b"PK\x06\x06" in data) == zip64


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-5],
        lambda data: b"",
        lambda data: data.replace(b"PK\x01\x02", b"none"),
    ],
)
def test_rejects_corrupt_central_directory(damage):
    with pytest.raises(CorruptArchiveError):
        list(read_directory(pa.BufferReader(damage(make_zip({"a": (b"abc", 0)})))))


def test_unfolds_headers_and_rejects_truncated_record():
    record = format_record(
        {"WARC-Type": "resource", "Note": "one\r\n  two"}, b"content"
    )
    assert list(parse_records(io.BytesIO(record * 2))) == 2 * [
        (
            {"warc-type": "resource", "note": "one two", "content-length": "7"},
            b"content",
        )
    ]
    with pytest.raises(CorruptArchiveError):
        list(parse_records(io.BytesIO(record[:-6])))


def test_round_trip_preserves_pages_and_payloads(spark, tmp_path):
    output = tmp_path / "with space"
    packages = write_packages(
        make_pages_df(spark, PAGES).coalesce(2), output, package_bytes=6_000
    )
    records = resolve_revisits(
        read_packages(packages, range_bytes=2_000), ["payload", "payload_digest"]
    ).collect()
    original_ids = dict.fromkeys(range(20, 39), 39) | {41: 42, None: 44}
    assert Counter(
        (row.page_id, row.payload.decode(), row.record_type, row.refers_to)
        for row in records
    ) == Counter(
        (
            page_id,
            html or "",
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, _, html in PAGES
    )
    assert all(row.declared_digest == f"sha1:{row.payload_digest}" for row in records)
    assert {row.url for row in records if row.page_id == 40} == {
        "https://example.org/a%20b%0D%0AWARC-Type:%20metadata"
    }

    package_paths = list(output.glob("*.wacz"))
    assert len(package_paths) > 3 and all(
        zipfile.ZipFile(path).testzip() is None for path in package_paths
    )
    # An orphan file left by a failed task is not listed in the catalog.
    (output / "abandoned.wacz").write_bytes(package_paths[0].read_bytes()[:100])
    index_entries = read_index(list_packages(spark, output)).filter(
        "url = 'https://www.example.org/7'"
    )
    assert [row.payload.decode() for row in read_ranges(index_entries).collect()] == [
        PAGES[7][2]
    ]


def test_skips_deduplication_below_min_payload_size(spark, output):
    packages = write_packages(
        make_pages_df(
            spark, [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")]
        ),
        output,
        None,
        3,
    )
    assert [
        row.page_id
        for row in read_packages(packages).filter("record_type = 'revisit'").collect()
    ] == [3]


def test_reads_third_party_packages_and_reports_corrupt_file(spark, tmp_path):
    records = [
        format_record(
            {"WARC-Type": "resource", "WARC-Target-URI": f"urn:{i}"}, b"%d" % i
        )
        for i in range(6)
    ]
    entry = {
        "url": "urn:1",
        "filename": "plain.warc",
        "offset": str(len(records[0])),
        "length": str(len(records[1])),
    }
    members = {
        "archive/plain.warc": (b"".join(records[:3]), 0),
        "archive/unindexed.warc.gz": (gzip.compress(records[3] + records[4]), 0),
        "archive/deflated.warc": (records[5], 8),
        "indexes/index.cdxj": (
            f"!meta 0 {{}}\nurn:1 20250101000000 {json.dumps(entry)}\n".encode(),
            8,
        ),
    }
    (tmp_path / "other.wacz").write_bytes(make_zip(members))
    actual = read_packages(list_packages(spark, tmp_path), range_bytes=10).collect()
    assert sorted((row.url, row.payload) for row in actual) == [
        (f"urn:{i}", b"%d" % i) for i in range(6)
    ]

    (tmp_path / "torn.wacz").write_bytes(make_zip(members)[:-9])
    with pytest.raises(Exception, match="torn.wacz is damaged"):
        read_packages(list_packages(spark, tmp_path)).collect()


def test_handles_empty_input(spark, output):
    assert (
        read_packages(write_packages(make_pages_df(spark, []), output)).collect() == []
    )
