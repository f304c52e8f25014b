"""Write pages to WACZ packages, deduplicating payloads."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.archives.reader import CATALOG_FILENAME, list_packages
from rollbook.llm.archives.warc import PAGE_ID_HEADER, format_record, sha1_base32
from rollbook.llm.common.batches import Batches, chunk_slices
from rollbook.llm.common.storage import attempt_path, create_file
from rollbook.llm.common.tables import materialize_and_cleanup, text_or_empty
from rollbook.plans.joins import skew_join
from rollbook.plans.lineage import release
from rollbook.sources.database import Folder
from rollbook.sources.revision import resolve_output_dir

_WARC_FILENAME = "data.warc.gz"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_LEVEL = 4


def write_packages(
    pages: DataFrame,
    output: Folder,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**27,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder, and return each package's ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    a response record and the others become revisits of it. Null html is treated as empty, a null URL
    as ``about:blank``, and null ids sort lowest. Duplicate rows are written as identical records.
    Whitespace and control characters in URLs are percent-encoded. ``captured_at`` defaults to now.

    Each task rolls over to a new package at about ``package_bytes``. The commit is atomic: packages
    are committed once the folder's catalog lists them, and it lists either all of them or none.
    """
    spark = pages.sparkSession
    folder = resolve_output_dir(spark, output)
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = (
        pages.select(
            F.col("page_id").cast("bigint"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn("record_id", record_id)
    )
    originals = materialize_and_cleanup(
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "record_id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    write_fn = partial(
        _write_partition,
        folder=folder,
        time=(captured_at or datetime.now()).astimezone(UTC),
        limit=package_bytes,
    )
    catalog = (
        skew_join(records, originals, "content", "left")
        .drop("content", "copies")
        .mapInArrow(write_fn, "name string")
    )
    catalog.write.parquet(f"{folder}/{CATALOG_FILENAME}")
    release(originals)
    return list_packages(spark, folder)


def _write_partition(
    batches: Batches, folder: str, time: datetime, limit: int
) -> Batches:
    pages = (
        page
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        path = attempt_path(folder, ".wacz")
        with create_file(path) as file, zipfile.ZipFile(file, "w") as archive:
            _PackageWriter(archive, time).fill(chain([first_page], pages), limit)
        yield pa.record_batch({"name": [path.rpartition("/")[2]]})


class _PackageWriter:
    """Writer for a single WACZ package. Records are streamed; only index entries are buffered."""

    def __init__(self, archive: zipfile.ZipFile, time: datetime) -> None:
        self.archive = archive
        self.date = f"{time:%Y-%m-%dT%H:%M:%SZ}"
        self.stamp = f"{time:%Y%m%d%H%M%S}"
        self.entries: list[dict] = []
        self.resources: list[dict] = []

    def fill(self, pages: Iterator[dict], limit: int) -> None:
        """Write pages until the input is exhausted or the WARC reaches ``limit`` bytes, then add the index and metadata."""
        self._add(f"archive/{_WARC_FILENAME}", self._records(pages, limit))
        index_lines = sorted(
            f"{_surt_key(entry['url'])} {self.stamp} {json.dumps(entry)}\n".encode()
            for entry in self.entries
        )
        self._add(
            "indexes/index.cdx.gz",
            [gzip.compress(b"".join(index_lines), _GZIP_LEVEL, mtime=0)],
        )
        page_entries = chain(
            [{"format": "json-pages-1.0", "id": "pages"}],
            ({"url": e["url"], "ts": self.date} for e in self.entries),
        )
        self._add(
            "pages/pages.jsonl",
            (f"{json.dumps(line)}\n".encode() for line in page_entries),
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": self.resources,
        }
        self._add("datapackage.json", [json.dumps(manifest).encode()])

    def _add(self, name: str, chunks: Iterable[bytes]) -> None:
        digest = hashlib.sha256()
        member = zipfile.ZipInfo(name)
        with self.archive.open(member, "w", force_zip64=True) as file:
            for chunk in chunks:
                file.write(chunk)
                digest.update(chunk)
        resource = {
            "name": name.rpartition("/")[2],
            "path": name,
            "bytes": member.file_size,
        }
        self.resources.append(resource | {"hash": f"sha256:{digest.hexdigest()}"})

    def _records(self, pages: Iterator[dict], limit: int) -> Iterator[bytes]:
        """Index and yield WARC records, each gzipped separately so that readers can seek to any record."""
        offset = 0
        for page in pages:
            fields, block = self._record(page)
            record = gzip.compress(format_record(fields, block), _GZIP_LEVEL, mtime=0)
            entry = {
                "url": fields["WARC-Target-URI"],
                "mime": (
                    "text/html" if fields["WARC-Type"] == "response" else "warc/revisit"
                ),
                "status": 200,
                "digest": fields["WARC-Payload-Digest"],
                "filename": _WARC_FILENAME,
                "offset": offset,
                "length": len(record),
            }
            self.entries.append(entry)
            yield record
            offset += len(record)
            if offset >= limit:
                return

    def _record(self, page: dict) -> tuple[dict[str, object], bytes]:
        payload = page["payload"]
        original = page["original"]
        http_header = _HTTP_HEADER.format(len(payload)).encode()
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_header_url(page["url"]),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_HEADER: page["page_id"],
        }
        if original is None or original["record_id"] == page["record_id"]:
            return fields, http_header + payload
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": self.date,
        }
        return fields | revisit_fields, http_header


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _surt_key(url: str) -> str:
    """Return the SURT key that indexes sort by: the lowercased URL with its host labels reversed."""
    parts = re.fullmatch(r"[a-z]+://(?:www\.)?([^/?#]*)/?([^#]*).*", url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
        if parts
        else url.lower() or "-"
    )
