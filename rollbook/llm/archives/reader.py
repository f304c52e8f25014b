"""Read WARC records from WACZ packages by byte range, without extracting the packages.

The ZIP central directory locates each WARC file, and the CDXJ indexes give the record offsets
within it. Spark distributes ranges aligned to those offsets, so a large package is read in parallel
and a single page needs one short read. A corrupt package fails the job with its path in the error.
"""

from __future__ import annotations

import gzip
import json
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.archives.warc import (
    PAGE_ID_HEADER,
    parse_records,
    extract_payload,
    sha1_base32,
)
from rollbook.llm.archives.zip_directory import (
    STORED,
    CorruptArchiveError,
    ZipMember,
    open_range,
    read_directory,
)
from rollbook.llm.common.batches import Batches
from rollbook.llm.common.storage import open_file
from rollbook.llm.common.tables import unique_column_name
from rollbook.plans.joins import skew_join
from rollbook.plans.sizing import get_shuffle_partitions
from rollbook.sources import files
from rollbook.sources.database import Folder

CATALOG_FILENAME = "catalog.parquet"

_RANGE_SCHEMA = "offset bigint, length bigint, method int"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, page_id bigint, original_id string,"
    " payload binary, payload_bytes bigint, payload_digest string, declared_digest string"
)
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES, _ROW_BYTES = 2**22, 512


def list_packages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the ``path`` of each package in the folder's catalog.

    If there is no catalog, list the folder's ``.wacz`` files recursively.
    """
    folder = files.qualify_path(spark, os.fspath(folder))
    if files.exists(spark, f"{folder}/{CATALOG_FILENAME}"):
        return spark.read.parquet(f"{folder}/{CATALOG_FILENAME}").select(
            F.concat(F.lit(f"{folder}/"), "name").alias("path")
        )
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    ).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return the ``url``, ``timestamp``, ``mime``, ``digest`` and byte range of each indexed record."""
    schema = (
        f"{_RANGE_SCHEMA}, url string, timestamp string, mime string, digest string"
    )
    return _map_packages(packages.select("path"), _iter_indexed_records, schema)


def read_packages(packages: DataFrame, range_bytes: int = 2**23) -> DataFrame:
    """Read all records in the packages, indexed or not, with the same schema as ``read_ranges``.

    Each WARC file is split into ranges of about ``range_bytes``. A file that has no index or is
    compressed at the ZIP level is not splittable, so a single task streams it.
    """
    return read_ranges(
        _map_packages(
            packages.select("path"),
            partial(_split_into_ranges, range_bytes=range_bytes),
            _RANGE_SCHEMA,
        )
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Read the records in the given byte ranges.

    Duplicate ranges produce duplicate records. Rows with a null path are skipped.

    Returns ``path``, ``record_id``, ``record_type``, ``url``, ``date`` and ``page_id``; the record's own
    ``payload`` with its ``payload_bytes`` and base32 SHA-1 ``payload_digest``; the ``declared_digest``
    from its header; and for a revisit, the ``original_id`` of the record that holds the payload.
    """
    return _map_packages(
        ranges.select("path", "offset", "length", "method"), _records, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add the original's page id as ``refers_to``.

    These columns are null if the original is missing from ``records``. The input is scanned twice.
    """
    original_col = unique_column_name(records, "original")
    is_revisit = F.col("record_type") == "revisit"
    values = F.struct(F.col("page_id").alias("refers_to"), *columns)
    originals = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.max(values).alias(original_col))
    )
    revisits = skew_join(records.where(is_revisit), originals, "original_id", "left")
    resolved = revisits.withColumns(
        {name: F.col(original_col)[name] for name in (*columns, "refers_to")}
    ).drop(original_col)
    non_revisits = records.where(~is_revisit.eqNullSafe(True)).withColumn(
        "refers_to", F.lit(None)
    )
    return non_revisits.unionByName(resolved)


def _map_packages(
    requests: DataFrame,
    read_fn: Callable[[pa.NativeFile, Iterable[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Distribute requests across tasks and return the rows ``read_fn`` yields for each package and its requests."""
    schema = StructType.fromDDL(f"path string, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for path, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            try:
                with open_file(path) as package:
                    yield from (row | {"path": path} for row in read_fn(package, group))
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                json.JSONDecodeError,
                zlib.error,
            ) as error:
                raise CorruptArchiveError(f"{path} is damaged: {error}") from error

    def read_partition(batches: Batches) -> Batches:
        buffered_rows, buffered_bytes = [], 0
        for row in iter_rows(batches):
            buffered_rows.append(row)
            buffered_bytes += _ROW_BYTES + row.get("payload_bytes", 0)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    # An explicit partition count prevents AQE coalescing: the rows are small but expensive to process.
    repartitioned = requests.where("path IS NOT NULL").repartition(
        get_shuffle_partitions(requests.sparkSession), *requests.columns
    )
    return repartitioned.sortWithinPartitions(*requests.columns).mapInArrow(
        read_partition, schema
    )


def _open_decompressed(
    package: pa.NativeFile, offset: int, size: int, method: int
) -> BinaryIO:
    stream = open_range(package, offset, size, method)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _filter_warc_files(members: Iterable[ZipMember]) -> list[ZipMember]:
    return [member for member in members if member.name.endswith((".warc", ".warc.gz"))]


def _iter_index_entries(
    package: pa.NativeFile, members: Sequence[ZipMember]
) -> Iterator[tuple[ZipMember, str, dict]]:
    """Yield ``(member, timestamp, fields)`` for each index line that points into a ``STORED`` WARC file."""
    stored_warcs = {
        member.name.removeprefix("archive/"): member
        for member in _filter_warc_files(members)
        if member.method == STORED
    }
    for index in members:
        if re.search(r"\.cdxj?(\.gz)?$", index.name):
            for line in _open_decompressed(
                package, index.offset, index.size, index.method
            ):
                parts = line.split(b" ", 2)
                fields = (
                    json.loads(parts[2])
                    if len(parts) == 3 and parts[2].startswith(b"{")
                    else {}
                )
                if fields.get("filename") in stored_warcs:
                    yield stored_warcs[fields["filename"]], parts[1].decode(), fields


def _iter_indexed_records(
    package: pa.NativeFile, _requests: Iterable[dict]
) -> Iterator[dict]:
    for member, timestamp, fields in _iter_index_entries(
        package, list(read_directory(package))
    ):
        byte_range = {
            "offset": member.offset + int(fields["offset"]),
            "length": int(fields["length"]),
            "method": STORED,
        }
        yield fields | byte_range | {"timestamp": timestamp}


def _split_into_ranges(
    package: pa.NativeFile, _requests: Iterable[dict], range_bytes: int
) -> Iterator[dict]:
    members = list(read_directory(package))
    # For each WARC file, the offset of the first record in each `range_bytes`-sized bucket.
    split_offsets = {member: {0: 0} for member in _filter_warc_files(members)}
    for member, _, fields in _iter_index_entries(package, members):
        offset = int(fields["offset"])
        if not 0 <= offset < member.size:
            raise CorruptArchiveError(f"an index points outside {member.name}")
        bucket = offset // range_bytes
        split_offsets[member][bucket] = min(
            offset, split_offsets[member].get(bucket, offset)
        )
    for member, bucket_offsets in split_offsets.items():
        for start, end in pairwise([*sorted(bucket_offsets.values()), member.size]):
            yield {
                "offset": member.offset + start,
                "length": end - start,
                "method": member.method,
            }


def _records(package: pa.NativeFile, ranges: Iterable[dict]) -> Iterator[dict]:
    for byte_range in ranges:
        for fields, block in parse_records(
            _open_decompressed(
                package,
                byte_range["offset"],
                byte_range["length"],
                byte_range["method"],
            )
        ):
            payload = extract_payload(fields, block)
            page_id = fields.get(PAGE_ID_HEADER.lower())
            yield {
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "page_id": int(page_id) if page_id else None,
                "original_id": fields.get("warc-refers-to"),
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": sha1_base32(payload),
                "declared_digest": fields.get("warc-payload-digest"),
            }
