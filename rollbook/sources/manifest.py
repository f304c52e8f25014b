"""Manifest files that list the Parquet directories of each table in a job's output.

Plain Parquet has no atomic multi-table commit. A job therefore writes its data to new directories
and then commits by creating the next numbered manifest. Until then, readers see the previous one.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rollbook.sources import files

_MANIFESTS = "_manifests"


@dataclass(frozen=True)
class Part:
    """A Parquet file or directory containing a subset of a table's rows.

    ``segment`` identifies the rows' date partition, for tables that are merged by period.
    """

    path: str
    segment: str | None = None


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data paths. ``last_id`` is its highest generated id, if known."""

    ddl: str
    parts: tuple[Part, ...] = ()
    last_id: int | None = None


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a directory's tables. ``batch`` is the last committed micro-batch, if written by a stream."""

    tables: dict[str, StoredTable]
    number: int = 0
    batch: int | None = None


def read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """Read the latest manifest in a fully qualified directory, or return None if there is none."""
    path = files.find_last_match(spark, f"{folder}/{_MANIFESTS}/*.json")
    if path is None:
        return None

    def deserialize_part(path: str, segment: str | None) -> Part:
        return Part(folder + path[1:] if path.startswith("./") else path, segment)

    content = json.loads(files.read_text(spark, path))
    tables = {
        name: StoredTable(
            table["schema"],
            tuple(deserialize_part(**entry) for entry in table["parts"]),
            table.get("last_id"),
        )
        for name, table in content["tables"].items()
    }
    return Manifest(tables, content["number"], content["batch"])


def write_manifest(spark: SparkSession, folder: str, manifest: Manifest) -> None:
    """Write a manifest to a fully qualified directory, failing if its version number already exists.

    Paths inside the directory are stored as relative paths so that the directory can be moved.
    """

    def serialize_part(part: Part) -> dict[str, str | None]:
        is_in_folder = part.path.startswith(f"{folder}/")
        path = "." + part.path.removeprefix(folder) if is_in_folder else part.path
        return {"path": path, "segment": part.segment}

    tables = {
        name: {
            "schema": table.ddl,
            "parts": [serialize_part(part) for part in table.parts],
            "last_id": table.last_id,
        }
        for name, table in sorted(manifest.tables.items())
    }
    content = json.dumps(
        {"number": manifest.number, "batch": manifest.batch, "tables": tables}, indent=1
    )
    files.create_text(
        spark, f"{folder}/{_MANIFESTS}/{manifest.number:010d}.json", content
    )
