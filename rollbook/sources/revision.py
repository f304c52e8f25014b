"""Atomic multi-table writes: readers see either all of the changes or none."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.errors import MissingTableError, UsageError
from rollbook.plans.lineage import new_output_dir
from rollbook.schema import TABLES
from rollbook.sources import files
from rollbook.sources.database import Database, Folder, Tables, read_parts
from rollbook.sources.manifest import (
    Manifest,
    Part,
    StoredTable,
    read_manifest,
    write_manifest,
)


def resolve_output_dir(spark: SparkSession, output: Folder | None) -> str:
    """Return the fully qualified output path, defaulting to a new directory under the shared directory."""
    return files.qualify_path(
        spark, new_output_dir(spark) if output is None else os.fspath(output)
    )


class Revision(Tables):
    """A pending snapshot of an output directory, invisible to readers until it is published.

    Rows are always written to new directories, and existing files are never overwritten or deleted.
    An interrupted job therefore has no visible effect, and a rerun starts from the same input.
    Appends write only the new rows and leave existing data in place.

    As a mapping, a revision exposes each table with its unpublished changes applied.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, output: Folder | None) -> None:
        self.spark = spark
        self.folder = resolve_output_dir(spark, output)
        self.previous = read_manifest(spark, self.folder) or Manifest({})
        # Base directory for new parts. Jobs may set this to a subdirectory of the output.
        self.parts_folder = self.folder
        self._tables: dict[str, StoredTable] = {}
        self._read = cache(partial(read_parts, spark))

    @classmethod
    def apart_from(
        cls, spark: SparkSession, database: Folder, output: Folder | None
    ) -> Revision:
        """Create an empty revision of ``output``, which must differ from the input directory."""
        revision = cls(spark, output)
        if revision.folder == files.qualify_path(spark, os.fspath(database)):
            raise UsageError(
                "the output folder must differ from the input, which a rerun has to find unchanged"
            )
        return revision

    @classmethod
    def of(
        cls, spark: SparkSession, database: Folder, output: Folder | None
    ) -> Revision:
        """Create a revision of ``output`` initialized with the record and request tables of ``database``."""
        source_db = Database(spark, database)
        revision = cls.apart_from(spark, database, output)
        revision._tables = {
            name: source_db.stored(name) for name in source_db if name in TABLES
        }
        return revision

    @classmethod
    def continuing(cls, spark: SparkSession, output: Folder) -> Revision:
        """Create a revision initialized with all tables currently published in ``output``."""
        revision = cls(spark, output)
        revision._tables = dict(revision.previous.tables)
        return revision

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(f"the database holds no table {name!r}")
        table = self._tables[name]
        return self._read(name, table.ddl, table.parts)

    def create(self, name: str, ddl: str) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._tables[name] = StoredTable(ddl)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        path = self._new_path(name)
        _select_declared_columns(name, rows).write.parquet(path)
        return self._add(name, rows, [Part(path)])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows``, which may be derived from the same table."""
        self._tables.pop(name, None)
        return self.append(name, rows)

    def append_split(
        self, name: str, other_name: str, rows: DataFrame, condition: Column
    ) -> DataFrame:
        """Append rows matching ``condition`` to ``name`` and the rest to ``other_name`` in a single pass.

        Returns the rows appended to ``name``.
        """
        path = self._new_path(name)
        rows.withColumn("kept", condition.eqNullSafe(True)).write.partitionBy(
            "kept"
        ).parquet(path)
        partition_dirs = files.list_partition_dirs(self.spark, path, "kept")
        self._add(
            other_name,
            rows,
            [Part(partition_dirs["false"])] if "false" in partition_dirs else [],
        )
        return self._add(
            name,
            rows,
            [Part(partition_dirs["true"])] if "true" in partition_dirs else [],
        )

    def append_segments(self, name: str, rows: DataFrame, segment: Column) -> DataFrame:
        """Append rows partitioned by ``segment``, one part per value, so ``take_segments`` can select them."""
        path = self._new_path(name)
        segmented_df = rows.select(
            *_select_declared_columns(name, rows).columns, segment.alias("segment")
        )
        # Rebalance to avoid small files; otherwise every task would write a file to every segment.
        segmented_df.hint("rebalance", "segment").write.partitionBy("segment").parquet(
            path
        )
        partition_dirs = files.list_partition_dirs(self.spark, path, "segment")
        return self._add(
            name,
            rows,
            [Part(directory, value) for value, directory in partition_dirs.items()],
        )

    def read_segments(self, name: str, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the segments matching ``predicate`` and any unsegmented parts, without modifying the table."""
        table = self._tables[name]
        return read_parts(
            self.spark,
            name,
            table.ddl,
            [p for p in table.parts if not p.segment or predicate(p.segment)],
        )

    def take_segments(self, name: str, predicate: Callable[[str], bool]) -> DataFrame:
        """Remove the segments matching ``predicate`` and return their rows for the caller to merge and rewrite.

        Unsegmented parts cannot be pruned, so they are always included.
        """
        table = self._tables[name]
        removed_df = self.read_segments(name, predicate)
        remaining_parts = tuple(
            part for part in table.parts if part.segment and not predicate(part.segment)
        )
        self._tables[name] = StoredTable(table.ddl, remaining_parts)
        return removed_df

    def last_id(self, name: str) -> int | None:
        """Return the table's maximum generated id, or None if it is unrecorded or a later write invalidated it."""
        return self._tables[name].last_id

    def note_last_id(self, name: str, last_id: int | None) -> None:
        """Record the table's maximum id so the next writer can avoid a table scan."""
        self._tables[name] = replace(self._tables[name], last_id=last_id)

    def publish(self, batch: int | None = None) -> Database:
        """Commit all writes atomically. Fails if another job has published here since this revision was created."""
        write_manifest(
            self.spark,
            self.folder,
            Manifest(self._tables, self.previous.number + 1, batch),
        )
        return Database(self.spark, self.folder)

    def _new_path(self, name: str) -> str:
        return files.new_unique_path(f"{self.parts_folder}/{name}")

    def _add(self, name: str, rows: DataFrame, parts: Iterable[Part]) -> DataFrame:
        table = self._tables.get(name) or StoredTable(_build_ddl(name, rows))
        self._tables[name] = StoredTable(table.ddl, (*table.parts, *parts))
        return read_parts(self.spark, name, table.ddl, parts)


def _select_declared_columns(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(TABLES[name].columns) if name in TABLES else rows


def _build_ddl(name: str, rows: DataFrame) -> str:
    if name in TABLES:
        return TABLES[name].ddl
    return ", ".join(f"`{column}` {data_type}" for column, data_type in rows.dtypes)
