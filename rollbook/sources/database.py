"""Read a directory of tables using their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.errors import MissingTableError, SchemaMismatchError
from rollbook.plans.joins import union_all
from rollbook.schema import TABLES, Table
from rollbook.sources import files
from rollbook.sources.manifest import Part, StoredTable, read_manifest

Folder = str | os.PathLike
Tables = Mapping[str, DataFrame]
Source = Folder | Tables

_EXPORT_SUFFIX = ".parquet"


class Database(Tables):
    """A snapshot of a directory's tables at the time it was opened, keyed by table name.

    The directory is either an export, with a ``NAME.parquet`` file or directory for each table,
    or the output of a job, whose latest manifest lists the tables.
    """

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, os.fspath(folder))
        self.manifest = read_manifest(spark, self.folder)
        # List each table's files only once so that every step of a job sees the same files.
        self._read = cache(partial(read_parts, spark))

    def __contains__(self, name: object) -> bool:
        if self.manifest:
            return name in self.manifest.tables
        return name in TABLES and files.exists(self.spark, self._export_path(name))

    def __iter__(self) -> Iterator[str]:
        names = self.manifest.tables if self.manifest else TABLES
        return (name for name in names if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        stored_table = self.stored(name)
        return self._read(name, stored_table.ddl, stored_table.parts)

    def stored(self, name: str) -> StoredTable:
        """Return the schema and data paths of a table."""
        if name not in self:
            raise MissingTableError(f"{self.folder} holds no table {name!r}")
        if self.manifest:
            return self.manifest.tables[name]
        return StoredTable(TABLES[name].ddl, (Part(self._export_path(name)),))

    def _export_path(self, name: object) -> str:
        return f"{self.folder}/{name}{_EXPORT_SUFFIX}"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a directory, or return ``source`` as is if it already maps names to DataFrames."""
    return source if isinstance(source, Mapping) else Database(spark, source)


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Iterable[Iterable] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema)


def read_parts(
    spark: SparkSession, name: str, ddl: str, parts: Iterable[Part]
) -> DataFrame:
    """Read table parts with the given schema, validating externally written parts first."""
    paths = [part.path for part in parts]
    dfs = [
        _read_export(spark, name, path)
        for path in paths
        if path.endswith(_EXPORT_SUFFIX)
    ]
    if job_output_paths := [
        path for path in paths if not path.endswith(_EXPORT_SUFFIX)
    ]:
        dfs.append(spark.read.schema(ddl).parquet(*job_output_paths))
    return union_all(dfs) if dfs else create_literal_df(spark, ddl)


def _read_export(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Validate and read an export separately, since it may be partitioned, even by an undeclared column."""
    _verify_export(spark, name, path, files.get_modification_time(spark, path))
    return (
        spark.read.schema(TABLES[name].ddl)
        .parquet(path)
        .selectExpr(*TABLES[name].columns)
    )


@lru_cache(maxsize=256)
def _verify_export(
    spark: SparkSession, name: str, path: str, _modified_at: int
) -> None:
    """Validate an export's schema from a single Parquet footer, cached per modification time."""
    verify_columns(TABLES[name], spark.read.parquet(path), path)


def verify_columns(table: Table, df: DataFrame, source_name: str) -> None:
    """Raise unless ``df`` has every declared column and type. Spark would otherwise read missing columns as null."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'missing')}, expected {column.type}"
        for column in table.fields
        if actual_types.get(column.name) != column.type
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{source_name} does not hold the table {table.name}: {'; '.join(mismatches)}"
        )
