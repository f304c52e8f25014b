"""Scan every record table in full to validate its schema and profile row and null counts."""

from __future__ import annotations

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from rollbook.errors import SchemaMismatchError
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import union_all
from rollbook.schema import RECORD_TABLES, Table
from rollbook.sources.database import Database, Folder, create_literal_df

_PROFILE_SCHEMA = "table_name string, column_name string, position int, data_type string, row_count bigint, null_count bigint"

# An arbitrary non-null SQL literal for each declared type.
_DEFAULT_LITERALS = {
    "string": "''",
    "int": "0",
    "bigint": "0L",
    "date": "DATE '1970-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1970-01-01'",
}


def scan_table(spark: SparkSession, database: Folder) -> DataFrame:
    """Profile each column of the record tables: position, type, row count and null count.

    Opening a table validates the schema of only one of its files. This job validates all of them.

    Raises:
        SchemaMismatchError: A file is missing a declared column or stores it with a different type.
    """
    tables = Database(spark, database)
    table_counts = run_concurrently(
        spark,
        *(partial(_get_validated_counts, tables, table) for table in RECORD_TABLES),
    )
    profile = [
        (
            table.name,
            field.name,
            position,
            field.type,
            counts["_rows"],
            counts["_rows"] - counts[field.name],
        )
        for table, counts in zip(RECORD_TABLES, table_counts)
        for position, field in enumerate(table.fields, start=1)
    ]
    return create_literal_df(spark, _PROFILE_SCHEMA, profile)


def _get_validated_counts(tables: Database, table: Table) -> Row:
    df = tables[table.name]
    if len(df.inputFiles()) <= 1:
        return _count_rows_and_values(df)

    paths = [part.path for part in tables.stored(table.name).parts]
    _validate_schemas_merge(tables.spark, table, paths)
    # A column missing from a file reads as null unless it has a default, so compare counts with and without defaults.
    counts = _count_rows_and_values(df)
    reader_with_defaults = tables.spark.read.schema(_schema_with_defaults(table))
    if counts != _count_rows_and_values(
        union_all(
            reader_with_defaults.parquet(path).select(table.columns) for path in paths
        )
    ):
        raise SchemaMismatchError(
            f"a file of the table {table.name} in {tables.folder} lacks a declared column"
        )
    return counts


def _count_rows_and_values(df: DataFrame) -> Row:
    """Return the total row count and the non-null count of each column."""
    return df.selectExpr(
        "count(*) AS _rows", *(f"count({column}) AS {column}" for column in df.columns)
    ).first()


def _validate_schemas_merge(
    spark: SparkSession, table: Table, paths: list[str]
) -> None:
    try:
        spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(*paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatchError(
            f"the files of the table {table.name} disagree on the type of a column"
        ) from error


def _schema_with_defaults(table: Table) -> StructType:
    schema = StructType.fromDDL(table.ddl)
    for struct_field, field in zip(schema, table.fields):
        struct_field.metadata = {"EXISTS_DEFAULT": _DEFAULT_LITERALS[field.type]}
    return schema
