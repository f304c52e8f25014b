"""Helpers for reading and parsing the request tables.

A change request lists its new values as strings in ``assignments``. If a column is assigned more than
once, the last value is used. Omitting a column is not the same as setting it to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.values import any_true, try_parse_sql
from rollbook.schema import INSERT, Field, Table
from rollbook.sources.database import Source, Tables, open_tables

# Batch jobs apply requests in sequence order. A stream cannot wait for late-arriving
# requests, so it applies them in arrival order instead.
CALL_ORDER = ("request_seq",)
ARRIVAL_ORDER = ("delivery_no", "request_seq")


def read_requests(
    spark: SparkSession, table: Table, requests: Source | None, database: Tables
) -> DataFrame:
    """Read a request table from ``requests``, or from ``database`` if ``requests`` is None."""
    return (database if requests is None else open_tables(spark, requests))[table.name]


def filter_changes(changes: DataFrame, table: Table, action: str) -> DataFrame:
    """Filter change requests to the given table and action type."""
    return changes.filter(f"table_name = '{table.name}' AND action_type = '{action}'")


def is_assigned_sql(column: str) -> str:
    """Return a SQL predicate that is true if the request assigns the column, even to null."""
    return f"coalesce(array_contains(assignments.column_name, '{column}'), false)"


def assigned_value_sql(column: str) -> str:
    """Return a SQL expression for the last raw value assigned to the column, or null if omitted."""
    position_from_end = (
        f"int(array_position(reverse(assignments.column_name), '{column}'))"
    )
    return f"get(reverse(assignments.raw_value), {position_from_end} - 1)"


def is_assigned(*columns: str) -> Column:
    """Return a predicate that is true if the request assigns any of the columns."""
    return any_true(map(is_assigned_sql, columns))


def assigned_value(column: str) -> Column:
    """Return the last raw value assigned to the column, or null if omitted."""
    return F.expr(assigned_value_sql(column))


def assigned_value_or_default(field: Field) -> Column:
    """Return the raw value to insert, using the field's default only if the column is omitted."""
    if field.default is None:
        return assigned_value(field.name)
    return F.when(is_assigned(field.name), assigned_value(field.name)).otherwise(
        field.default
    )


def explode_assignments(changes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per assignment, with the given columns plus ``column_name`` and ``raw_value``."""
    changes_with_names = changes.select(
        *columns, "assignments", F.col("assignments.column_name").alias("names")
    )
    exploded = changes_with_names.select(
        *columns, "names", F.posexplode("assignments").alias("place", "entry")
    )
    return exploded.select(*columns, "names", "place", "entry.*")


def is_last_assignment() -> Column:
    """Return a predicate that is true if an ``explode_assignments`` row is the last assignment to its column."""
    return F.array_position(F.reverse("names"), F.col("column_name")) == F.size(
        "names"
    ) - F.col("place")


def get_raw_inserts(changes: DataFrame, table: Table) -> DataFrame:
    """Return the insert requests for a table, with the table's columns added as raw strings."""
    columns = {field.name: assigned_value_or_default(field) for field in table.fields}
    return filter_changes(changes, table, INSERT).withColumns(columns)


def cast_to_declared_types(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's raw string columns to their declared types. Unparseable values become null."""
    return raw_df.withColumns(
        {
            field.name: F.expr(try_parse_sql(field.name, field.type))
            for field in table.fields
        }
    )
