"""Helpers for writing small test databases and reading results as plain dicts and tuples."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rollbook.schema import TABLES

Rows = list[dict]
Campus = dict[str, Rows]

FIRST_REQUEST_TIME = datetime(2025, 1, 6, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ASSIGNMENTS = pa.list_(
    pa.struct([("column_name", pa.string()), ("raw_value", pa.string())])
)


def make_rows(columns: str, *values: tuple) -> Rows:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from space-separated column names and one tuple per row."""
    return spark.createDataFrame(pa.Table.from_pylist(make_rows(columns, *rows)))


def make_request(request_seq: int, **fields) -> dict:
    """Build a request, by default timestamped ``request_seq`` seconds into the first delivery."""
    requested_at = FIRST_REQUEST_TIME + timedelta(seconds=request_seq)
    return {
        "request_seq": request_seq,
        "requested_at": requested_at,
        "delivery_no": 1,
    } | fields


def change(
    request_seq: int,
    action: str,
    table: str,
    row_key: str | None = None,
    statement=None,
    **values,
) -> dict:
    """Build a change request. It gets its own statement ID unless ``statement`` is given."""
    return make_request(
        request_seq,
        statement_id=-1 - request_seq if statement is None else statement,
        table_name=table,
        action_type=action,
        row_key=row_key,
        assignments=[
            {"column_name": name, "raw_value": value} for name, value in values.items()
        ],
    )


def write_file(path: Path, table: str, rows: Rows) -> None:
    """Write rows to Parquet using the table's declared schema. Missing columns are null."""
    schema = pa.schema(
        (field.name, _ARROW_TYPES.get(field.type, _ASSIGNMENTS))
        for field in TABLES[table].fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_database(folder: Path, tables: Campus) -> Path:
    """Write all declared tables to a folder. Tables that are not provided are written empty."""
    for name in TABLES:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def read_database(folder: Path) -> Campus:
    """Read all declared tables from an export folder."""
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in TABLES
    }


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as dicts, preserving row order."""
    return df.toArrow().to_pylist()


def values(rows: DataFrame | Rows, columns: str | None = None) -> list[tuple]:
    """Return rows as tuples of the space-separated columns (all by default), sorted with nulls first."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    projected_rows = [
        tuple(row.get(name) for name in (columns.split() if columns else row))
        for row in rows
    ]
    return sorted(
        projected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def index_by_key(rows: DataFrame | Rows, key: str, column: str) -> dict:
    """Map each ``key`` value to its ``column`` value, asserting that the keys are unique."""
    pairs = values(rows, f"{key} {column}")
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in an export folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point rounding."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in values(expected.to_pylist())
    ]
    assert values(actual.to_pylist()) == expected_rows


def assert_result(
    df: DataFrame, expected_schema: str, expected_rows: list[tuple]
) -> None:
    """Assert that column names, types and rows match. Expected rows must follow the sort order of ``values``."""
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    assert values(df) == expected_rows
