"""Helpers for parsing input strings into declared types and combining conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.schema import Field

# The only accepted formats. A plain cast would also accept whitespace padding, '2024-1-5' or just a year.
_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": _DATE,
    "timestamp_ntz": _DATE + " [0-9]{2}(:[0-9]{2}){2}",
}


def try_parse_sql(column: str, data_type: str) -> str:
    """Build SQL that parses a string column as ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return column
    return rf"CASE WHEN {column} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z' THEN try_cast({column} AS {data_type}) END"


def type_mismatch_sql(column: str, data_type: str) -> str:
    """Build a SQL predicate that matches non-null strings that cannot be parsed as ``data_type``."""
    return f"{column} IS NOT NULL AND {try_parse_sql(column, data_type)} IS NULL"


def size_sql(field: Field) -> str:
    """Build SQL for the length of a field's value, in bytes or characters to match its limit."""
    return (
        f"octet_length({field.name})" if field.octets else f"char_length({field.name})"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def sort_key(order_columns: Sequence[str]) -> Column:
    """Combine the columns into a single sort key that compares them in order."""
    return (
        F.col(order_columns[0]) if len(order_columns) == 1 else F.struct(*order_columns)
    )


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def any_true(conditions: Iterable[str]) -> Column:
    """Return whether any of the SQL conditions is true. The result is never null."""
    return null_as_false(F.expr(" OR ".join(conditions) or "false"))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))
