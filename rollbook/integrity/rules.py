"""Validate incoming rows against their table's declared rules before they are written.

Each step adds one boolean flag column per rule, which is true where the row violates it. A job then
reduces the flags to either the first violated rule or a list of all violated rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import fold, is_email, normalize_label
from rollbook.functions.values import (
    any_true,
    first_matching_label,
    type_mismatch_sql,
    size_sql,
)
from rollbook.operators.portions import repartition_and_aggregate, match_in_portions
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import skew_join, prefilter_by_keys, with_match_flag
from rollbook.plans.lineage import materialize
from rollbook.schema import ATTENDANCE, COURSE, STUDENT, TABLES, Field, Table
from rollbook.sources.changes import is_assigned_sql, cast_to_declared_types
from rollbook.sources.database import Tables
from rollbook.sources.records import drop_nulls

# Rules in priority order, used to select a row's first violation.
RULES = (
    "email_format",
    "not_null",
    "length",
    "type",
    "status",
    "credits_positive",
    "date_check",
    "primary_key",
    "unique",
    "foreign_key",
)

_FLAG_PREFIX = "breaks_"


def failed_checks(table: Table) -> dict[str, Column]:
    """Map each of the table's check constraints to a condition that is true if a typed row fails it. Nulls pass."""
    checks = {}
    if table is STUDENT:
        checks["email_format"] = ~is_email("email")
    if table is COURSE:
        checks["credits_positive"] = F.col("credits") <= 0
    if table is ATTENDANCE:
        checks["status"] = (
            F.isnotnull("status")
            & normalize_label("status", table["status"].labels).isNull()
        )
    if table.ascending:
        start_column, end_column = table.ascending
        checks["date_check"] = F.col(end_column) <= F.col(start_column)
    return checks


def has_missing_required_value(table: Table) -> Column:
    """Return whether any required column other than the primary key is null."""
    return any_true(f"{field.name} IS NULL" for field in table.fields if field.required)


def has_overlong_value(table: Table) -> Column:
    """Return whether any string exceeds its column's length limit."""
    return any_true(
        f"{size_sql(field)} > {field.max_size}"
        for field in table.fields
        if field.max_size
    )


def normalized_key_columns(table: Table, columns: Sequence[str]) -> dict[str, Column]:
    """Return the key columns normalized for comparison, keyed by temporary column name."""
    return {
        f"_key_{column}": fold(column) if table[column].loose else F.col(column)
        for column in columns
    }


def flag_values(rows: DataFrame, table: Table) -> DataFrame:
    """Flag row-level rule violations in typed rows."""
    conditions = {
        "not_null": has_missing_required_value(table),
        "length": has_overlong_value(table),
    }
    return _add_violation_flags(rows, conditions | failed_checks(table))


def flag_submitted_values(
    requests_df: DataFrame, table: Table, is_update: str = "false"
) -> DataFrame:
    """Flag row-level rule violations in raw requests, and cast their values to the declared types.

    Inserts must provide the required columns and any key that is not generated. Requests matching
    the SQL predicate ``is_update`` may omit those columns, but must not set them to null.
    """
    has_missing_value = any_true(
        f"{field.name} IS NULL AND if({is_update}, {is_assigned_sql(field.name)}, {not field.generated})"
        for field in table.fields
        if field.required or field.name == table.key
    )
    has_type_mismatch = any_true(
        type_mismatch_sql(field.name, field.type)
        for field in table.fields
        if field.type != "string"
    )
    flagged_df = _add_violation_flags(
        requests_df,
        {
            "not_null": has_missing_value,
            "length": has_overlong_value(table),
            "type": has_type_mismatch,
        },
    )
    return _add_violation_flags(
        cast_to_declared_types(flagged_df, table), failed_checks(table)
    )


def flag_keys(
    rows: DataFrame,
    table: Table,
    stored: DataFrame | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Flag rows that duplicate the primary key or a unique key of another incoming or stored row.

    Null primary keys are also flagged, unless ``numbered`` indicates that ids are generated later. Duplicate
    keys are materialized first, so that Spark knows their size and shuffles the rows only if there are many.
    """
    keys_by_flag = {
        f"_clash_{rule}": normalized_key_columns(table, columns)
        for rule, columns in table.unique.items()
    }
    conditions = {"unique": any_true(keys_by_flag)}
    if not numbered:
        keys_by_flag["_clash"] = normalized_key_columns(table, [table.key])
        conditions["primary_key"] = any_true(["_clash", f"{table.key} IS NULL"])

    duplicate_checks = [
        partial(materialize, find_duplicate_keys(rows, key, stored))
        for key in keys_by_flag.values()
    ]
    for (flag, key), duplicates_df in zip(
        keys_by_flag.items(), run_concurrently(rows.sparkSession, *duplicate_checks)
    ):
        rows = skew_join(
            rows.withColumns(key),
            duplicates_df.withColumn(flag, F.lit(True)),
            key,
            "left",
        ).drop(*key)
    return _add_violation_flags(rows, conditions).drop(*keys_by_flag)


def flag_foreign_keys(
    rows: DataFrame,
    table: Table,
    parent_tables: Tables,
    prefilter_df: DataFrame | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Flag rows with a foreign key that has no match in ``parent_tables``.

    For a small batch, also pass the rows as ``prefilter_df`` to avoid shuffling most unreferenced parent keys.
    For a full table, pass its scan as ``sized_like`` to limit the number of rows per task.
    """
    fields_by_flag = {f"_known_{field.name}": field for field in table.references}
    for flag, field in fields_by_flag.items():
        keys_df = get_parent_keys(field, parent_tables)
        flag_matches = (
            with_match_flag
            if sized_like is None
            else partial(match_in_portions, sized_like=sized_like)
        )
        rows = flag_matches(
            rows,
            (
                keys_df
                if prefilter_df is None
                else prefilter_by_keys(keys_df, prefilter_df, field.name)
            ),
            field.name,
            flag,
        )
    is_orphan = any_true(
        f"{field.name} IS NOT NULL AND NOT {flag}"
        for flag, field in fields_by_flag.items()
    )
    return _add_violation_flags(rows, {"foreign_key": is_orphan}).drop(*fields_by_flag)


def get_parent_keys(foreign_key: Field, tables: Tables) -> DataFrame:
    """Return the parent table's primary keys, aliased to the foreign key column name."""
    return tables[foreign_key.parent].selectExpr(
        f"{TABLES[foreign_key.parent].key} AS {foreign_key.name}"
    )


def find_duplicate_keys(
    rows: DataFrame, key: Mapping[str, Column], stored: DataFrame | None = None
) -> DataFrame:
    """Return duplicate values of ``key``, including all that repeat within ``rows`` or are shared with ``stored``.

    Keys that contain a null never conflict. Uses a grouped count instead of a window, so that
    partial aggregation shrinks hot keys before the shuffle.
    """
    keys_df = drop_nulls(rows.withColumns(key).select(*key), *key)
    if stored is not None:
        keys_df = keys_df.union(
            prefilter_by_keys(stored.withColumns(key).select(*key), keys_df, key)
        )
    counts_df = repartition_and_aggregate(
        keys_df, key, [F.count("*").alias("count")], sized_like=rows
    )
    return counts_df.filter("count > 1").drop("count")


def first_violated_rule(flagged_df: DataFrame, rules: Sequence[str] = RULES) -> Column:
    """Return the first of ``rules`` that the row violates, or null if there is none."""
    return first_matching_label(_get_violation_flags(flagged_df, rules))


def broken_rules(flagged_df: DataFrame) -> Column:
    """Return an array of all rules that the row violates, sorted by name."""
    labels = [
        F.when(flag, rule).otherwise("")
        for rule, flag in _get_violation_flags(flagged_df, sorted(RULES)).items()
    ]
    return F.array_remove(F.array(*labels), "")


def _add_violation_flags(
    rows: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {_FLAG_PREFIX + rule: condition for rule, condition in conditions.items()}
    )


def _get_violation_flags(
    flagged_df: DataFrame, rules: Sequence[str]
) -> dict[str, Column]:
    existing_columns = set(flagged_df.columns)
    return {
        rule: F.col(_FLAG_PREFIX + rule)
        for rule in rules
        if _FLAG_PREFIX + rule in existing_columns
    }
