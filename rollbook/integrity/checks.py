"""Find stored rows that violate a declared rule.

Most checks return *violations*: ``table_name``, ``rule``, ``row_key`` (the row's primary key)
and ``value`` (the offending value), all as strings. Valid tables produce no rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.grades import is_valid_grade
from rollbook.functions.values import (
    any_true,
    first_matching_label,
    null_as_false,
    type_mismatch_sql,
    size_sql,
)
from rollbook.integrity.rules import (
    failed_checks,
    has_overlong_value,
    normalized_key_columns,
    has_missing_required_value,
    get_parent_keys,
    find_duplicate_keys,
)
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import skew_join, prefilter_by_keys, union_all
from rollbook.plans.lineage import materialize
from rollbook.schema import (
    ATTENDANCE,
    COURSE,
    ENROLLMENT,
    INSERT,
    RECORD_TABLES,
    SEMESTER,
    STUDENT,
    UPDATE,
    Field,
    Table,
)
from rollbook.sources.changes import explode_assignments, is_last_assignment
from rollbook.sources.database import Source, create_literal_df, open_tables
from rollbook.sources.records import drop_nulls

# Rules reported for unparseable strings, mapped to the data types they cover. Timestamps are not checked.
_TYPE_RULES = {"date": ["date"], "integer": ["int", "bigint"]}


def check_primary_key(spark: SparkSession, database: Source) -> DataFrame:
    """Find null and duplicate primary keys in all record tables. ``value`` is the row count."""
    tables = open_tables(spark, database)

    def find_violations(table: Table) -> DataFrame:
        invalid_df = (
            tables[table.name]
            .groupBy(table.key)
            .count()
            .filter(f"{table.key} IS NULL OR count > 1")
        )
        return _select_violations(
            invalid_df,
            table,
            f"if({table.key} IS NULL, 'null_key', 'repeated_key')",
            "count",
        )

    return union_all(map(find_violations, RECORD_TABLES))


def check_unique(spark: SparkSession, database: Source) -> DataFrame:
    """Find all rows with a duplicate department name, teacher email or student email.

    Values are compared within each table, ignoring case and accents.
    """
    tables = open_tables(spark, database)

    def find_violations(table: Table, rule: str, column: str) -> DataFrame:
        df = tables[table.name]
        key = normalized_key_columns(table, [column])
        duplicates_df = skew_join(
            df.withColumns(key), find_duplicate_keys(df, key), key, "left_semi"
        )
        return _select_violations(duplicates_df, table, f"'{rule}'", column)

    return union_all(
        find_violations(table, rule, *key)
        for table, rule, key in _unique_keys()
        if len(key) == 1
    )


def check_unique_composite(spark: SparkSession, database: Source) -> DataFrame:
    """Find offerings, enrollments and attendance records whose composite key appears under multiple ids.

    Exact duplicate rows are not violations here; the primary key check reports them.
    """
    tables = open_tables(spark, database)

    def find_violations(table: Table, rule: str, key: tuple[str, ...]) -> DataFrame:
        df = drop_nulls(tables[table.name], *key).select(table.key, *key)
        has_multiple_ids = (F.min(table.key) < F.max(table.key)).alias("several_ids")
        duplicate_keys_df = materialize(
            df.groupBy(*key).agg(has_multiple_ids).filter("several_ids")
        )
        duplicates_df = skew_join(
            prefilter_by_keys(df, duplicate_keys_df, key),
            duplicate_keys_df,
            key,
            "left_semi",
        )
        return _select_violations(
            duplicates_df.distinct(), table, f"'{rule}'", _concat_columns_sql(key)
        )

    checks = [
        partial(find_violations, table, rule, key)
        for table, rule, key in _unique_keys()
        if len(key) > 1
    ]
    return union_all(run_concurrently(spark, *checks))


def check_not_null(spark: SparkSession, database: Source) -> DataFrame:
    """Find nulls in required columns other than primary keys. Empty strings are allowed."""
    tables = open_tables(spark, database)

    def find_violations(table: Table) -> DataFrame:
        name_exprs = (
            f"if({field.name} IS NULL, '{field.name}', NULL)"
            for field in table.fields
            if field.required
        )
        invalid_df = tables[table.name].filter(has_missing_required_value(table))
        missing_df = invalid_df.selectExpr(
            table.key, f"explode(array({', '.join(name_exprs)})) AS column_name"
        )
        return _select_violations(
            drop_nulls(missing_df, "column_name"), table, "column_name", "NULL"
        )

    return union_all(
        find_violations(table)
        for table in RECORD_TABLES
        if any(field.required for field in table.fields)
    )


def check_foreign_key(spark: SparkSession, database: Source) -> DataFrame:
    """Find rows whose foreign key has no matching parent row. Null foreign keys are allowed."""
    tables = open_tables(spark, database)

    def find_violations(table: Table, foreign_key: Field) -> DataFrame:
        child_df = drop_nulls(tables[table.name], foreign_key.name)
        orphans_df = skew_join(
            child_df,
            get_parent_keys(foreign_key, tables).distinct(),
            foreign_key.name,
            "left_anti",
        )
        return _select_violations(
            orphans_df, table, f"'{foreign_key.name}'", foreign_key.name
        )

    return union_all(
        find_violations(table, foreign_key)
        for table in RECORD_TABLES
        for foreign_key in table.references
    )


def check_credits(spark: SparkSession, database: Source) -> DataFrame:
    """Find courses with zero or negative credits."""
    invalid_df = open_tables(spark, database)["course"].filter(
        failed_checks(COURSE)["credits_positive"]
    )
    return _select_violations(invalid_df, COURSE, "'credits_positive'", "credits")


def check_email_format(spark: SparkSession, database: Source) -> DataFrame:
    """Find students whose email lacks an ``@`` with a dot somewhere after it."""
    invalid_df = open_tables(spark, database)["student"].filter(
        failed_checks(STUDENT)["email_format"]
    )
    return _select_violations(invalid_df, STUDENT, "'email_format'", "email").distinct()


def check_semester_dates(spark: SparkSession, database: Source) -> DataFrame:
    """Find semesters that end on or before their start date."""
    invalid_df = open_tables(spark, database)["semester"].filter(
        failed_checks(SEMESTER)["date_check"]
    )
    return _select_violations(
        invalid_df, SEMESTER, "'date_check'", _concat_columns_sql(SEMESTER.ascending)
    )


def check_attendance_status(spark: SparkSession, database: Source) -> DataFrame:
    """Find attendance records whose status is not Present, Absent or Late, ignoring case and accents."""
    invalid_df = open_tables(spark, database)["attendance"].filter(
        failed_checks(ATTENDANCE)["status"]
    )
    return _select_violations(
        invalid_df, ATTENDANCE, "'valid_status'", "status"
    ).distinct()


def check_grade(spark: SparkSession, database: Source) -> DataFrame:
    """Find stored grades that are not on the grade scale, ignoring case and accents.

    These are warnings: only grade requests enforce the scale, and loads accept such rows.
    """
    invalid_df = open_tables(spark, database)["enrollment"].filter(
        F.isnotnull("grade") & ~is_valid_grade("grade")
    )
    return _select_violations(
        invalid_df, ENROLLMENT, "'valid_grade'", "grade"
    ).distinct()


def check_lengths(spark: SparkSession, database: Source) -> DataFrame:
    """Find stored strings that exceed their column's length limit, reporting ``size`` and ``max_size``."""
    tables = open_tables(spark, database)

    def get_value_sizes(table: Table) -> DataFrame:
        size_structs = ", ".join(
            f"struct('{field.name}' AS rule, {size_sql(field)} AS size, {field.max_size} AS max_size)"
            for field in table.fields
            if field.max_size
        )
        invalid_df = tables[table.name].filter(has_overlong_value(table))
        return invalid_df.selectExpr(
            f"'{table.name}' AS table_name",
            _row_key_sql(table),
            f"inline(array({size_structs}))",
        )

    violations_df = union_all(map(get_value_sizes, RECORD_TABLES)).filter(
        "size > max_size"
    )
    return violations_df.select("table_name", "rule", "row_key", "size", "max_size")


def check_types(spark: SparkSession, database: Source) -> DataFrame:
    """Find values in insert and update requests that violate their column's type or length limit.

    The reported rule is ``date``, ``integer`` or ``length``. Values are not trimmed before validation.
    """
    changes_df = open_tables(spark, database)["change_requests"].filter(
        F.col("action_type").isin(INSERT, UPDATE)
    )
    column_specs_df = create_literal_df(
        spark,
        "table_name string, column_name string, type string, chars int, octets int",
        [
            (table.name, f.name, f.type, f.chars, f.octets)
            for table in RECORD_TABLES
            for f in table.fields
        ],
    )
    conditions = {
        "length": F.expr(
            "char_length(raw_value) > chars OR octet_length(raw_value) > octets"
        )
    }
    for name, dtypes in _TYPE_RULES.items():
        conditions[name] = any_true(
            f"type = '{dtype}' AND {type_mismatch_sql('raw_value', dtype)}"
            for dtype in dtypes
        )
    rule = first_matching_label(conditions)
    # Invalid values are rare, so check only those for a later assignment that overrides them.
    is_reported = F.when(rule.isNotNull(), is_last_assignment())
    return (
        explode_assignments(changes_df, "request_seq", "table_name")
        .join(F.broadcast(column_specs_df), ["table_name", "column_name"])
        .filter(null_as_false(is_reported))
        .select(
            "request_seq",
            "table_name",
            "column_name",
            rule.alias("rule"),
            F.col("raw_value").alias("value"),
        )
    )


def _unique_keys() -> list[tuple[Table, str, tuple[str, ...]]]:
    return [
        (table, rule, key)
        for table in RECORD_TABLES
        for rule, key in table.unique.items()
    ]


def _concat_columns_sql(columns: tuple[str, ...]) -> str:
    return f"concat_ws('|', {', '.join(f'string({column})' for column in columns)})"


def _row_key_sql(table: Table) -> str:
    return f"string({table.key}) AS row_key"


def _select_violations(
    df: DataFrame, table: Table, rule_sql: str, value_sql: str
) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{rule_sql} AS rule",
        _row_key_sql(table),
        f"string({value_sql}) AS value",
    )
