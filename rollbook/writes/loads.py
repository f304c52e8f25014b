"""Validated bulk loads.

Rows are validated as a set: all rows with a duplicate key are rejected, so row order does not
matter. Rejected rows are written to ``NAME_quarantine`` with the rejection reason. With
``abort_on_error``, any rejected row aborts the load and only the quarantine table is published.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT, LOADED_AT
from rollbook.errors import LoadAbortedError, UsageError
from rollbook.functions.text import normalize_label
from rollbook.integrity import rules
from rollbook.integrity.checks import check_grade
from rollbook.operators.numbering import with_serial_ids
from rollbook.plans.concurrency import in_background, run_concurrently
from rollbook.plans.joins import union_all
from rollbook.plans.lineage import materialize
from rollbook.reports.views import register_views
from rollbook.schema import (
    ATTENDANCE,
    CHANGE_REQUESTS,
    ENROLLMENT,
    ENROLLMENT_AUDIT,
    INSERT,
    RECORD_TABLES,
    STUDENT,
    Table,
)
from rollbook.sources.changes import (
    CALL_ORDER,
    read_requests,
    get_raw_inserts,
    cast_to_declared_types,
)
from rollbook.sources.database import Database, Folder, Source, Tables, open_tables
from rollbook.sources.revision import Revision
from rollbook.writes.audit import record_writes

log = logging.getLogger(__name__)

# The audit trail is written by the jobs, never loaded.
LOADABLE_TABLES = {
    table.name: table for table in RECORD_TABLES if table is not ENROLLMENT_AUDIT
}

# Attendance has no free-text columns to check, and foreign key violations take precedence over duplicates.
_MARK_RULES = ("not_null", "type", "status", "foreign_key", "unique")


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that holds the rejected rows of ``table``."""
    return f"{table.name}_quarantine"


def load_database(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    changed_by: str = ACCOUNT,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Build a consistent database from raw tables and register its views.

    Parent tables load first, and rejections cascade to child rows. Each accepted enrollment is
    audited. Grades outside the grading scale are accepted and listed in ``grade_warnings``.
    Returns the number of rows read, accepted and quarantined for each table.
    """
    raw = Database(spark, database)
    revision = Revision.apart_from(spark, database, output)
    revision.create(ENROLLMENT_AUDIT.name, ENROLLMENT_AUDIT.ddl)
    # Duplicate key checks need no other table, so large tables are checked while their parents load.
    key_checks = (
        partial(rules.flag_keys, raw[name], table)
        for name, table in LOADABLE_TABLES.items()
    )
    with in_background(spark, *key_checks) as futures:
        key_futures = dict(zip(LOADABLE_TABLES, futures))
        for level in _iter_dependency_levels():
            loads = [
                partial(
                    _load_raw, revision, table, key_futures[table.name].result(), raw
                )
                for table in level
            ]
            run_concurrently(spark, *loads)
    run_concurrently(
        spark,
        lambda: record_writes(
            revision,
            revision["enrollment"],
            INSERT,
            ["enrollment_id"],
            changed_by,
            loaded_at,
        ),
        lambda: _warn_on_invalid_grades(revision),
    )
    loaded = revision.publish()
    register_views(spark, loaded)
    return union_all(_compute_load_counts(loaded, table) for table in RECORD_TABLES)


def load_students(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    abort_on_error: bool = False,
) -> DataFrame:
    """Load the raw student file into an empty table and return each row's rule violations."""
    raw = Database(spark, database)
    revision = Revision.apart_from(spark, database, output)
    validated = materialize(
        _validate_raw(STUDENT, rules.flag_keys(raw["student"], STUDENT), raw)
    )
    rejected = revision.append(
        quarantine_table_name(STUDENT), validated.filter("size(broken) > 0")
    )
    if abort_on_error and not rejected.isEmpty():
        revision.create(STUDENT.name, STUDENT.ddl)
        _abort(revision, STUDENT)
    revision.append(STUDENT.name, validated.filter("size(broken) = 0"))
    results = (
        revision.publish()["student"]
        .withColumn("broken", F.array())
        .unionByName(rejected)
    )
    return results.select(
        "student_id", "email", (F.size("broken") == 0).alias("accepted"), "broken"
    )


def load_table(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    table: str = "course",
    changed_by: str = ACCOUNT,
    abort_on_error: bool = False,
) -> DataFrame:
    """Append the requested inserts to an existing table, validating them against it and its parent tables.

    Omitted columns take their default, generated ids continue from the existing ones in request
    order, and new enrollments are audited. Returns each request's ``request_seq``, its row, and
    the first rule it violates as ``error``.
    """
    if table not in LOADABLE_TABLES:
        raise UsageError(
            f"cannot load {table!r}; choose one of {', '.join(LOADABLE_TABLES)}"
        )
    table_def = LOADABLE_TABLES[table]
    revision = Revision.of(spark, database, output)
    validated = _validate_inserts(
        revision, table_def, read_requests(spark, CHANGE_REQUESTS, requests, revision)
    )
    write_quarantine = partial(
        revision.append,
        quarantine_table_name(table_def),
        validated.filter("error IS NOT NULL"),
    )
    if abort_on_error and not validated.filter("error IS NOT NULL").isEmpty():
        write_quarantine()
        _abort(revision, table_def)

    accepted = _prepare_for_storage(
        validated.filter("error IS NULL").drop("assignments"), table_def, revision
    )
    writes = [write_quarantine, partial(revision.append, table, accepted)]
    if table_def is ENROLLMENT:
        writes.append(
            partial(record_writes, revision, accepted, INSERT, CALL_ORDER, changed_by)
        )
    rejected, *_ = run_concurrently(spark, *writes)
    revision.publish()
    return union_all([accepted, rejected]).select(
        "request_seq", *table_def.columns, "error"
    )


def load_enrollments(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    changed_by: str = ACCOUNT,
    abort_on_error: bool = False,
) -> DataFrame:
    """Append submitted enrollments to the existing table, audit them and return each one's ``error``.

    Unlike an enrollment request, a load enforces neither capacity nor the grading scale.
    """
    results = load_table(
        spark, database, output, requests, ENROLLMENT.name, changed_by, abort_on_error
    )
    return results.select("request_seq", "enrollment_id", "status", "error")


def load_attendance(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    abort_on_error: bool = False,
) -> DataFrame:
    """Append submitted attendance rows and return each one's new id and status, or its ``error``."""
    results = load_table(
        spark,
        database,
        output,
        requests,
        ATTENDANCE.name,
        abort_on_error=abort_on_error,
    )
    stored_cols = (
        F.when(F.isnull("error"), F.col(column)).alias(column)
        for column in ("attendance_id", "status")
    )
    return results.select("request_seq", *stored_cols, "error")


def apply_defaults(spark: SparkSession, database: Source) -> DataFrame:
    """Return the submitted enrollments as typed, unvalidated rows. Status defaults to Active only if omitted."""
    raw_inserts = get_raw_inserts(
        open_tables(spark, database)["change_requests"], ENROLLMENT
    )
    return cast_to_declared_types(raw_inserts, ENROLLMENT).select(
        "request_seq", *ENROLLMENT.columns
    )


def assign_ids(spark: SparkSession, database: Source) -> DataFrame:
    """Assign attendance rows a sequential ``new_id`` after the existing ids, ordered by enrollment, date and old id."""
    attendance = open_tables(spark, database)["attendance"]
    deduplicated = attendance.select(
        "attendance_id", "enrollment_id", "attendance_date"
    ).distinct()
    order_by = ["enrollment_id", "attendance_date", "attendance_id"]
    return with_serial_ids(
        deduplicated, "new_id", order_by, after=attendance.select("attendance_id")
    )


def _iter_dependency_levels() -> Iterator[list[Table]]:
    """Yield the loadable tables in topological levels, each depending only on earlier levels."""
    sorter = TopologicalSorter(
        {
            name: [field.parent for field in table.references]
            for name, table in LOADABLE_TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [LOADABLE_TABLES[name] for name in ready]
        sorter.done(*ready)


def _load_raw(revision: Revision, table: Table, keyed: DataFrame, raw: Tables) -> None:
    """Load raw rows already flagged by the key checks, quarantining invalid ones with their violations in ``broken``."""
    validated = _validate_raw(table, keyed, revision, sized_like=raw[table.name])
    revision.append_split(
        table.name, quarantine_table_name(table), validated, F.size("broken") == 0
    )


def _validate_raw(
    table: Table, keyed: DataFrame, parents: Tables, sized_like: DataFrame | None = None
) -> DataFrame:
    flagged = rules.flag_values(
        rules.flag_foreign_keys(keyed, table, parents, sized_like=sized_like), table
    )
    return flagged.select(*table.columns, rules.broken_rules(flagged).alias("broken"))


def _validate_inserts(tables: Tables, table: Table, changes: DataFrame) -> DataFrame:
    """Return the requested inserts as typed rows, with their raw input and first ``error``."""
    raw_inserts = get_raw_inserts(changes, table)
    has_generated_key = table[table.key].generated
    if has_generated_key:
        # The load generates the ids, so submitted ids are discarded before parsing.
        raw_inserts = raw_inserts.withColumn(table.key, F.lit(None).cast("string"))
    inserts = materialize(rules.flag_submitted_values(raw_inserts, table))
    flagged = rules.flag_foreign_keys(
        rules.flag_keys(inserts, table, tables[table.name], has_generated_key),
        table,
        tables,
        inserts,
    )
    error = rules.first_violated_rule(
        flagged, _MARK_RULES if table is ATTENDANCE else rules.RULES
    ).alias("error")
    return materialize(
        flagged.select(
            "request_seq", "requested_at", "assignments", *table.columns, error
        )
    )


def _prepare_for_storage(
    accepted: DataFrame, table: Table, tables: Tables
) -> DataFrame:
    """Normalize the accepted rows' labels to their declared spelling and assign any generated ids."""
    label_exprs = {
        field.name: normalize_label(field.name, field.labels)
        for field in table.fields
        if field.labels
    }
    accepted = accepted.withColumns(label_exprs)
    if table[table.key].generated:
        return with_serial_ids(
            accepted, table.key, CALL_ORDER, after=tables[table.name].select(table.key)
        )
    return accepted


def _abort(revision: Revision, table: Table) -> None:
    quarantine_name = quarantine_table_name(table)
    rejected_count = revision.publish()[quarantine_name].count()
    raise LoadAbortedError(
        f"{rejected_count} rows break a rule, so none was added; see {quarantine_name} in {revision.folder}"
    )


def _warn_on_invalid_grades(revision: Revision) -> None:
    invalid_count = revision.append(
        "grade_warnings", check_grade(revision.spark, revision)
    ).count()
    if invalid_count:
        log.warning(
            "%d enrollments were loaded with a grade off the scale; see grade_warnings",
            invalid_count,
        )


def _compute_load_counts(loaded: Tables, table: Table) -> DataFrame:
    table_names = (
        [table.name]
        if table is ENROLLMENT_AUDIT
        else [table.name, quarantine_table_name(table)]
    )
    accepted_flags = union_all(
        loaded[name].selectExpr(f"{name == table.name} AS accepted")
        for name in table_names
    )
    return accepted_flags.selectExpr(
        f"'{table.name}' AS table_name",
        f"{'0L' if table is ENROLLMENT_AUDIT else 'count(*)'} AS rows_read",
        "count_if(accepted) AS rows_accepted",
        "count_if(NOT accepted) AS rows_quarantined",
    )
