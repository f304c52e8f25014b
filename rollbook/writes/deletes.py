"""Delete enrollments and students, preserving their history in the audit trail."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT
from rollbook.functions.values import first_matching_label
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import (
    skew_join,
    prefilter_by_keys,
    union_all,
    with_match_flag,
)
from rollbook.plans.lineage import materialize
from rollbook.schema import CHANGE_REQUESTS, DELETE, ENROLLMENT, STUDENT, Table
from rollbook.sources.changes import CALL_ORDER, filter_changes, read_requests
from rollbook.sources.database import Folder, Source, Tables
from rollbook.sources.periods import merge_enrollments
from rollbook.sources.records import get_requested_enrollments
from rollbook.sources.revision import Revision
from rollbook.writes.audit import AUDITED_IDS, record_writes


def delete_enrollments(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Delete the requested enrollments unless attendance rows reference them, and audit each delete.

    Returns each request's outcome (``deleted``, ``blocked`` or ``not_found``), which is also
    written to ``delete_outcomes``.
    """
    revision = Revision.of(spark, database, output)
    changes = read_requests(spark, CHANGE_REQUESTS, requests, revision)
    outcomes = revision.append("delete_outcomes", _decide_deletes(revision, changes))
    deleted = outcomes.filter("outcome = 'deleted'")
    run_concurrently(
        spark,
        lambda: merge_enrollments(
            revision, deleted, partial(_exclude_keys, deleted, "enrollment_id")
        ),
        lambda: record_writes(revision, deleted, DELETE, CALL_ORDER, changed_by),
    )
    revision.publish()
    return outcomes.drop("enrollment_date", "requested_at")


def audit_deletes(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Append and return the DELETE audit records for successful requests, without deleting the enrollments."""
    revision = Revision.of(spark, database, output)
    outcomes = _decide_deletes(
        revision, read_requests(spark, CHANGE_REQUESTS, requests, revision)
    )
    audit_records = record_writes(
        revision, outcomes.filter("outcome = 'deleted'"), DELETE, CALL_ORDER, changed_by
    )
    revision.publish()
    return audit_records


def purge_students(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Delete the requested students, cascading to enrollments and attendance, and audit each enrollment.

    The three tables are updated atomically, so readers never see orphaned rows. Returns the
    deleted row counts per student, which are also written to ``purged_students``.
    """
    revision = Revision.of(spark, database, output)
    deletes = get_delete_requests(
        read_requests(spark, CHANGE_REQUESTS, requests, revision), STUDENT
    )
    first_requests = deletes.groupBy("student_id").agg(
        F.min("request_seq").alias("request_seq"),
        F.min_by("requested_at", "request_seq").alias("requested_at"),
    )
    student_rows, enrollment_rows = (
        prefilter_by_keys(revision[name], deletes, "student_id")
        for name in ("student", "enrollment")
    )
    row_counts = student_rows.groupBy("student_id").agg(
        F.count("*").alias("student_rows")
    )
    students = materialize(first_requests.join(row_counts, "student_id"))
    enrollments = enrollment_rows.select(*AUDITED_IDS, "enrollment_date").distinct()
    enrollments = materialize(skew_join(enrollments, students, "student_id"))
    summary = _build_purge_summary(
        students, enrollments, prefilter_attendance(revision, enrollments)
    )

    purged, *_ = run_concurrently(
        spark,
        lambda: revision.append("purged_students", summary),
        lambda: revision.replace(
            "student", _exclude_keys(students, "student_id", revision["student"])
        ),
        lambda: merge_enrollments(
            revision, enrollments, partial(_exclude_keys, students, "student_id")
        ),
        lambda: revision.replace(
            "attendance",
            _exclude_keys(enrollments, "enrollment_id", revision["attendance"]),
        ),
        lambda: record_writes(
            revision, enrollments, DELETE, [*CALL_ORDER, "enrollment_id"], changed_by
        ),
    )
    revision.publish()
    return purged


def get_delete_requests(changes: DataFrame, table: Table) -> DataFrame:
    """Return a table's delete requests, with ``row_key`` aliased to its primary key column."""
    return filter_changes(changes, table, DELETE).select(
        "request_seq", F.col("row_key").alias(table.key), "requested_at"
    )


def prefilter_attendance(tables: Tables, enrollments: DataFrame) -> DataFrame:
    """Return all attendance rows, valid or not, for the given enrollments. May include false positives."""
    return prefilter_by_keys(tables["attendance"], enrollments, "enrollment_id")


def _decide_deletes(tables: Tables, changes: DataFrame) -> DataFrame:
    """Return each delete's outcome. Only an enrollment's first request can succeed; later ones then get ``not_found``."""
    requests = get_delete_requests(changes, ENROLLMENT)
    detail_cols = ["student_id", "offering_id", "enrollment_date"]
    first_requests = requests.groupBy("enrollment_id").agg(
        F.min("request_seq").alias("first_seq")
    )
    targets = first_requests.join(
        get_requested_enrollments(tables, requests, *detail_cols), "enrollment_id"
    )
    targets = with_match_flag(
        targets, prefilter_attendance(tables, requests), "enrollment_id", "blocked"
    )
    is_deleted = ~F.col("blocked") & (F.col("request_seq") == F.col("first_seq"))
    return skew_join(requests, targets, "enrollment_id", "left").select(
        "request_seq",
        "enrollment_id",
        first_matching_label(
            {"deleted": is_deleted, "blocked": F.col("blocked")}, otherwise="not_found"
        ).alias("outcome"),
        *(F.when(is_deleted, F.col(column)).alias(column) for column in detail_cols),
        "requested_at",
    )


def _exclude_keys(keys: DataFrame, column: str, stored: DataFrame) -> DataFrame:
    return skew_join(stored, keys.select(column), column, "left_anti")


def _build_purge_summary(
    students: DataFrame, enrollments: DataFrame, attendance: DataFrame
) -> DataFrame:
    attendance_ids = (
        skew_join(attendance, enrollments, "enrollment_id")
        .select("student_id", "attendance_id")
        .distinct()
    )
    deleted_dfs = [
        students.select("student_id", "student_rows"),
        enrollments.select("student_id", "enrollment_id"),
        attendance_ids,
    ]
    return (
        union_all(deleted_dfs)
        .groupBy("student_id")
        .agg(
            F.sum("student_rows").alias("student_rows"),
            F.count("enrollment_id").alias("enrollments"),
            F.count("attendance_id").alias("marks"),
        )
    )
