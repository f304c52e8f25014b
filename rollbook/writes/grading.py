"""Apply grade updates in bulk, with the same results as processing the requests sequentially.

Each request is validated independently. Order only determines which grade is stored: the last valid one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT
from rollbook.functions.grades import is_valid_grade
from rollbook.functions.values import first_matching_label, sort_key
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import skew_join
from rollbook.schema import GRADE_REQUESTS, UPDATE
from rollbook.sources.changes import CALL_ORDER, read_requests
from rollbook.sources.database import Folder, Source, Tables, open_tables
from rollbook.sources.periods import merge_enrollments
from rollbook.sources.records import get_requested_enrollments
from rollbook.sources.revision import Revision
from rollbook.writes.audit import record_writes

# Result messages for a grade request, in evaluation order. The success message is followed by
# the grade as submitted.
NOT_FOUND = "Error: Enrollment record not found"
INVALID_GRADE = "Error: Invalid grade provided"
GRADED = "Success: Grade updated to "

OUTCOMES = "grade_outcomes"
RESULT_COLUMNS = ["request_seq", "enrollment_id", "grade", "result"]


def grade_outcomes(
    spark: SparkSession, database: Source, requests: Source | None = None
) -> DataFrame:
    """Dry-run the grade requests and return their results without writing anything."""
    tables = open_tables(spark, database)
    return decide_grades(
        tables, read_requests(spark, GRADE_REQUESTS, requests, tables)
    ).select(RESULT_COLUMNS)


def update_grades(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Validate the grade requests, merge each enrollment's latest valid grade and audit every update.

    A grade must be on the grading scale, ignoring case and accents, and is stored as submitted.
    Returns each request's result, which is also written to ``grade_outcomes``.
    """
    revision = Revision.of(spark, database, output)
    grade_requests = read_requests(spark, GRADE_REQUESTS, requests, revision)
    outcomes = apply_grades(revision, grade_requests, CALL_ORDER, changed_by)
    revision.publish()
    return outcomes.select(RESULT_COLUMNS)


def grade_apply(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
) -> DataFrame:
    """Write and return only the enrollment table, deduplicated and with the grade requests applied."""
    tables = open_tables(spark, database)
    revision = Revision.apart_from(spark, database, output)
    valid_requests = read_requests(spark, GRADE_REQUESTS, requests, tables).filter(
        is_valid_grade("grade")
    )
    enrollments = revision.replace(
        "enrollment",
        with_latest_grades(tables["enrollment"].distinct(), valid_requests),
    )
    revision.publish()
    return enrollments


def audit_updates(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Append and return the UPDATE audit records for successful requests, without updating the grades.

    A request is audited even if it repeats the current grade or is overwritten later.
    """
    revision = Revision.of(spark, database, output)
    outcomes = decide_grades(
        revision, read_requests(spark, GRADE_REQUESTS, requests, revision)
    )
    audit_records = record_writes(
        revision, filter_successful(outcomes), UPDATE, CALL_ORDER, changed_by
    )
    revision.publish()
    return audit_records


def decide_grades(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the requests with their ``result`` and their enrollment's student, offering and date."""
    enrollments = get_requested_enrollments(
        tables, requests, "student_id", "offering_id", "enrollment_date"
    )
    rejection_rules = {
        NOT_FOUND: F.isnull("found"),
        INVALID_GRADE: ~is_valid_grade("grade"),
    }
    return (
        skew_join(
            requests,
            enrollments.withColumn("found", F.lit(True)),
            "enrollment_id",
            "left",
        )
        .withColumn(
            "result",
            first_matching_label(
                rejection_rules, otherwise=F.concat(F.lit(GRADED), "grade")
            ),
        )
        .drop("found")
    )


def apply_grades(
    revision: Revision, requests: DataFrame, order_by: Sequence[str], changed_by: str
) -> DataFrame:
    """Add the outcomes, merged grades and audit records to a revision. Returns the outcomes."""
    outcomes = revision.append(OUTCOMES, decide_grades(revision, requests))
    updates = filter_successful(outcomes)
    run_concurrently(
        revision.spark,
        lambda: merge_enrollments(
            revision,
            updates,
            lambda stored: with_latest_grades(stored, updates, order_by),
        ),
        lambda: record_writes(revision, updates, UPDATE, order_by, changed_by),
    )
    return outcomes


def filter_successful(outcomes: DataFrame) -> DataFrame:
    """Filter the outcomes to successful grade updates."""
    return outcomes.filter(F.col("result").startswith(GRADED))


def with_latest_grades(
    enrollments: DataFrame, updates: DataFrame, order_by: Sequence[str] = CALL_ORDER
) -> DataFrame:
    """Set each enrollment's grade from its latest update, if it has one."""
    latest_grades = updates.groupBy("enrollment_id").agg(
        F.max_by("grade", sort_key(order_by)).alias("new_grade")
    )
    joined = skew_join(enrollments, latest_grades, "enrollment_id", "left")
    return joined.withColumn("grade", F.coalesce("new_grade", "grade")).drop(
        "new_grade"
    )
