"""Streaming request processing. Requests are applied in order of delivery, then ``request_seq``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT
from rollbook.functions.text import is_email
from rollbook.functions.values import first_matching_label, null_as_false, sort_key
from rollbook.plans.joins import skew_join, prefilter_by_keys, with_match_flag
from rollbook.plans.lineage import materialize
from rollbook.schema import CHANGE_REQUESTS, ENROLL_REQUESTS, GRADE_REQUESTS, STUDENT
from rollbook.sources.changes import (
    ARRIVAL_ORDER,
    get_raw_inserts,
    cast_to_declared_types,
)
from rollbook.sources.database import Folder
from rollbook.sources.records import SEAT_LEDGER, count_seats_taken
from rollbook.sources.revision import Revision
from rollbook.streaming.runner import StreamJob
from rollbook.writes import enroll, grading

_STORED_STUDENTS = "stored_students"
_REFUSED_STUDENTS = "refused_students"


def stream_enrollments(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    inbox: Folder | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Process streamed enrollment requests, writing an enrollment and an audit record for each accepted one.

    Seat counts carry over between batches in ``seat_ledger``, so existing enrollments are counted
    only once, in the first batch. Returns the results of all requests processed so far.
    """

    def apply_batch(revision: Revision, requests: DataFrame, _number: int) -> None:
        if SEAT_LEDGER not in revision:
            revision.append(SEAT_LEDGER, count_seats_taken(revision))
        results = enroll.apply_enrollments(
            revision, requests, ARRIVAL_ORDER, changed_by
        )
        revision.append(
            SEAT_LEDGER,
            results.filter(F.col("result") == enroll.ENROLLED)
            .groupBy("offering_id")
            .count(),
        )

    job = StreamJob(
        ENROLL_REQUESTS,
        {enroll.OUTCOMES: f"{ENROLL_REQUESTS.ddl}, result string"},
        apply_batch,
    )
    outcomes = job.run(spark, database, output, inbox)[enroll.OUTCOMES]
    return outcomes.select(
        "request_seq", "delivery_no", "student_id", "offering_id", "result"
    )


def stream_grades(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    inbox: Folder | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Apply streamed grade requests to the enrollment table and record them in the audit trail.

    The table is partitioned by enrollment month, and each batch rewrites only the affected partitions.
    Returns the results of all requests processed so far; ``is_final`` flags those that set the current grade.
    """

    def apply_batch(revision: Revision, requests: DataFrame, batch_id: int) -> None:
        batch_df = requests.withColumn("batch", F.lit(batch_id).cast("bigint"))
        grading.apply_grades(revision, batch_df, ARRIVAL_ORDER, changed_by)

    extra_columns_ddl = "batch bigint, student_id string, offering_id string, enrollment_date date, result string"
    job = StreamJob(
        GRADE_REQUESTS,
        {grading.OUTCOMES: f"{GRADE_REQUESTS.ddl}, {extra_columns_ddl}"},
        apply_batch,
    )
    outcomes = job.run(spark, database, output, inbox)[grading.OUTCOMES]
    latest_request_seq = F.max_by(
        "request_seq", sort_key(["batch", *ARRIVAL_ORDER])
    ).alias("request_seq")
    latest_updates = (
        grading.filter_successful(outcomes)
        .groupBy("enrollment_id")
        .agg(latest_request_seq)
    )
    return with_match_flag(
        outcomes.select(grading.RESULT_COLUMNS),
        latest_updates,
        "request_seq",
        "is_final",
    )


def stream_new_students(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    inbox: Folder | None = None,
) -> DataFrame:
    """Validate the email addresses of streamed student inserts and deduplicate by student id.

    Each request is either ``stored`` or rejected as ``invalid_email``, ``missing_value`` or
    ``duplicate_id``; no other constraint is checked. Raw values are written to ``stored_students``
    or ``refused_students``, and accepted rows are also appended to the student table. Returns the
    outcomes of all requests processed so far.
    """
    schema = ", ".join(
        [
            "request_seq bigint",
            *(f"{column} string" for column in [*STUDENT.columns, "outcome"]),
        ]
    )
    job = StreamJob(
        CHANGE_REQUESTS,
        dict.fromkeys([_STORED_STUDENTS, _REFUSED_STUDENTS], schema),
        _admit_students,
    )
    output_db = job.run(spark, database, output, inbox)
    outcomes = output_db[_STORED_STUDENTS].union(output_db[_REFUSED_STUDENTS])
    return outcomes.select("request_seq", "student_id", "email", "outcome")


def _admit_students(revision: Revision, changes: DataFrame, _number: int) -> None:
    error_conditions = {
        "invalid_email": ~is_email("email"),
        "missing_value": F.isnull("student_id") | F.isnull("email"),
    }
    columns = [
        *ARRIVAL_ORDER,
        *STUDENT.columns,
        first_matching_label(error_conditions).alias("fault"),
    ]
    inserts = materialize(get_raw_inserts(changes, STUDENT).select(columns))
    arrival_key = sort_key(ARRIVAL_ORDER)
    first_arrivals = (
        inserts.filter("fault IS NULL")
        .groupBy("student_id")
        .agg(F.min(arrival_key).alias("first_arrival"))
    )
    existing_ids = (
        prefilter_by_keys(revision["student"], inserts, "student_id")
        .select("student_id")
        .distinct()
    )

    is_accepted = null_as_false(arrival_key == F.col("first_arrival"))
    outcome = F.coalesce(
        "fault", F.when(is_accepted, "stored").otherwise("duplicate_id")
    )
    outcomes = skew_join(
        inserts,
        first_arrivals.join(existing_ids, "student_id", "left_anti"),
        "student_id",
        "left",
    ).select("request_seq", *STUDENT.columns, outcome.alias("outcome"))
    accepted_df = revision.append_split(
        _STORED_STUDENTS, _REFUSED_STUDENTS, outcomes, F.col("outcome") == "stored"
    )
    revision.append("student", cast_to_declared_types(accepted_df, STUDENT))
