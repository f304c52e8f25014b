"""Replay a registration period's interleaved enroll, grade and drop requests in request order.

The three request types can be processed separately. A drop references an enrollment id, which is
known in advance even if a request has yet to create the enrollment, so the drop that would end
each enrollment can be precomputed. Only seat allocation must then run in order. After that, every
enrollment has a validity interval, and grades and drops are validated by joining against it.

Ties on ``request_seq`` are ordered enroll, then grade, then drop.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT
from rollbook.functions.grades import is_valid_grade
from rollbook.functions.values import first_matching_label, null_as_false
from rollbook.operators.ordered import OrderedGroups, nearest_non_null
from rollbook.operators.seats import FOREVER, UNLIMITED, admit_claims
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import (
    skew_join,
    prefilter_by_keys,
    union_all,
    with_match_flag,
)
from rollbook.plans.lineage import materialize
from rollbook.schema import (
    ACTIONS,
    CHANGE_REQUESTS,
    ENROLLMENT,
    ENROLL_REQUESTS,
    GRADE_REQUESTS,
)
from rollbook.sources.changes import read_requests
from rollbook.sources.database import Folder, Source, Tables
from rollbook.sources.records import (
    OFFERING_STUDENT_KEY,
    get_requested_enrollments,
    get_requested_offering_seats,
)
from rollbook.sources.revision import Revision
from rollbook.writes.audit import AUDITED_IDS, record_writes
from rollbook.writes.deletes import get_delete_requests, prefilter_attendance
from rollbook.writes.enroll import new_enrollment_id, new_enrollments, require_free_ids
from rollbook.writes.grading import with_latest_grades

# Request types, in the same order as the audit actions INSERT, UPDATE and DELETE.
KINDS = ("enroll", "grade", "delete")

_BEFORE_ANY_CALL = -1


def registration_replay(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
    changed_by: str = ACCOUNT,
) -> DataFrame:
    """Apply enrollments, grades and drops in request order, so that drops free seats for later requests.

    Writes the final enrollment table and one audit record per successful request. Returns each
    request's ``kind`` and ``outcome``, which are also written to ``registration_outcomes``.
    """
    revision = Revision.of(spark, database, output)
    enroll_requests, grade_requests, changes = (
        read_requests(spark, table, requests, revision)
        for table in (ENROLL_REQUESTS, GRADE_REQUESTS, CHANGE_REQUESTS)
    )
    drops = get_delete_requests(changes, ENROLLMENT)
    effective_drops = materialize(_get_effective_drops(drops, revision))
    enroll_outcomes = _decide_enrolls(revision, enroll_requests, effective_drops)
    created = new_enrollments(
        enroll_outcomes.filter("outcome = 'ok'"),
        "held_until",
        F.col("request_seq").alias("held_from"),
    )

    grades_and_drops = union_all(
        [
            grade_requests.withColumn("kind", F.lit("grade")),
            drops.withColumn("kind", F.lit("delete")),
        ]
    )
    existing = _with_held_until(
        get_requested_enrollments(
            revision, grades_and_drops, "student_id", "offering_id"
        ),
        effective_drops,
    )
    intervals = union_all(
        [existing.withColumn("held_from", F.lit(_BEFORE_ANY_CALL)), created]
    )
    all_outcomes = union_all(
        [
            enroll_outcomes.withColumn("kind", F.lit("enroll")),
            _decide_grades_and_drops(grades_and_drops, intervals),
        ]
    )
    columns = ["kind", "request_seq", "outcome", *AUDITED_IDS, "grade", "requested_at"]
    outcomes = revision.append("registration_outcomes", all_outcomes.select(columns))

    successes = outcomes.filter("outcome = 'ok'").withColumn(
        "step", F.array_position(F.lit(list(KINDS)), F.col("kind"))
    )
    remaining = skew_join(
        union_all([revision["enrollment"].distinct(), created]),
        effective_drops,
        "enrollment_id",
        "left_anti",
    )
    action = F.element_at(F.lit(list(ACTIONS)), F.col("step").cast("int"))
    run_concurrently(
        spark,
        partial(require_free_ids, revision["enrollment"], created),
        lambda: revision.replace(
            "enrollment",
            with_latest_grades(remaining, successes.filter("kind = 'grade'")),
        ),
        lambda: record_writes(
            revision, successes, action, ["request_seq", "step"], changed_by
        ),
    )
    revision.publish()
    return outcomes.select("kind", "request_seq", "outcome")


def _get_effective_drops(drops: DataFrame, tables: Tables) -> DataFrame:
    """Return the first drop that would delete each enrollment if it exists, unless attendance rows block it."""
    # A drop cannot delete an enrollment created by a later request. Generated ids embed the creating request_seq.
    created_seq = F.regexp_extract("enrollment_id", r"\AENR([0-9]{12,})\z", 1).try_cast(
        "bigint"
    )
    first_drops = (
        drops.filter(~null_as_false(F.col("request_seq") < created_seq))
        .groupBy("enrollment_id")
        .agg(F.min("request_seq").alias("held_until"))
    )
    return first_drops.join(
        prefilter_attendance(tables, drops).select("enrollment_id").distinct(),
        "enrollment_id",
        "left_anti",
    )


def _with_held_until(enrollments: DataFrame, effective_drops: DataFrame) -> DataFrame:
    joined = skew_join(enrollments, effective_drops, "enrollment_id", "left")
    return joined.withColumn("held_until", F.coalesce("held_until", F.lit(FOREVER)))


def _is_before_end(end_col: str) -> Column:
    return null_as_false(F.col("request_seq") <= F.col(end_col))


def _prevalidate_enrolls(
    tables: Tables, requests: DataFrame, effective_drops: DataFrame
) -> DataFrame:
    """Add the offering's remaining capacity as ``room``, and an ``outcome`` where existing data rules out the request."""
    existing_pairs = (
        _with_held_until(
            prefilter_by_keys(tables["enrollment"], requests, OFFERING_STUDENT_KEY),
            effective_drops,
        )
        .groupBy(OFFERING_STUDENT_KEY)
        .agg(F.max("held_until").alias("stored_until"))
    )
    available_seats = F.coalesce(
        F.col("max_capacity") - F.col("seats_taken"), F.lit(UNLIMITED)
    )
    availability = get_requested_offering_seats(tables, requests).select(
        "offering_id", available_seats.alias("room")
    )
    enroll_requests = _with_held_until(
        requests.withColumn("enrollment_id", new_enrollment_id()), effective_drops
    )
    students = prefilter_by_keys(tables["student"], requests, "student_id")
    flagged = with_match_flag(
        skew_join(enroll_requests, existing_pairs, OFFERING_STUDENT_KEY, "left"),
        students,
        "student_id",
        "has_student",
    )
    rejection_rules = {
        "no_student": ~F.col("has_student"),
        "no_offering": F.isnull("room"),
        "duplicate": _is_before_end("stored_until"),
    }
    outcome = first_matching_label(rejection_rules).alias("outcome")
    return skew_join(flagged, availability, "offering_id", "left").select(
        *enroll_requests.columns, "room", outcome
    )


def _decide_enrolls(
    tables: Tables, requests: DataFrame, effective_drops: DataFrame
) -> DataFrame:
    """Return the enrollment requests with their ``outcome``."""
    prevalidated = materialize(_prevalidate_enrolls(tables, requests, effective_drops))
    pending = prevalidated.filter("outcome IS NULL")
    released_seats = get_requested_enrollments(
        tables, effective_drops, "offering_id"
    ).join(effective_drops, "enrollment_id")
    admitted, attempts = run_concurrently(
        pending.sparkSession,
        lambda: admit_claims(
            pending.select(*OFFERING_STUDENT_KEY, "request_seq", "held_until", "room"),
            released_seats.selectExpr("offering_id", "held_until AS request_seq"),
        ),
        lambda: OrderedGroups.of(pending, OFFERING_STUDENT_KEY, "request_seq"),
    )
    attempts = attempts.transform(
        lambda df: with_match_flag(df, admitted, "request_seq", "admitted")
    )
    with_prior_admission = attempts.with_preceding(
        seated_until=nearest_non_null(F.when(F.col("admitted"), F.col("held_until")))
    )
    outcome = first_matching_label(
        {"ok": F.col("admitted"), "duplicate": _is_before_end("seated_until")},
        otherwise="full",
    )
    resolved = materialize(
        with_prior_admission.rows.withColumn("outcome", outcome).select(
            prevalidated.columns
        )
    )
    return prevalidated.filter("outcome IS NOT NULL").union(resolved)


def _decide_grades_and_drops(
    grades_and_drops: DataFrame, intervals: DataFrame
) -> DataFrame:
    is_grade = F.col("kind") == "grade"
    rejection_rules = {
        "not_found": ~null_as_false(
            F.col("request_seq").between(F.col("held_from"), F.col("held_until"))
        ),
        "invalid": is_grade & ~is_valid_grade("grade"),
        "blocked": ~is_grade & (F.col("request_seq") < F.col("held_until")),
    }
    joined = skew_join(
        grades_and_drops,
        intervals.select(*AUDITED_IDS, "held_from", "held_until"),
        "enrollment_id",
        "left",
    )
    return joined.withColumn(
        "outcome", first_matching_label(rejection_rules, otherwise="ok")
    )
