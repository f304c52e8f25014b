"""Apply multi-row student inserts atomically and update student contact details."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import INVALID_EMAIL, fold, is_email
from rollbook.functions.values import first_matching_label, null_as_false
from rollbook.integrity.rules import (
    first_violated_rule,
    flag_foreign_keys,
    flag_submitted_values,
)
from rollbook.operators.statements import Cells, run_in_turn
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import skew_join, prefilter_by_keys, with_match_flag
from rollbook.plans.lineage import materialize
from rollbook.schema import CHANGE_REQUESTS, STUDENT, UPDATE
from rollbook.sources.changes import (
    assigned_value,
    filter_changes,
    is_assigned,
    read_requests,
    get_raw_inserts,
)
from rollbook.sources.database import Folder, Source
from rollbook.sources.revision import Revision

CONTACT_DETAILS = ("email", "phone", "address")

# Rejection reasons for contact updates, in addition to INVALID_EMAIL.
MISSING_EMAIL = "Email is required"
UNKNOWN_STUDENT = "Student not found"

_SMALL_CONFLICT_SIZE = 16


def insert_students_atomic(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
) -> DataFrame:
    """Run multi-row student inserts in order, applying each statement atomically.

    A statement is ``invalid`` if any row fails row-level validation, and a ``duplicate`` if an id or
    email repeats within it or already exists in the table or an earlier *stored* statement. Returns
    each statement's outcome, which is also written to ``statement_outcomes``.
    """
    revision = Revision.of(spark, database, output)
    raw_inserts = get_raw_inserts(
        read_requests(spark, CHANGE_REQUESTS, requests, revision), STUDENT
    )
    flagged = flag_foreign_keys(
        flag_submitted_values(raw_inserts, STUDENT), STUDENT, revision
    )
    is_invalid = first_violated_rule(flagged).isNotNull()
    inserts = materialize(
        flagged.select(
            "statement_id", "request_seq", *STUDENT.columns, is_invalid.alias("invalid")
        )
    )

    outcomes = revision.append(
        "statement_outcomes", _decide_statements(inserts, revision["student"])
    )
    revision.append(
        "student",
        skew_join(
            inserts, outcomes.filter("outcome = 'stored'"), "statement_id", "left_semi"
        ),
    )
    revision.publish()
    return outcomes


def _decide_statements(inserts: DataFrame, students: DataFrame) -> DataFrame:
    """Return the outcome of each insert statement.

    Order-independent rejections are found by aggregation. Of the remaining statements, only those
    that conflict on a unique key are evaluated sequentially.
    """
    claims = (
        _build_unique_key_claims(inserts, "statement_id")
        .groupBy("statement_id", "cell")
        .count()
    )
    existing_keys = prefilter_by_keys(
        _build_unique_key_claims(students), _build_unique_key_claims(inserts), "cell"
    )
    duplicate_keys = with_match_flag(claims, existing_keys, "cell", "taken").filter(
        "taken OR count > 1"
    )
    statements = inserts.groupBy("statement_id").agg(
        F.count("*").alias("row_count"),
        F.min("request_seq").alias("turn"),
        F.bool_or("invalid").alias("invalid"),
    )
    statements = materialize(
        with_match_flag(statements, duplicate_keys, "statement_id", "clashes")
    )

    pending = statements.filter("NOT invalid AND NOT clashes").select(
        "statement_id", "turn"
    )
    pending_claims = _build_unique_key_claims(
        skew_join(inserts, pending, "statement_id"), "turn"
    )
    key_accesses = _find_conflicting_claims(pending_claims).selectExpr(
        "turn",
        "cell",
        "true AS reads",
        "true AS writes",
        "0L AS holders",
        "string(NULL) AS content",
    )
    rejected_turns = run_in_turn(
        materialize(key_accesses), _claim_all_or_none, "turn bigint"
    )

    rejection_rules = {
        "invalid": F.col("invalid"),
        "duplicate": F.col("clashes") | F.col("beaten"),
    }
    return with_match_flag(statements, rejected_turns, "turn", "beaten").select(
        "statement_id",
        "row_count",
        first_matching_label(rejection_rules, otherwise="stored").alias("outcome"),
    )


def _build_unique_key_claims(students: DataFrame, *columns: str) -> DataFrame:
    """Explode each student into one ``cell`` row per unique key: the id and the normalized email."""
    unique_keys = F.array(
        F.concat(F.lit("id:"), "student_id"), F.concat(F.lit("email:"), fold("email"))
    )
    return students.select(*columns, F.explode(unique_keys).alias("cell"))


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on unique keys that appear in more than one statement.

    Keys shared by the same small set of statements resolve identically, so they are merged into
    one. This reduces a very large statement that was submitted twice to a single claim.
    """
    conflicts = skew_join(
        claims, claims.groupBy("cell").count().filter("count > 1"), "cell"
    )
    is_small = F.col("count") <= _SMALL_CONFLICT_SIZE
    turns_by_key = (
        conflicts.filter(is_small)
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    merged = (
        turns_by_key.select("turns")
        .distinct()
        .selectExpr("explode(turns) AS turn", "string(turns) AS cell")
    )
    return merged.unionByName(conflicts.filter(~is_small).drop("count"))


def _claim_all_or_none(claims: list[Any], cells: Cells) -> Iterator[tuple[int]]:
    """Reserve all of a statement's keys, or yield its ``turn`` if an earlier statement holds any of them."""
    if any(cells.holders(claim.cell) for claim in claims):
        yield (claims[0].turn,)
    else:
        for claim in claims:
            cells.add(claim.cell, 1)


def update_students(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    requests: Source | None = None,
) -> DataFrame:
    """Merge email, phone and address updates in request order, rejecting any that leave an invalid email.

    If a row's stored email is missing or malformed, its updates are rejected until one sets a valid
    email. Rejected requests are written to ``refused_student_changes`` with a reason. Returns each
    student row's final contact details with its ``applied`` and ``refused`` request counts.
    """
    revision = Revision.of(spark, database, output)
    students = revision["student"].withColumn(
        "had_email", null_as_false(is_email("email"))
    )
    changes = materialize(
        _flag_contact_changes(read_requests(spark, CHANGE_REQUESTS, requests, revision))
    )
    merged = _merge_contact_changes(students, changes)
    run_concurrently(
        spark,
        lambda: revision.replace("student", merged),
        lambda: revision.append(
            "refused_student_changes", _get_rejected_changes(students, changes)
        ),
    )
    revision.publish()
    return merged.select("student_id", *CONTACT_DETAILS, "applied", "refused")


def _flag_contact_changes(changes: DataFrame) -> DataFrame:
    """Return the contact update requests with ``sound`` and ``repaired`` flags.

    ``sound`` is true unless the request sets an invalid email. ``repaired`` is true from the student's
    first valid email update onward. A row with a valid stored email accepts every ``sound`` request
    and any other row requires both flags, so requests need no sequential processing.
    """
    updates = filter_changes(changes, STUDENT, UPDATE).filter(
        is_assigned(*CONTACT_DETAILS)
    )
    updates = updates.select(
        "request_seq",
        F.col("row_key").alias("student_id"),
        "assignments",
        "requested_at",
    )
    sets_valid_email = null_as_false(is_email(assigned_value("email")))
    first_repairs = (
        updates.filter(sets_valid_email)
        .groupBy("student_id")
        .agg(F.min("request_seq").alias("repair_seq"))
    )
    flags = {
        "sound": sets_valid_email | ~is_assigned("email"),
        "repaired": null_as_false(F.col("request_seq") >= F.col("repair_seq")),
    }
    return (
        skew_join(updates, first_repairs, "student_id", "left")
        .withColumns(flags)
        .drop("repair_seq")
    )


def _merge_contact_changes(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Return students with their final contact details and their ``applied`` and ``refused`` request counts."""
    is_valid = F.col("sound")
    had_email = F.col("had_email")

    def latest_change(column: str) -> Column:
        change = F.struct(
            "request_seq", "repaired", assigned_value(column).alias("value")
        )
        return F.max(F.when(is_valid & is_assigned(column), change)).alias(
            f"last_{column}"
        )

    def final_value(column: str) -> Column:
        latest = F.col(f"last_{column}")
        return F.when(
            latest.isNotNull() & (had_email | latest["repaired"]), latest["value"]
        ).otherwise(F.col(column))

    per_student = changes.groupBy("student_id").agg(
        F.count("*").alias("requests"),
        F.count_if(is_valid).alias("all_sound"),
        F.count_if(is_valid & F.col("repaired")).alias("sound_once_repaired"),
        *map(latest_change, CONTACT_DETAILS),
    )
    details = {column: final_value(column) for column in CONTACT_DETAILS}
    applied = F.when(had_email, F.col("all_sound")).otherwise(
        F.col("sound_once_repaired")
    )
    counts = {"applied": applied, "refused": F.col("requests") - applied}
    return (
        skew_join(students, per_student, "student_id", "left")
        .withColumns(details | counts)
        .fillna(0, list(counts))
    )


def _get_rejected_changes(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the requests that match no student or are rejected for at least one matching student row."""
    email_status = students.groupBy("student_id").agg(
        F.bool_and("had_email").alias("had_email")
    )
    reasons = {
        UNKNOWN_STUDENT: F.isnull("had_email"),
        MISSING_EMAIL: ~F.col("sound") & assigned_value("email").isNull(),
        INVALID_EMAIL: ~F.col("sound") | ~(F.col("had_email") | F.col("repaired")),
    }
    return (
        skew_join(changes, email_status, "student_id", "left")
        .select(
            "request_seq",
            "student_id",
            "assignments",
            "requested_at",
            first_matching_label(reasons).alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )
