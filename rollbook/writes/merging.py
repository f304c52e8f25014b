"""Deduplicate students by merging the records of a person with multiple student ids."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT, LOADED_AT
from rollbook.integrity.identities import duplicate_student_groups
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import skew_join, prefilter_by_keys, union_all
from rollbook.plans.lineage import materialize
from rollbook.schema import ATTENDANCE, DELETE, ENROLLMENT, STUDENT, UPDATE, Table
from rollbook.sources.database import Folder
from rollbook.sources.records import with_mark
from rollbook.sources.revision import Revision
from rollbook.writes.audit import AUDITED_IDS, record_writes


def merge_duplicate_students(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    changed_by: str = ACCOUNT,
    changed_at: datetime = LOADED_AT,
) -> DataFrame:
    """Merge each group of ``duplicate_student_groups`` into its smallest id, and audit the changed enrollments.

    Among a group's enrollments in one offering, the survivor is the graded one with the smallest id,
    or the smallest id if none is graded. The others' attendance rows are reassigned to it. If rows from
    different enrollments then conflict on a date, the last valid one entered is kept, or the last if
    none is valid. Enrollments with a null offering and attendance rows with a null date are all kept.

    Returns each row that was ``removed`` or ``moved``, and the id it was ``merged_into``: a student id, or
    an enrollment id for attendance rows. This report is also written to ``student_merges``.
    """
    revision = Revision.of(spark, database, output)
    id_mapping = materialize(
        duplicate_student_groups(spark, revision).selectExpr(
            "student_id", "group_id AS merged_into"
        )
    )
    enrollments = _with_survivor(revision["enrollment"], id_mapping)
    changed_enrollments = enrollments.filter("is_removed OR student_id != merged_into")
    merge_specs = [
        (
            STUDENT,
            "student_id",
            id_mapping.filter("student_id != merged_into").withColumn(
                "is_removed", F.lit(True)
            ),
        ),
        (ENROLLMENT, "student_id", changed_enrollments),
        (
            ATTENDANCE,
            "enrollment_id",
            _get_changed_marks(
                revision["attendance"], enrollments.filter("is_contested")
            ),
        ),
    ]

    audit_rows = changed_enrollments.withColumn(
        "student_id", F.expr("if(is_removed, student_id, merged_into)")
    )
    action = F.when(F.col("is_removed"), DELETE).otherwise(UPDATE)
    report, *_ = run_concurrently(
        spark,
        partial(
            revision.append,
            "student_merges",
            union_all(_build_merge_report(table, df) for table, _, df in merge_specs),
        ),
        partial(
            record_writes,
            revision,
            audit_rows,
            action,
            ["enrollment_id"],
            changed_by,
            changed_at,
        ),
        *(partial(_rewrite_table, revision, *spec) for spec in merge_specs),
    )
    revision.publish()
    return report


def _with_survivor(enrollments: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return the mapped students' enrollments, with the surviving id in ``keeper`` where there are duplicates."""
    candidates = (
        prefilter_by_keys(enrollments, id_mapping, "student_id")
        .selectExpr(*AUDITED_IDS, "grade IS NULL AS is_ungraded")
        .distinct()
    )
    candidates = skew_join(candidates, id_mapping, "student_id")
    dedup_key = ["merged_into", "offering_id"]
    survivor_id = F.min(F.struct("is_ungraded", "enrollment_id"))[
        "enrollment_id"
    ].alias("keeper")
    conflicts = (
        candidates.groupBy(dedup_key)
        .agg(survivor_id, F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    flag_exprs = [
        "keeper IS NOT NULL AS is_contested",
        "(keeper != enrollment_id) IS TRUE AS is_removed",
    ]
    return materialize(
        skew_join(candidates, conflicts, dedup_key, "left").selectExpr("*", *flag_exprs)
    )


def _get_changed_marks(attendance: DataFrame, duplicates: DataFrame) -> DataFrame:
    id_mapping = duplicates.selectExpr("enrollment_id", "keeper AS merged_into")
    dedup_key = ["merged_into", "attendance_date"]
    candidates = with_mark(
        skew_join(
            prefilter_by_keys(attendance, id_mapping, "enrollment_id").distinct(),
            id_mapping,
            "enrollment_id",
        )
    )
    survivor_id = F.max(F.struct(F.isnotnull("mark"), "attendance_id"))[
        "attendance_id"
    ].alias("winner")
    conflicts = (
        candidates.groupBy(dedup_key)
        .agg(survivor_id, F.expr("min(enrollment_id) < max(enrollment_id) AS meet"))
        .filter("meet")
    )
    flagged = skew_join(candidates, conflicts, dedup_key, "left").selectExpr(
        "*", "(winner != attendance_id) IS TRUE AS is_removed"
    )
    return materialize(flagged.filter("is_removed OR enrollment_id != merged_into"))


def _rewrite_table(
    revision: Revision, table: Table, owner: str, fates: DataFrame
) -> None:
    joined = skew_join(
        revision[table.name],
        fates.select(table.key, "is_removed", "merged_into"),
        table.key,
        "left",
    )
    revision.replace(
        table.name,
        joined.filter("is_removed IS NOT TRUE").withColumn(
            owner, F.coalesce("merged_into", owner)
        ),
    )


def _build_merge_report(table: Table, fates: DataFrame) -> DataFrame:
    action = "if(is_removed, 'removed', 'moved') AS action"
    return fates.selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.key}) AS row_key",
        action,
        "merged_into",
    )
