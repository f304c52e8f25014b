"""Incremental table updates from record streams, independent of arrival order and batch boundaries.

These jobs do not use watermarks, because late data must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import is_active
from rollbook.functions.values import first_matching_label
from rollbook.integrity.rules import has_missing_required_value
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import prefilter_by_keys, with_match_flag
from rollbook.plans.lineage import materialize
from rollbook.schema import (
    ACTIONS,
    ATTENDANCE,
    ATTENDANCE_STATUSES,
    ENROLLMENT,
    ENROLLMENT_AUDIT,
)
from rollbook.sources.database import Folder
from rollbook.sources.periods import merge_by_period, period_start
from rollbook.sources.records import (
    MARK_KEY,
    get_latest_marks,
    get_requested_enrollments,
    with_mark,
    drop_nulls,
)
from rollbook.sources.revision import Revision
from rollbook.streaming.runner import StreamJob

_CURRENT_MARKS = "current_attendance"
_REFUSED_MARKS = "attendance_quarantine"
_ACTIVITY = "audit_activity"
_COURSE_COUNTS = "course_enrollment_counts"
_COUNTED = "counted_enrollments"

_ACTIVITY_KEY = ["action_day", "changed_by"]
_ACTION_COUNTS = {action: f"{action.lower()}s" for action in ACTIONS}


def stream_attendance(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    inbox: Folder | None = None,
) -> DataFrame:
    """Upsert streamed marks into ``current_attendance``, one per enrollment and day, and return the table.

    The valid mark with the highest id is retained. Marks that are invalid or reference an unknown
    enrollment go to ``attendance_quarantine``. Each batch rewrites only the affected monthly partitions
    and deduplicates only the enrollments that appear in the batch.
    """
    output_schemas = {
        _CURRENT_MARKS: ATTENDANCE.ddl,
        _REFUSED_MARKS: f"{ATTENDANCE.ddl}, error string",
    }
    output_db = StreamJob(ATTENDANCE, output_schemas, _upsert_marks).run(
        spark, database, output, inbox
    )
    return output_db[_CURRENT_MARKS].select(*MARK_KEY, "attendance_id", "status")


def _upsert_marks(revision: Revision, marks: DataFrame, _number: int) -> None:
    batch_keys = materialize(
        marks.select("enrollment_id", F.trunc("attendance_date", "month"))
        .toDF(*MARK_KEY)
        .distinct()
    )
    # Orphan keys are rare, so joining on them instead of the enrollments usually avoids shuffling the marks.
    orphan_keys = materialize(
        batch_keys.join(
            get_requested_enrollments(revision, batch_keys),
            "enrollment_id",
            "left_anti",
        )
    )
    matched_keys = batch_keys.join(orphan_keys, "enrollment_id", "left_anti")
    error_conditions = {
        "not_null": has_missing_required_value(ATTENDANCE),
        "status": F.isnull("mark"),
        "foreign_key": F.col("is_unknown"),
    }
    flagged_df = with_match_flag(
        with_mark(marks), orphan_keys, "enrollment_id", "is_unknown"
    )
    validated_df = flagged_df.select(
        *ATTENDANCE.columns, first_matching_label(error_conditions).alias("error")
    )
    valid_df = validated_df.filter("error IS NULL").drop("error")

    def upsert(existing_df: DataFrame) -> DataFrame:
        status = F.get(F.lit(list(ATTENDANCE_STATUSES)), "mark")
        flagged_df = with_match_flag(
            existing_df, batch_keys, "enrollment_id", "is_named"
        )
        affected_df, unchanged_df = (
            flagged_df.filter(F.col("is_named") == flag).drop("is_named")
            for flag in (True, False)
        )
        latest_df = get_latest_marks(affected_df.unionByName(valid_df)).withColumn(
            "status", status
        )
        return unchanged_df.unionByName(latest_df.select(ATTENDANCE.columns))

    run_concurrently(
        revision.spark,
        lambda: revision.append(
            _REFUSED_MARKS, validated_df.filter("error IS NOT NULL")
        ),
        lambda: merge_by_period(
            revision,
            _CURRENT_MARKS,
            matched_keys,
            period_start("attendance_date", "month"),
            upsert,
        ),
    )


def stream_audit_activity(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    inbox: Folder | None = None,
) -> DataFrame:
    """Aggregate streamed audit records into daily write counts per account and return ``audit_activity``.

    Running counts are held in Spark's state store, with one row per day and account.
    """
    counts_ddl = ", ".join(
        f"{column} bigint" for column in ["records", *_ACTION_COUNTS.values()]
    )
    output_schemas = {_ACTIVITY: f"action_day date, changed_by string, {counts_ddl}"}
    job = StreamJob(
        ENROLLMENT_AUDIT,
        output_schemas,
        _upsert_activity,
        aggregate=_aggregate_daily_activity,
    )
    return job.run(spark, database, output, inbox)[_ACTIVITY]


def _aggregate_daily_activity(records: DataFrame) -> DataFrame:
    action_counts = (
        F.count_if(F.col("action_type") == action).alias(name)
        for action, name in _ACTION_COUNTS.items()
    )
    return (
        drop_nulls(records, "action_date", "changed_by")
        .withColumn("action_day", F.to_date("action_date"))
        .groupBy(_ACTIVITY_KEY)
        .agg(F.count("*").alias("records"), *action_counts)
    )


def _upsert_activity(revision: Revision, changed: DataFrame, _number: int) -> None:
    changed = materialize(changed)

    def upsert(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(changed, _ACTIVITY_KEY, "left_anti").unionByName(
            changed
        )

    merge_by_period(
        revision, _ACTIVITY, changed, period_start("action_day", "year"), upsert
    )


def stream_course_popularity(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    inbox: Folder | None = None,
) -> DataFrame:
    """Update and return ``course_enrollment_counts`` for every offered course from streamed enrollments.

    Redelivered enrollments are counted once. Processed ids are tracked in a table rather than the
    state store because they never expire, and so that duplicates are removed before the shuffle.
    """
    output_schemas = {
        _COURSE_COUNTS: "course_id string, course_title string, enrollment_count bigint, active_count bigint",
        _COUNTED: "enrollment_id string, offering_id string, active boolean",
    }
    job = StreamJob(
        ENROLLMENT, output_schemas, _count_enrollments, start=_init_course_counts
    )
    return job.run(spark, database, output, inbox)[_COURSE_COUNTS]


def _init_course_counts(revision: Revision) -> None:
    offered_courses = revision["course"].join(
        revision["course_offering"].select("course_id").distinct(), "course_id"
    )
    initial_counts = offered_courses.selectExpr(
        "course_id", "course_title", "0L AS enrollment_count", "0L AS active_count"
    )
    revision.append(_COURSE_COUNTS, initial_counts)


def _count_enrollments(
    revision: Revision, enrollments: DataFrame, _number: int
) -> None:
    incoming_df = enrollments.select(
        "enrollment_id", "offering_id", is_active("status").alias("active")
    ).distinct()
    processed_df = prefilter_by_keys(revision[_COUNTED], enrollments, "enrollment_id")
    new_df = revision.append(
        _COUNTED, incoming_df.join(processed_df, "enrollment_id", "left_anti")
    )

    offering_deltas = new_df.groupBy("offering_id").agg(
        F.count("*").alias("added"), F.count_if("active").alias("active")
    )
    course_deltas = (
        offering_deltas.join(revision["course_offering"], "offering_id")
        .groupBy("course_id")
        .agg(F.sum("added").alias("added"), F.sum("active").alias("active"))
    )
    counts = revision[_COURSE_COUNTS].join(course_deltas, "course_id", "left")
    revision.replace(
        _COURSE_COUNTS,
        counts.selectExpr(
            "course_id",
            "course_title",
            "enrollment_count + coalesce(added, 0) AS enrollment_count",
            "active_count + coalesce(active, 0) AS active_count",
        ),
    )
