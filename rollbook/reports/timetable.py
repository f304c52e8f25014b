"""Timetable reports: schedule conflicts, double bookings and exam slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.schedules import with_meeting_times
from rollbook.operators.coloring import color_greedily
from rollbook.plans.joins import skew_join, tiled_join, with_match_flag
from rollbook.plans.lineage import materialize
from rollbook.sources.database import Source, Tables, open_tables
from rollbook.sources.records import (
    OFFERING_STUDENT_KEY,
    get_offering_details,
    drop_nulls,
)


def timetable_clashes(spark: SparkSession, database: Source) -> DataFrame:
    """Return students enrolled in two offerings that meet at the same time, with the weekly overlap."""
    tables = open_tables(spark, database)
    meetings = with_meeting_times(
        get_offering_details(tables, "semester_id", "schedule")
    )
    clashes = _find_overlaps(
        skew_join(_get_student_offering_pairs(tables), meetings, "offering_id"),
        ["student_id"],
    )
    return clashes.select(
        "student_id", "offering_a", "offering_b", "semester_id", "overlap_minutes"
    )


def double_bookings(spark: SparkSession, database: Source) -> DataFrame:
    """Return classrooms and teachers booked for two offerings at once, with the weekly overlap."""
    meetings = with_meeting_times(open_tables(spark, database)["course_offering"])
    resources = F.create_map(F.lit("room"), "classroom", F.lit("teacher"), "faculty_id")
    bookings = meetings.select("*", F.explode(resources).alias("kind", "resource"))
    clashes = _find_overlaps(
        drop_nulls(bookings, "semester_id", "resource"), ["kind", "resource"]
    )
    return clashes.select(
        "kind", "offering_a", "offering_b", "resource", "semester_id", "overlap_minutes"
    )


def _find_overlaps(bookings: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return pairs of bookings with the same ``group_keys`` and semester that overlap on any weekday.

    Two meetings overlap when one starts during the other. Bucketing by hour limits each meeting's
    comparisons to those starting in an hour it spans, instead of every meeting in its group.
    """
    join_keys = [*group_keys, "semester_id"]
    bookings = materialize(
        bookings.select(
            *join_keys,
            F.struct("starts", "offering_id", "ends", "weekdays").alias("held"),
        )
    )
    spanned_hours = bookings.selectExpr(
        *join_keys,
        "held AS earlier",
        "explode(sequence(held.starts div 60, (held.ends - 1) div 60)) AS hour",
    )
    start_hours = bookings.selectExpr(
        *join_keys, "held AS later", "held.starts div 60 AS hour"
    )
    shared_days = F.bit_count(
        F.col("earlier.weekdays").bitwiseAND(F.col("later.weekdays"))
    )
    shared_minutes = F.least("earlier.ends", "later.ends") - F.col("later.starts")
    return (
        tiled_join(spanned_hours, start_hours, [*join_keys, "hour"])
        .filter("earlier < later")
        .select(
            *join_keys,
            F.least("earlier.offering_id", "later.offering_id").alias("offering_a"),
            F.greatest("earlier.offering_id", "later.offering_id").alias("offering_b"),
            (shared_days * shared_minutes).alias("overlap_minutes"),
        )
        .filter("overlap_minutes > 0")
    )


def exam_slots(spark: SparkSession, database: Source) -> DataFrame:
    """Assign each offering an exam slot so that no student has two exams at once.

    Uses greedy graph coloring, where offerings in a semester conflict if they share a student.
    The offerings of the student with the most exams form a clique, so they take the first slots
    and no edges are generated between them for any student. This matters when placeholder ids are
    enrolled in every offering. The remaining offerings each take the lowest available slot, those
    with the most conflicts first.
    """
    tables = open_tables(spark, database)
    offerings = get_offering_details(tables, "semester_id")
    join_keys = ["student_id", "semester_id"]
    exams = materialize(
        skew_join(_get_student_offering_pairs(tables), offerings, "offering_id").select(
            *join_keys, "offering_id"
        )
    )
    top_student_id = F.max(F.struct("count", "student_id"))["student_id"].alias(
        "student_id"
    )
    top_students = materialize(
        exams.groupBy(join_keys).count().groupBy("semester_id").agg(top_student_id)
    )

    cliques = materialize(
        skew_join(exams, top_students, join_keys).select("semester_id", "offering_id")
    )
    flagged_exams = materialize(
        with_match_flag(exams, cliques, "offering_id", "in_clique")
    )
    non_clique_exams = flagged_exams.filter("NOT in_clique").selectExpr(
        *join_keys, "offering_id AS one"
    )
    conflicts = (
        tiled_join(
            non_clique_exams,
            flagged_exams.withColumnRenamed("offering_id", "other"),
            join_keys,
        )
        .filter("in_clique OR one < other")
        .select(F.col("semester_id").alias("region"), "one", "other")
        .distinct()
    )
    slots = color_greedily(conflicts, cliques.toDF("region", "node")).toDF(
        "offering_id", "conflicts", "slot"
    )
    return offerings.join(slots, "offering_id", "left").fillna(
        {"conflicts": 0, "slot": 1}
    )


def _get_student_offering_pairs(tables: Tables) -> DataFrame:
    """Return the distinct student-offering pairs from enrollments of any status."""
    return (
        drop_nulls(tables["enrollment"], *OFFERING_STUDENT_KEY)
        .select(OFFERING_STUDENT_KEY)
        .distinct()
    )
