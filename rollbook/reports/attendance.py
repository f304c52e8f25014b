"""Attendance reports. Unless stated otherwise, they use the latest marks, with corrections applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import day_sets
from rollbook.functions.schedules import with_meeting_times
from rollbook.plans.joins import skew_join
from rollbook.sources.database import Source, open_tables
from rollbook.sources.records import (
    ABSENT,
    MARK_KEY,
    get_latest_marks,
    get_distinct_enrollments,
    aggregate_mark_counts,
    get_offering_details,
    drop_nulls,
)

_DAYS_PER_WEEK = 7


def attendance_rates(spark: SparkSession, database: Source) -> DataFrame:
    """Return the days present, late and absent and the attendance rate for each enrollment."""
    tables = open_tables(spark, database)
    mark_counts = aggregate_mark_counts(
        get_latest_marks(tables["attendance"]), "enrollment_id"
    )
    return (
        get_distinct_enrollments(tables, "student_id", "offering_id")
        .join(mark_counts, "enrollment_id", "left")
        .select(
            "enrollment_id",
            "student_id",
            "offering_id",
            *(
                F.coalesce(mark, F.lit(0)).alias(f"days_{mark}")
                for mark in ("present", "late", "absent")
            ),
            F.expr("(present + late) / marks").alias("attendance_rate"),
        )
    )


def absence_streaks(
    spark: SparkSession, database: Source, min_absences: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_absences`` consecutive absences, as an early warning.

    A Present or Late mark ends a streak; a day without a mark does not. A streak is ``ongoing`` if no
    mark follows it.
    """
    # Deduplication leaves at most one mark per enrollment per day, which bounds the window partitions.
    enrollment_window = Window.partitionBy("enrollment_id")
    is_absent = F.col("mark") == ABSENT
    marks = get_latest_marks(open_tables(spark, database)["attendance"]).withColumns(
        {
            "run": F.count_if(~is_absent).over(
                enrollment_window.orderBy("attendance_date")
            ),
            "is_latest": F.lead("mark")
            .over(enrollment_window.orderBy("attendance_date"))
            .isNull(),
        }
    )
    return (
        marks.filter(is_absent)
        .groupBy("enrollment_id", "run")
        .agg(
            F.min("attendance_date").alias("first_date"),
            F.max("attendance_date").alias("last_date"),
            F.count("*").alias("absences"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .filter(F.col("absences") >= min_absences)
        .drop("run")
    )


def weekly_attendance_trend(spark: SparkSession, database: Source) -> DataFrame:
    """Return each department's weekly attendance, with a rolling rate over four calendar weeks."""
    tables = open_tables(spark, database)
    enrollment_depts = skew_join(
        get_distinct_enrollments(tables, "offering_id"),
        get_offering_details(tables, "dept_id"),
        "offering_id",
    )
    weekly_counts = (
        get_latest_marks(tables["attendance"])
        .join(enrollment_depts, "enrollment_id")
        .groupBy("dept_id", F.trunc("attendance_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("marks"),
            F.count_if(F.col("mark") != ABSENT).alias("attended"),
        )
    )
    four_week_window = (
        Window.partitionBy("dept_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-3 * _DAYS_PER_WEEK, 0)
    )
    return weekly_counts.withColumns(
        {
            "rate": F.col("attended") / F.col("marks"),
            "rate_4_weeks": F.sum("attended").over(four_week_window)
            / F.sum("marks").over(four_week_window),
        }
    )


def roll_coverage(spark: SparkSession, database: Source) -> DataFrame:
    """Compare each offering's schedule with the days that have any mark, to find missed and unscheduled dates.

    Only offerings with a parseable schedule in a semester that ends after it starts are included.
    The marks are aggregated into day bitmasks before the shuffle.
    """
    tables = open_tables(spark, database)
    recorded_blocks = (
        drop_nulls(tables["attendance"], *MARK_KEY)
        .groupBy(
            "enrollment_id", day_sets.date_to_block("attendance_date").alias("block")
        )
        .agg(F.bit_or(day_sets.single_day_mask("attendance_date")).alias("recorded"))
        .join(get_distinct_enrollments(tables, "offering_id"), "enrollment_id")
        .groupBy("offering_id", "block")
        .agg(F.bit_or("recorded").alias("recorded"))
    )
    offerings = get_offering_details(
        tables, "schedule", "start_date", "end_date"
    ).filter("end_date > start_date")
    term_blocks = (
        with_meeting_times(offerings)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    day_sets.date_to_block("start_date"),
                    day_sets.date_to_block("end_date"),
                )
            ),
        )
        .select(
            "offering_id",
            "block",
            "weekdays",
            day_sets.between("start_date", "end_date").alias("in_term"),
        )
    )
    term_mask = F.col("in_term")
    recorded_mask = F.col("recorded")
    scheduled_mask = term_mask.bitwiseAND(day_sets.weekly_day_mask("weekdays"))
    metric_masks = {
        "scheduled_days": scheduled_mask,
        "covered_days": recorded_mask.bitwiseAND(scheduled_mask),
        "off_schedule_days": day_sets.subtract_days(
            recorded_mask.bitwiseAND(term_mask), scheduled_mask
        ),
        "outside_days": day_sets.subtract_days(recorded_mask, term_mask),
    }
    return (
        term_blocks.join(recorded_blocks, ["offering_id", "block"], "full")
        .fillna(0)
        .groupBy("offering_id")
        .agg(
            *(
                F.sum(F.bit_count(mask)).alias(name)
                for name, mask in metric_masks.items()
            ),
            F.min(
                day_sets.earliest_date(
                    day_sets.subtract_days(scheduled_mask, recorded_mask)
                )
            ).alias("first_missed"),
            F.bool_or(term_mask != 0).alias("has_timetable"),
        )
        .filter("has_timetable")
        .drop("has_timetable")
    )
