"""Grade reports: transcripts, rankings, distributions, retakes and missing grades."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions.grades import (
    GRADE_SCALE,
    grade_average,
    grade_tenths,
    is_valid_grade,
    scale_grade,
)
from rollbook.plans.joins import skew_join
from rollbook.sources.database import Source, Tables, open_tables
from rollbook.sources.records import (
    get_distinct_enrollments,
    get_home_departments,
    get_offering_details,
    drop_nulls,
)

_PASSING_LETTERS = "ABCD"


def student_transcript(spark: SparkSession, database: Source) -> DataFrame:
    """Return each student's credits and GPA per semester, with their cumulative GPA.

    Only grades with a point value in credit-bearing courses are counted, including every retake.
    """
    credits = F.col("credits")
    term_totals = (
        _get_graded_credits(open_tables(spark, database), "semester_id", "start_date")
        .groupBy("student_id", "semester_id", "start_date")
        .agg(
            F.sum(credits).alias("credits_attempted"),
            F.sum(F.when(F.col("tenths") > 0, credits).otherwise(0)).alias(
                "credits_earned"
            ),
            F.sum("weighted_tenths").alias("tenths"),
        )
    )
    cumulative_window = Window.partitionBy("student_id").orderBy(
        "start_date", "semester_id"
    )
    tenths = F.col("tenths")
    credits_attempted = F.col("credits_attempted")
    return term_totals.select(
        "student_id",
        "semester_id",
        "credits_attempted",
        "credits_earned",
        grade_average(tenths, credits_attempted).alias("term_gpa"),
        grade_average(
            F.sum(tenths).over(cumulative_window),
            F.sum(credits_attempted).over(cumulative_window),
        ).alias("cumulative_gpa"),
    )


def department_top_students(
    spark: SparkSession, database: Source, limit: int = 10, min_credits: int = 12
) -> DataFrame:
    """Return the top students in each department, ranked by GPA, then credits, then id.

    Spark keeps only each task's top rows per department before it shuffles for the ranking.
    """
    tables = open_tables(spark, database)
    student_gpas = (
        _get_graded_credits(tables)
        .groupBy("student_id")
        .agg(
            F.sum("credits").alias("credits"),
            grade_average(F.sum("weighted_tenths"), F.sum("credits")).alias("gpa"),
        )
        .filter(F.col("credits") >= min_credits)
    )
    rank_window = Window.partitionBy("dept_id").orderBy(
        F.desc("gpa"), F.desc("credits"), "student_id"
    )
    return (
        student_gpas.join(
            get_home_departments(tables).toDF("student_id", "dept_id"), "student_id"
        )
        .select(
            "dept_id",
            F.row_number().over(rank_window).alias("position"),
            "student_id",
            "credits",
            "gpa",
        )
        .filter(F.col("position") <= limit)
    )


def _get_graded_credits(tables: Tables, *offering_columns: str) -> DataFrame:
    """Return the enrollments that count towards GPA, with ``credits`` and grade points in tenths."""
    graded = get_distinct_enrollments(tables, "student_id", "offering_id", "grade")
    graded = drop_nulls(
        graded.withColumn("tenths", grade_tenths("grade")), "student_id", "tenths"
    )
    offerings = get_offering_details(tables, "credits", *offering_columns).filter(
        "credits > 0"
    )
    weighted_tenths = F.col("tenths") * F.col("credits").cast("bigint")
    return skew_join(graded, offerings, "offering_id").withColumn(
        "weighted_tenths", weighted_tenths
    )


def grade_distribution(spark: SparkSession, database: Source) -> DataFrame:
    """Return each course's letter grade counts and its pass rate among grades A to F."""
    tables = open_tables(spark, database)
    letter = F.col("letter")
    letter_counts = {grade[0]: F.count_if(letter == grade[0]) for grade in GRADE_SCALE}
    pass_count = sum(
        letter_counts[passing_letter] for passing_letter in _PASSING_LETTERS
    )
    enrollments = get_distinct_enrollments(tables, "offering_id", "grade")
    return (
        skew_join(enrollments, get_offering_details(tables, "course_id"), "offering_id")
        .withColumn("letter", scale_grade("grade").substr(1, 1))
        .groupBy("course_id")
        .agg(
            *(
                count.alias(f"{name.lower()}_count")
                for name, count in letter_counts.items()
            ),
            F.count_if(F.isnull("grade")).alias("ungraded"),
            (F.count("grade") - F.count(letter)).alias("off_scale"),
            F.try_divide(pass_count, pass_count + letter_counts["F"]).alias(
                "pass_rate"
            ),
        )
    )


def course_retakes(spark: SparkSession, database: Source) -> DataFrame:
    """Return the students who took a course in multiple semesters, with their first and last grade."""
    tables = open_tables(spark, database)
    offerings = get_offering_details(tables, "course_id", "semester_id", "start_date")
    enrollments = skew_join(
        drop_nulls(tables["enrollment"], "student_id"), offerings, "offering_id"
    )
    # Most student-course pairs occur once. Prefiltering by count is much faster than comparing their rows.
    keys = ["student_id", "course_id"]
    repeated_keys = enrollments.groupBy(keys).count().filter("count > 1")
    attempt = F.struct("start_date", "enrollment_id", "semester_id", "grade")
    return (
        skew_join(enrollments, repeated_keys, keys, "left_semi")
        .groupBy(keys)
        .agg(
            # The set is bounded by the number of semesters, and saves a shuffle over a distinct count.
            F.size(F.collect_set("semester_id")).cast("bigint").alias("attempts"),
            F.min(attempt)["semester_id"].alias("first_semester_id"),
            F.min(attempt)["grade"].alias("first_grade"),
            F.max(attempt)["semester_id"].alias("last_semester_id"),
            F.max(attempt)["grade"].alias("last_grade"),
        )
        .filter("attempts > 1")
    )


def overdue_grades(
    spark: SparkSession, database: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count the missing grades that have no valid pending request, per teacher and completed semester."""
    tables = open_tables(spark, database)
    pending = (
        tables["grade_requests"]
        .filter(is_valid_grade("grade"))
        .select("enrollment_id")
        .distinct()
    )
    enrollments = get_distinct_enrollments(tables, "offering_id", "grade")
    ungraded = enrollments.filter("grade IS NULL").join(
        pending, "enrollment_id", "left_anti"
    )
    enrollment_counts = enrollments.groupBy("offering_id").count()
    missing_counts = ungraded.groupBy("offering_id").agg(F.count("*").alias("missing"))
    return (
        get_offering_details(tables, "faculty_id", "semester_id", "end_date")
        .filter(F.col("end_date") < as_of)
        .join(enrollment_counts, "offering_id")
        .join(missing_counts, "offering_id", "left")
        .groupBy("faculty_id", "semester_id")
        .agg(
            F.sum("count").alias("enrollments"),
            F.sum("missing").alias("missing"),
            F.count("missing").alias("offerings"),
            F.datediff(F.lit(as_of), F.max("end_date")).alias("days_overdue"),
        )
        .filter("offerings > 0")
    )
