"""Enrollment reports: seat usage, head counts and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import is_active
from rollbook.functions.values import first_matching_label, null_as_false
from rollbook.plans.joins import skew_join, union_all
from rollbook.sources.database import Source, open_tables
from rollbook.sources.records import (
    get_distinct_enrollments,
    get_home_departments,
    get_offering_seats,
    get_offering_details,
    drop_nulls,
)


def offering_seat_usage(spark: SparkSession, database: Source) -> DataFrame:
    """Return each offering's taken and free seats, and whether it is open, full, overfull or unlimited.

    Capacity is enforced only for enrollment requests, so a bulk load can overfill an offering.
    """
    state_conditions = {
        "unlimited": F.isnull("max_capacity"),
        "overfull": F.col("seats_taken") > F.greatest("max_capacity", F.lit(0)),
        "full": F.col("seats_free") == 0,
    }
    return get_offering_seats(open_tables(spark, database)).withColumn(
        "state", first_matching_label(state_conditions, otherwise="open")
    )


def enrollment_rollup(spark: SparkSession, database: Source) -> DataFrame:
    """Aggregate enrollments, students and credits by department and semester, with subtotals and a grand total.

    Enrollments and credits are additive across groups. Student counts are not, as a student may be in several.
    """
    tables = open_tables(spark, database)
    course_tables = {
        "course_offering": tables["course_offering"],
        "course": tables["course"].fillna(0, "credits"),
    }
    offerings = get_offering_details(course_tables, "dept_id", "semester_id", "credits")
    cube = (
        skew_join(
            get_distinct_enrollments(tables, "student_id", "offering_id"),
            offerings,
            "offering_id",
        )
        .cube("dept_id", "semester_id")
        .agg(
            F.count("*").alias("enrollments"),
            F.count_distinct("student_id").alias("students"),
            F.sum("credits").alias("credits"),
        )
    )
    # A cube over empty input has no grand total, so merge in an all-null row to guarantee one.
    agg_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("enrollments", "students", "credits")
    ]
    cube_with_total = (
        union_all([cube, spark.range(1, numPartitions=1)])
        .groupBy("dept_id", "semester_id")
        .agg(*agg_exprs)
    )
    by_department = F.isnotnull("dept_id")
    by_semester = F.isnotnull("semester_id")
    level_conditions = {
        "department_semester": by_department & by_semester,
        "department": by_department,
        "semester": by_semester,
    }
    return cube_with_total.select(
        first_matching_label(level_conditions, otherwise="total").alias("level"), "*"
    )


def cross_department_teaching(spark: SparkSession, database: Source) -> DataFrame:
    """Break down each teaching department's enrollments by the students' home department."""
    tables = open_tables(spark, database)
    offerings = get_offering_details(tables, "dept_id").withColumnRenamed(
        "dept_id", "teaching_dept_id"
    )
    enrollments = skew_join(
        get_distinct_enrollments(tables, "student_id", "offering_id"),
        offerings,
        "offering_id",
    )
    dept_total = F.sum("enrollments").over(Window.partitionBy("teaching_dept_id"))
    return (
        skew_join(enrollments, get_home_departments(tables), "student_id")
        .groupBy("teaching_dept_id", "home_dept_id")
        .agg(
            F.count("*").alias("enrollments"),
            F.count_distinct("student_id").alias("students"),
        )
        .withColumn("share", F.col("enrollments") / dept_total)
    )


def inactive_students(spark: SparkSession, database: Source) -> DataFrame:
    """Return the students without an active enrollment, including those who never enrolled."""
    tables = open_tables(spark, database)
    enrollment_stats = (
        get_distinct_enrollments(tables, "student_id", "enrollment_date", "status")
        .groupBy("student_id")
        .agg(
            F.bool_or(is_active("status")).alias("active"),
            F.count("*").alias("past_enrollments"),
            F.max("enrollment_date").alias("last_enrollment_date"),
        )
    )
    students = (
        drop_nulls(tables["student"], "student_id").select("student_id").distinct()
    )
    inactive = students.join(enrollment_stats, "student_id", "left").filter(
        ~null_as_false(F.col("active"))
    )
    return inactive.drop("active").fillna(0, "past_enrollments")


def cohort_retention(spark: SparkSession, database: Source) -> DataFrame:
    """Return the share of each annual cohort enrolled in its intake year and in each later year.

    A student is counted in each year in which one of their enrolled semesters starts, so they
    may skip a year and return.
    """
    tables = open_tables(spark, database)
    cohorts = (
        drop_nulls(tables["student"], "student_id", "enrollment_date")
        .groupBy("student_id")
        .agg(F.year(F.min("enrollment_date")).alias("cohort_year"))
    )
    cohort_sizes = cohorts.groupBy("cohort_year").agg(F.count("*").alias("cohort_size"))
    enrolled_years = (
        skew_join(
            tables["enrollment"],
            get_offering_details(tables, "start_date"),
            "offering_id",
        )
        .select("student_id", F.year("start_date").alias("year"))
        .distinct()
    )
    return (
        skew_join(enrolled_years, cohorts, "student_id")
        .withColumn("years_since", F.col("year") - F.col("cohort_year"))
        .filter("years_since >= 0")
        .groupBy("cohort_year", "years_since")
        .agg(F.count("*").alias("students"))
        .join(cohort_sizes, "cohort_year")
        .withColumn("retention", F.col("students") / F.col("cohort_size"))
    )
