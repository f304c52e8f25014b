"""The six standard reports, and the job that publishes them together."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import full_name, is_active
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import skew_join, union_all
from rollbook.reports.views import get_student_names, with_student_and_class
from rollbook.sources import files
from rollbook.sources.database import Folder, Source, open_tables
from rollbook.sources.records import get_distinct_enrollments
from rollbook.sources.revision import Revision


def active_enrollments(
    spark: SparkSession, database: Source, limit: int = 10
) -> DataFrame:
    """The first active enrollments by id, with student, course, schedule and teacher."""
    tables = open_tables(spark, database)
    active = (
        tables["enrollment"]
        .filter(is_active("status"))
        .select("enrollment_id", "student_id", "offering_id")
    )
    return (
        with_student_and_class(active.distinct(), tables)
        .orderBy("enrollment_id", "student_name")
        .limit(limit)
        .select(
            "student_id",
            "student_name",
            "course_title",
            "schedule",
            "faculty_first_name",
        )
    )


def department_faculty_count(spark: SparkSession, database: Source) -> DataFrame:
    """The number of teachers in every department, largest first. Empty departments show 0."""
    tables = open_tables(spark, database)
    return (
        tables["department"]
        .join(tables["faculty"].groupBy("dept_id").count(), "dept_id", "left")
        .select("dept_name", F.coalesce("count", F.lit(0)).alias("faculty_count"))
        .orderBy(F.desc("faculty_count"), "dept_name")
    )


def course_popularity(
    spark: SparkSession, database: Source, limit: int = 5
) -> DataFrame:
    """The courses with most enrollments of any status over all their offerings.

    An offered course without enrollments counts 0; a course never offered is not ranked.
    """
    tables = open_tables(spark, database)
    per_offering = (
        get_distinct_enrollments(tables, "offering_id").groupBy("offering_id").count()
    )
    per_course = (
        tables["course_offering"]
        .join(per_offering, "offering_id", "left")
        .groupBy("course_id")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("enrollment_count"))
    )
    return (
        per_course.join(tables["course"], "course_id")
        .select("course_id", "course_title", "enrollment_count")
        .orderBy(F.desc("enrollment_count"), "course_id")
        .limit(limit)
    )


def faculty_workload(spark: SparkSession, database: Source) -> DataFrame:
    """The offerings and credits that each teacher has in each semester, heaviest load first."""
    tables = open_tables(spark, database)
    loads = (
        skew_join(
            tables["course_offering"],
            tables["course"].select("course_id", "credits"),
            "course_id",
        )
        .groupBy("faculty_id", "semester_id")
        .agg(
            F.count("*").alias("courses_taught"),
            F.sum("credits").alias("total_credits"),
        )
    )
    return (
        skew_join(
            loads,
            tables["faculty"].select("faculty_id", full_name().alias("faculty_name")),
            "faculty_id",
        )
        .select(
            "faculty_id",
            "faculty_name",
            "semester_id",
            "courses_taught",
            "total_credits",
        )
        .orderBy("semester_id", F.desc("total_credits"), "faculty_id")
    )


def student_roster(spark: SparkSession, database: Source) -> DataFrame:
    """All students by id and name. A row delivered twice is listed once."""
    return get_student_names(open_tables(spark, database))


def faculty_roster(spark: SparkSession, database: Source) -> DataFrame:
    """All teachers by id and name."""
    return open_tables(spark, database)["faculty"].select(
        "faculty_id", "first_name", "last_name"
    )


STANDARD_REPORTS = (
    active_enrollments,
    department_faculty_count,
    course_popularity,
    faculty_workload,
    student_roster,
    faculty_roster,
)


def publish_reports(
    spark: SparkSession, database: Folder, output: Folder | None = None
) -> DataFrame:
    """Write the six standard reports from one state of the tables, each to its own folder.

    ``output/NAME`` holds plain Parquet with the newest report alone, for any reader. Those folders
    are swapped one after the other, while a reader that opens ``output`` as a database sees all six
    change at once. Earlier reports stay under ``_versions``. Returns the rows written for each report.
    """
    tables = open_tables(spark, database)
    revision = Revision.apart_from(spark, database, output)
    revision.parts_folder = f"{revision.folder}/_versions"
    reports = {report.__name__: report(spark, tables) for report in STANDARD_REPORTS}
    run_concurrently(
        spark,
        *(partial(revision.replace, name, rows) for name, rows in reports.items()),
    )
    published = revision.publish()

    def put_in_place(name: str) -> None:
        draft = files.new_unique_path(f"{revision.parts_folder}/{name}")
        plain = f"{revision.folder}/{name}"
        published[name].write.parquet(draft)
        if files.exists(spark, plain):
            files.move(
                spark, plain, files.new_unique_path(f"{revision.parts_folder}/{name}")
            )
        files.move(spark, draft, plain)

    run_concurrently(spark, *(partial(put_in_place, name) for name in reports))
    return union_all(
        published[name].agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name in reports
    )
