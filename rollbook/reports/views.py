"""The two predefined views and Spark SQL access to the database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import full_name
from rollbook.plans.joins import union_all
from rollbook.schema import COURSE, FACULTY, RECORD_TABLES, STUDENT
from rollbook.sources.database import Source, Tables, open_tables
from rollbook.sources.records import get_distinct_enrollments


def get_student_names(tables: Tables) -> DataFrame:
    """Return the distinct student ids and names. An id stored with two names yields two rows."""
    return tables["student"].select("student_id", "first_name", "last_name").distinct()


def with_student_and_class(enrollments: DataFrame, tables: Tables) -> DataFrame:
    """Add the student's name and the offering's course, schedule and teacher, dropping unmatched rows.

    Offerings are enriched first so that enrollments are joined only twice. None of the joins share a
    shuffle, so regular joins suffice: AQE can split skewed partitions, and id filters push down to both sides.
    """
    teachers = tables["faculty"].select(
        "faculty_id",
        full_name().alias("faculty_name"),
        F.col("first_name").alias("faculty_first_name"),
    )
    offerings = tables["course_offering"].select(
        "offering_id", "course_id", "faculty_id", "schedule"
    )
    classes = offerings.join(
        tables["course"].select("course_id", "course_title"), "course_id"
    )
    classes = classes.join(teachers, "faculty_id")
    students = get_student_names(tables).select(
        "student_id", full_name().alias("student_name")
    )
    return enrollments.join(students, "student_id").join(classes, "offering_id")


def student_courses(spark: SparkSession, database: Source) -> DataFrame:
    """Return each enrollment with its student, course, schedule, teacher and grade.

    Includes enrollments of any status. Retakes can produce identical rows, which are not deduplicated.
    """
    tables = open_tables(spark, database)
    enrollments = get_distinct_enrollments(tables, "student_id", "offering_id", "grade")
    return with_student_and_class(enrollments, tables).select(
        "student_id",
        "student_name",
        "course_id",
        "course_title",
        "schedule",
        "faculty_id",
        "faculty_name",
        "grade",
    )


def department_summary(spark: SparkSession, database: Source) -> DataFrame:
    """Count the students, teachers and courses in each department.

    Counts are aggregated before the join to avoid a Cartesian product within each department.
    """
    tables = open_tables(spark, database)
    tables_by_metric = {
        f"{table.name}_count": table for table in (STUDENT, FACULTY, COURSE)
    }
    members = union_all(
        tables[table.name].select("dept_id", F.col(table.key).alias(metric))
        for metric, table in tables_by_metric.items()
    )
    counts = (
        members.distinct()
        .groupBy("dept_id")
        .agg(*(F.count(metric).alias(metric) for metric in tables_by_metric))
    )
    departments = tables["department"].select("dept_id", "dept_name")
    return departments.join(counts, "dept_id", "left").fillna(0, list(tables_by_metric))


VIEWS = (student_courses, department_summary)


def register_views(spark: SparkSession, database: Source) -> dict[str, str]:
    """Register the record tables and the two predefined views as temp views in this session.

    Call again with a job's output to point the temp views at the new tables. Returns a mapping
    from each name to its kind, ``table`` or ``view``.
    """
    source = open_tables(spark, database)
    tables = {table.name: source[table.name] for table in RECORD_TABLES}
    views = {view.__name__: view(spark, tables) for view in VIEWS}
    for name, df in (tables | views).items():
        df.createOrReplaceTempView(name)
    return dict.fromkeys(tables, "table") | dict.fromkeys(views, "view")


def sql_views(spark: SparkSession, database: Source) -> DataFrame:
    """Register the tables and views for SQL and return the column and row counts of each."""
    kinds = register_views(spark, database)
    count_queries = (
        f"SELECT '{name}' AS name, '{kind}' AS kind, {len(spark.table(name).columns)} AS column_count, "
        f"count(*) AS row_count FROM {name}"
        for name, kind in kinds.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def run_sql(spark: SparkSession, database: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement against all tables in a directory, including a job's outcomes and reports.

    The two predefined views are also available if the directory contains all record tables.
    """
    tables = dict(open_tables(spark, database))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if all(table.name in tables for table in RECORD_TABLES):
        register_views(spark, tables)
    return spark.sql(statement)
