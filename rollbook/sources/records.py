"""Relations that many jobs derive from the stored tables.

Deliveries repeat rows. Enrollments or marks that share an id are exact copies, so they can be
made distinct on just the columns a job needs. A student id may stand for several different rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import lookup_label_value
from rollbook.operators.portions import repartition_and_aggregate
from rollbook.plans.joins import prefilter_by_keys
from rollbook.schema import ATTENDANCE_STATUSES, COURSE, SEMESTER
from rollbook.sources.database import Tables

# A mark's status as its position among the labels. Numbers keep the aggregates hash-based.
PRESENT, ABSENT, LATE = range(len(ATTENDANCE_STATUSES))

OFFERING_STUDENT_KEY = ["offering_id", "student_id"]
MARK_KEY = ["enrollment_id", "attendance_date"]

# A table of counts that add up to each offering's enrollments. A stream that enrolls keeps one.
SEAT_LEDGER = "seat_ledger"


def get_distinct_enrollments(tables: Tables, *columns: str) -> DataFrame:
    """One row per enrollment: ``enrollment_id`` and the given columns."""
    return tables["enrollment"].select("enrollment_id", *columns).distinct()


def get_requested_enrollments(
    tables: Tables, requests: DataFrame, *columns: str
) -> DataFrame:
    """Like ``distinct_enrollments``, but without most of those that ``requests`` does not name."""
    return (
        prefilter_by_keys(tables["enrollment"], requests, "enrollment_id")
        .select("enrollment_id", *columns)
        .distinct()
    )


def get_offering_details(tables: Tables, *columns: str) -> DataFrame:
    """``offering_id`` and the given columns of the offering, its course or its semester.

    Offerings that lack any of the values are left out.
    """
    offerings = tables["course_offering"]
    for parent in (COURSE, SEMESTER):
        if set(columns) & set(parent.columns[1:]):
            offerings = offerings.join(tables[parent.name], parent.key)
    return drop_nulls(offerings.select("offering_id", *columns), *columns)


def count_seats_taken(tables: Tables) -> DataFrame:
    """The ``count`` of enrollments of each ``offering_id`` that has any, from the seat ledger if one is kept."""
    if SEAT_LEDGER in tables:
        return (
            tables[SEAT_LEDGER]
            .groupBy("offering_id")
            .agg(F.sum("count").alias("count"))
        )
    return (
        get_distinct_enrollments(tables, "offering_id").groupBy("offering_id").count()
    )


def get_offering_seats(tables: Tables) -> DataFrame:
    """Every offering's ``max_capacity``, ``seats_taken`` and ``seats_free``, which is null if unlimited.

    Enrollments of any status take a seat.
    """
    spare = F.col("max_capacity") - F.col("seats_taken")
    return (
        tables["course_offering"]
        .join(count_seats_taken(tables), "offering_id", "left")
        .select(
            "offering_id",
            "max_capacity",
            F.coalesce("count", F.lit(0)).alias("seats_taken"),
        )
        .withColumn("seats_free", F.when(spare < 0, 0).otherwise(spare))
    )


def get_requested_offering_seats(tables: Tables, requests: DataFrame) -> DataFrame:
    """Like ``offering_seats``, but without most of the offerings that ``requests`` does not name."""
    names = "course_offering", SEAT_LEDGER if SEAT_LEDGER in tables else "enrollment"
    return get_offering_seats(
        {
            name: prefilter_by_keys(tables[name], requests, "offering_id")
            for name in names
        }
    )


def get_home_departments(tables: Tables) -> DataFrame:
    """Each student's ``home_dept_id``: the smallest department among the rows with that id."""
    placed = drop_nulls(tables["student"], "student_id", "dept_id")
    return placed.groupBy("student_id").agg(F.min("dept_id").alias("home_dept_id"))


def with_mark(attendance: DataFrame) -> DataFrame:
    """Add ``mark``: PRESENT, ABSENT or LATE, or null for any other status."""
    codes = {label: code for code, label in enumerate(ATTENDANCE_STATUSES)}
    return attendance.withColumn("mark", lookup_label_value("status", codes))


def filter_valid_marks(attendance: DataFrame) -> DataFrame:
    """The attendance rows that have an enrollment, a date and a known status, with ``mark``."""
    return drop_nulls(with_mark(attendance), *MARK_KEY, "mark")


def get_latest_marks(attendance: DataFrame) -> DataFrame:
    """The ``mark`` that counts for each enrollment and day: the valid one entered last.

    The marks of a crowded enrollment collapse before the shuffle. Afterwards even the busiest one
    has at most one row per calendar day, so later steps may group by enrollment freely.
    """
    latest = [
        F.max("attendance_id").alias("attendance_id"),
        F.max_by("mark", "attendance_id").alias("mark"),
    ]
    return repartition_and_aggregate(
        filter_valid_marks(attendance),
        MARK_KEY,
        latest,
        attendance,
        dealt_by="enrollment_id",
    )


def aggregate_mark_counts(marks: DataFrame, *keys: str) -> DataFrame:
    """The ``present``, ``late`` and ``absent`` marks of each group, and all its ``marks``."""
    mark = F.col("mark")
    return marks.groupBy(*keys).agg(
        F.count_if(mark == PRESENT).alias("present"),
        F.count_if(mark == LATE).alias("late"),
        F.count_if(mark == ABSENT).alias("absent"),
        F.count("*").alias("marks"),
    )


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows that have all the columns. Unlike ``dropna``, this filter reaches the Parquet scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
