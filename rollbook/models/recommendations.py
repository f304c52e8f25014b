"""Recommend courses based on the enrollment history of similar students.

Students are clustered into peer groups by label propagation on the student-course graph, then
recommended the most popular courses in their group. Every step is a join or an aggregation of the
history, so the cost scales with its size rather than with students times courses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.ordered import OrderedGroups, total
from rollbook.plans.joins import skew_join, union_all
from rollbook.plans.lineage import materialize
from rollbook.sources.database import Source, open_tables
from rollbook.sources.records import get_offering_details, drop_nulls

# A course's seed weight peaks when this share of all students take it. Much more popular courses,
# such as compulsory ones, do not help distinguish students.
_TELLING_SHARE = 0.05

# Votes are scaled to integers so that sums and ties are deterministic across runs.
_VOTE_SCALE = 10**12


def recommend_courses(
    spark: SparkSession,
    database: Source,
    before: date = date(2024, 7, 1),
    limit: int = 5,
    refinements: int = 1,
) -> DataFrame:
    """Return the top ``limit`` courses that each student has not taken, with a ``score``.

    Uses enrollments in semesters starting before ``before``. The score estimates the share of the
    student's peers who took the course. More ``refinements`` produce fewer, larger groups.
    """
    tables = open_tables(spark, database)
    offerings = get_offering_details(tables, "course_id", "start_date").filter(
        F.col("start_date") < before
    )
    enrollments = skew_join(
        drop_nulls(tables["enrollment"], "student_id"), offerings, "offering_id"
    )
    history = materialize(enrollments.select("student_id", "course_id").distinct())
    num_students = history.select("student_id").distinct().count()
    course_size = F.count("*")
    courses = materialize(
        history.groupBy("course_id").agg(
            course_size.alias("takers"), (course_size / num_students).alias("share")
        )
    )

    seed_strength = F.col("share") * F.exp(-F.col("share") / _TELLING_SHARE)
    members = _assign_peer_groups(
        history,
        courses.withColumns(
            {"peer_group": F.col("course_id"), "strength": seed_strength}
        ),
    )
    for _ in range(refinements):
        members = _assign_peer_groups(
            history,
            _find_dominant_groups(_count_group_courses(history, members, courses)),
        )

    group_courses = materialize(_count_group_courses(history, members, courses))
    candidates = _generate_candidates(members, group_courses, courses, limit).join(
        history, history.columns, "left_anti"
    )
    rank_window = Window.partitionBy("student_id").orderBy(F.desc("score"), "course_id")
    ranked = candidates.select(
        "student_id",
        F.row_number().over(rank_window).alias("position"),
        "course_id",
        "score",
    )
    return ranked.filter(F.col("position") <= limit)


def _assign_peer_groups(history: DataFrame, votes: DataFrame) -> DataFrame:
    """Assign each student to the ``peer_group`` with the highest total ``strength`` across their courses."""
    top_group = F.max(F.struct("votes", "peer_group"))["peer_group"]
    members = (
        skew_join(history, votes, "course_id")
        .groupBy("student_id", "peer_group")
        .agg(
            F.sum((F.col("strength") * _VOTE_SCALE).cast("decimal(20)")).alias("votes"),
            F.count("*").alias("courses"),
        )
        .groupBy("student_id")
        .agg(top_group.alias("peer_group"), F.sum("courses").alias("courses"))
    )
    members = materialize(members)
    return skew_join(
        members,
        members.groupBy("peer_group").agg(F.count("*").alias("peers")),
        "peer_group",
    )


def _count_group_courses(
    history: DataFrame, members: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count the students in each peer group who took each course, as ``peer_takers``."""
    counts = (
        skew_join(history, members, "student_id")
        .groupBy("peer_group", "peers", "course_id")
        .agg(F.count("*").alias("peer_takers"))
    )
    return skew_join(counts, courses, "course_id")


def _find_dominant_groups(group_courses: DataFrame) -> DataFrame:
    """Return each course's most overrepresented group, with its excess as a share of the course's students."""
    excess_share = (F.col("peer_takers") - F.col("peers") * F.col("share")) / F.col(
        "takers"
    )
    top_group = F.max(F.struct(excess_share.alias("strength"), "peer_group"))
    return (
        group_courses.groupBy("course_id")
        .agg(top_group.alias("best"))
        .select("course_id", "best.*")
    )


def _generate_candidates(
    members: DataFrame, group_courses: DataFrame, courses: DataFrame, limit: int
) -> DataFrame:
    """Generate scored candidates guaranteed to include each student's top untaken courses.

    For a student with n courses, the top n + ``limit`` entries of any ranking contain ``limit`` new
    ones. Only those are taken from the group's ranking, and from the global one in case it is too short.
    """
    member_ranks = members.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.col("courses") + limit - 1))
    )
    # Smooth with the course's global share as a prior, weighted as one additional peer.
    group_support = group_courses.selectExpr(
        "peer_group", "course_id", "peer_takers + share AS support"
    )
    rankings = _rank_by_support(
        union_all([group_support, courses.selectExpr("course_id", "share AS support")])
    )
    global_ranking = rankings.filter("peer_group IS NULL").drop("peer_group")
    return (
        skew_join(member_ranks, rankings, ["peer_group", "ahead"])
        .unionByName(skew_join(member_ranks, global_ranking, "ahead"))
        .groupBy("student_id", "course_id")
        .agg(F.max(F.col("support") / (F.col("peers") + 1)).alias("score"))
    )


def _rank_by_support(df: DataFrame) -> DataFrame:
    """Add ``ahead``, the zero-based rank of each course within its group by descending ``support``."""
    groups = OrderedGroups.of(
        df.withColumn("order", -F.col("support")), "peer_group", ["order", "course_id"]
    )
    return materialize(
        groups.with_preceding(ahead=total(F.lit(1))).rows.select(*df.columns, "ahead")
    )
