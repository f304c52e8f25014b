"""Reports on how courses relate through the students who take them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.pagerank import Route, pagerank
from rollbook.plans.joins import skew_join, tiled_join, with_match_flag
from rollbook.plans.lineage import materialize
from rollbook.plans.sizing import get_rows_per_tile
from rollbook.sources.database import Source, Tables, open_tables
from rollbook.sources.records import get_offering_details, drop_nulls


def course_pairs(
    spark: SparkSession, database: Source, min_students: int = 3
) -> DataFrame:
    """Return the course pairs with at least ``min_students`` students in common, and their Jaccard index.

    Pairing a student's courses is quadratic, which is expensive for hot keys such as placeholder ids. A pair
    that no regular student took needs ``min_students`` hot ids to qualify, so their courses are self-joined
    only if that many share them. Their contribution to all candidate pairs is counted by a join.
    """
    student_courses = _get_courses_taken(open_tables(spark, database), "course_id")
    course_counts = materialize(
        student_courses.groupBy("course_id")
        .count()
        .filter(F.col("count") >= min_students)
    )
    student_courses = skew_join(
        student_courses, course_counts.select("course_id"), "course_id", "left_semi"
    )
    hot_keys = (
        student_courses.groupBy("student_id")
        .count()
        .filter(F.col("count") > get_rows_per_tile(spark))
    )
    student_courses = materialize(
        with_match_flag(student_courses, hot_keys, "student_id", "is_heavy")
    )
    hot_rows, regular_rows = (
        student_courses.filter(F.col("is_heavy") == is_hot).select(
            "student_id", "course_id"
        )
        for is_hot in (True, False)
    )

    pairs = _count_course_pairs(regular_rows)
    if not hot_rows.isEmpty():
        shared_courses = (
            hot_rows.groupBy("course_id").count().filter(F.col("count") >= min_students)
        )
        candidate_pairs = _count_course_pairs(
            skew_join(hot_rows, shared_courses, "course_id", "left_semi")
        ).withColumn("count", F.lit(0))
        pairs = materialize(_sum_pair_counts(pairs.union(candidate_pairs)))
        matched_a = tiled_join(
            pairs.drop("count"), hot_rows.toDF("student_id", "course_a"), "course_a"
        )
        matched_both = matched_a.join(
            hot_rows.toDF("student_id", "course_b"), ["student_id", "course_b"]
        )
        pairs = _sum_pair_counts(
            pairs.union(matched_both.select("course_a", "course_b", F.lit(1)))
        )

    pairs = pairs.filter(F.col("count") >= min_students)
    for side in "ab":
        pairs = skew_join(
            pairs,
            course_counts.toDF(f"course_{side}", f"takers_{side}"),
            f"course_{side}",
        )
    return pairs.selectExpr(
        "course_a",
        "course_b",
        "count AS students_both",
        "count / (takers_a + takers_b - count) AS jaccard",
    )


def _count_course_pairs(student_courses: DataFrame) -> DataFrame:
    pairs = tiled_join(
        student_courses.toDF("student_id", "course_a"),
        student_courses.toDF("student_id", "course_b"),
        "student_id",
    )
    return pairs.filter("course_a < course_b").groupBy("course_a", "course_b").count()


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("course_a", "course_b").agg(F.sum("count").alias("count"))


def course_pathway_rank(
    spark: SparkSession, database: Source, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score courses by their centrality in students' paths from one semester to the next.

    A course links to each other course that a student took in their next semester, weighted by
    the number of distinct students who did. The score is the course's PageRank; scores sum to 1.

    Links are enumerated directly for regular students. For hot keys, such as a placeholder id that
    may have every course in a semester, they are routed through bundles of courses instead.
    """
    student_courses = _get_courses_taken(
        open_tables(spark, database), "start_date", "course_id"
    )
    # Window partitions are bounded because they have one row per semester start date.
    student_window = Window.partitionBy("student_id")
    terms = student_courses.groupBy("student_id", "start_date").agg(
        F.row_number().over(student_window.orderBy("start_date")).alias("term"),
        (F.max(F.count("*")).over(student_window) > get_rows_per_tile(spark)).alias(
            "is_catch_all"
        ),
    )
    paths = materialize(skew_join(student_courses, terms, ["student_id", "start_date"]))

    links = _build_direct_links(paths.filter("NOT is_catch_all"))
    bundled_routes = []
    if not paths.filter("is_catch_all").isEmpty():
        route, self_loop_corrections = _build_bundled_links(
            paths.filter("is_catch_all")
        )
        links = links.union(self_loop_corrections)
        bundled_routes = [route]
    courses = student_courses.select("course_id").distinct()
    return pagerank(
        courses, [[materialize(links)], *bundled_routes], steps, damping
    ).toDF("course_id", "score")


def _align_consecutive_terms(
    paths: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Project ``column`` as ``source`` and as ``target``, keyed so that each student's term joins to their next."""
    return (
        paths.selectExpr("student_id", "term + 1 AS term", f"{column} AS source"),
        paths.selectExpr("student_id", "term", f"{column} AS target"),
    )


def _build_direct_links(paths: DataFrame) -> DataFrame:
    """Build weighted course links for students with few enough courses per term to join directly."""
    sources, targets = _align_consecutive_terms(paths, "course_id")
    return (
        sources.join(targets, ["student_id", "term"])
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count_distinct("student_id").alias("weight"))
    )


def _build_bundled_links(paths: DataFrame) -> tuple[Route, DataFrame]:
    """Build a route through course bundles, plus links of weight -1 that cancel its self-loops.

    A bundle is the set of courses that one student took in exactly the same terms, so the number of terms
    bounds the bundles per student. If a term of one bundle immediately precedes a term of another, the
    student contributes one link from every course in the first to every course in the second.
    """
    bundle_key = ["student_id", "terms"]
    course_terms = paths.groupBy("student_id", "course_id").agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )
    bundles = materialize(
        course_terms.select(bundle_key)
        .distinct()
        .withColumn("bundle", F.monotonically_increasing_id())
    )
    bundle_courses = materialize(skew_join(course_terms, bundles, bundle_key))

    sources, targets = _align_consecutive_terms(
        bundles.withColumn("term", F.explode("terms")), "bundle"
    )
    bundle_links = (
        tiled_join(sources, targets, ["student_id", "term"])
        .select("source", "target")
        .distinct()
    )
    bundle_links = materialize(bundle_links.withColumn("weight", F.lit(1)))
    route = [
        bundle_courses.selectExpr(
            "course_id AS source", "bundle AS target", "1 AS weight"
        ),
        bundle_links,
        bundle_courses.selectExpr(
            "bundle AS source", "course_id AS target", "1 AS weight"
        ),
    ]
    self_loops = skew_join(
        bundle_courses,
        bundle_links.filter("source = target").selectExpr("source AS bundle"),
        "bundle",
    )
    return route, self_loops.selectExpr(
        "course_id AS source", "course_id AS target", "-1 AS weight"
    )


def _get_courses_taken(tables: Tables, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``student_id`` and the given offering columns."""
    enrollments = drop_nulls(tables["enrollment"], "student_id")
    student_courses = skew_join(
        enrollments, get_offering_details(tables, *columns), "offering_id"
    )
    return materialize(student_courses.select("student_id", *columns).distinct())
