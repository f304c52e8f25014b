"""Approximate reports built on fixed-size sketches that can be merged across tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.values import first_matching_label
from rollbook.plans.joins import skew_join
from rollbook.sources.database import Source, open_tables
from rollbook.sources.records import (
    ABSENT,
    get_latest_marks,
    get_distinct_enrollments,
    aggregate_mark_counts,
    get_offering_details,
    filter_valid_marks,
    drop_nulls,
)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# Maximum relative rank error of the approximate quantiles.
_RANK_ERROR = 0.001
_PERCENTILES = (10, 25, 50, 75)


def approx_attending_students(spark: SparkSession, database: Source) -> DataFrame:
    """Estimate the distinct count of attending students by department, by month and by both.

    Any Present or Late mark counts, even one corrected later. Subtotals come from merging
    the department-month sketches, so the marks are read once.
    """
    tables = open_tables(spark, database)
    attended_months = (
        filter_valid_marks(tables["attendance"])
        .filter(F.col("mark") != ABSENT)
        .select(
            "enrollment_id", F.trunc("attendance_date", "month").alias("month_start")
        )
        .distinct()
    )
    enrollments = drop_nulls(
        get_distinct_enrollments(tables, "student_id", "offering_id"), "student_id"
    )
    sketches = (
        attended_months.join(
            skew_join(
                enrollments, get_offering_details(tables, "dept_id"), "offering_id"
            ),
            "enrollment_id",
        ).groupBy("dept_id", "month_start")
        # Hash the id because HLL sketches ignore empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("student_id"), _HLL_PRECISION).alias("sketch"))
    )
    level_conditions = {
        "month": F.isnull("dept_id"),
        "department": F.isnull("month_start"),
    }
    return (
        sketches.groupingSets(
            [["dept_id", "month_start"], ["dept_id"], ["month_start"]],
            "dept_id",
            "month_start",
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"))
        .select(
            first_matching_label(level_conditions, otherwise="department_month").alias(
                "level"
            ),
            "*",
        )
    )


def approx_attendance_quantiles(spark: SparkSession, database: Source) -> DataFrame:
    """Estimate attendance rate percentiles per semester, over the enrollments that have marks."""
    tables = open_tables(spark, database)
    offerings = get_offering_details(tables, "semester_id")
    enrollment_semesters = skew_join(
        get_distinct_enrollments(tables, "offering_id"), offerings, "offering_id"
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx(
        F.expr("(present + late) / marks"), probabilities, round(1 / _RANK_ERROR)
    )
    return (
        aggregate_mark_counts(get_latest_marks(tables["attendance"]), "enrollment_id")
        .join(enrollment_semesters, "enrollment_id")
        .groupBy("semester_id")
        .agg(
            F.count("*").alias("enrollments"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_hot_offerings(
    spark: SparkSession, database: Source, share: float = 0.002
) -> DataFrame:
    """Find the offerings with the most enrollment requests and estimate their counts in a single pass.

    Every offering with at least ``share`` of the requests is included, and none with less than
    half of that.
    """
    requests = drop_nulls(
        open_tables(spark, database)["enroll_requests"], "offering_id"
    )
    # A frequent-items sketch with m counters has an error of at most 3.5/m of the total, here under share/4.
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    summary = requests.agg(
        F.expr(f"approx_top_k(offering_id, {top_k}, {num_counters})").alias("frequent"),
        F.count("*").alias("total_requests"),
    )
    return summary.select(
        F.inline("frequent").alias("offering_id", "requests"), "total_requests"
    ).filter(F.col("requests") >= 0.75 * share * F.col("total_requests"))
