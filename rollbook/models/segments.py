"""Cluster students by grades and attendance so that advisers can tailor support to each segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.grades import grade_average, grade_tenths
from rollbook.plans.lineage import materialize
from rollbook.sources.database import Source, Tables, open_tables
from rollbook.sources.records import (
    get_latest_marks,
    get_distinct_enrollments,
    aggregate_mark_counts,
    drop_nulls,
)

FEATURES = ("mean_points", "absent_share", "late_share")


def student_segments(
    spark: SparkSession, database: Source, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each student's mean grade points, absence and lateness rates, and ``segment``.

    Segments come from k-means on the three features, each scaled to unit variance, and are numbered
    by descending grades. Students with no point-bearing grade or no attendance marks are excluded.
    """
    students = materialize(_build_features(open_tables(spark, database)))
    stddevs = students.agg(
        *(F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return students.withColumn("segment", F.lit(0))

    features_df = students.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centers = [center[0] for center in model.clusterCenters()]
    ranked_clusters = sorted(range(len(centers)), key=lambda cluster: -centers[cluster])
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *students.columns, segment.cast("int").alias("segment")
    )


def _build_features(tables: Tables) -> DataFrame:
    enrollments = drop_nulls(
        get_distinct_enrollments(tables, "student_id", "grade"), "student_id"
    )
    features = (
        enrollments.withColumn("tenths", grade_tenths("grade"))
        .join(
            aggregate_mark_counts(
                get_latest_marks(tables["attendance"]), "enrollment_id"
            ),
            "enrollment_id",
            "left",
        )
        .groupBy("student_id")
        .agg(
            F.when(
                F.count("tenths") > 0, grade_average(F.sum("tenths"), F.count("tenths"))
            ).alias("mean_points"),
            (F.sum("absent") / F.sum("marks")).alias("absent_share"),
            (F.sum("late") / F.sum("marks")).alias("late_share"),
        )
    )
    return drop_nulls(features, *FEATURES)
