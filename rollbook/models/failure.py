"""Predict the risk that an enrollment ends in failure or withdrawal, six weeks into the semester."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.grades import grade_tenths, scale_grade
from rollbook.plans.joins import skew_join
from rollbook.plans.lineage import materialize
from rollbook.sources.database import (
    Folder,
    Source,
    Tables,
    create_literal_df,
    open_tables,
)
from rollbook.sources.records import (
    get_latest_marks,
    get_distinct_enrollments,
    aggregate_mark_counts,
    get_offering_details,
)
from rollbook.sources.revision import Revision

MODEL = "failure_model"

_FAILING_GRADES = ("F", "W")
_EARLY_DAYS = 42
_INTERCEPT = "intercept"

# Rates are smoothed towards zero with pseudo-counts, so that one absence in one attendance mark
# does not look like six weeks of absence. Past grade points are centered on a C+.
_FEATURES = {
    "absent_share": "absent / (marks + 2)",
    "late_share": "late / (marks + 2)",
    "present_share": "present / (marks + 2)",
    "past_failure_share": "past_failures / (past_results + 2)",
    "past_points": "(past_tenths - 23 * past_graded) / (10 * (past_graded + 2))",
    "experience": "past_results / (past_results + 2)",
}


def predict_course_failure(
    spark: SparkSession,
    database: Source,
    output: Folder | None = None,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on semesters starting before ``since`` and score enrollments in the remaining semesters.

    The model is a logistic regression on attendance in the first six weeks and the student's
    grades in earlier semesters. Its weights are saved in ``output`` as ``failure_model``, for
    ``score_course_failure``. ``label`` is 1 for F or W, 0 for other grades on the scale, else null.
    """
    examples = materialize(_build_examples(open_tables(spark, database)))
    weights = _fit(
        examples.filter((F.col("start_date") < since) & F.isnotnull("label"))
    )
    revision = Revision(spark, output)
    revision.replace(
        MODEL,
        create_literal_df(
            spark, ", ".join(f"{name} double" for name in weights), [weights.values()]
        ),
    )
    revision.publish()
    return _score_examples(examples, weights, since)


def score_course_failure(
    spark: SparkSession, database: Source, model: Folder, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Score enrollments in semesters starting on or after ``since`` with a saved model."""
    weights = open_tables(spark, model)[MODEL].first().asDict()
    return _score_examples(
        _build_examples(open_tables(spark, database)), weights, since
    )


def _build_examples(tables: Tables) -> DataFrame:
    """Build each enrollment's label and features. To avoid leakage, features exclude its grade and later marks."""
    enrollments = skew_join(
        get_distinct_enrollments(tables, "student_id", "offering_id", "grade"),
        get_offering_details(tables, "start_date"),
        "offering_id",
    ).withColumn("label", scale_grade("grade").isin(*_FAILING_GRADES).cast("int"))
    early_marks = (
        get_latest_marks(tables["attendance"])
        .join(enrollments.select("enrollment_id", "start_date"), "enrollment_id")
        .filter(F.col("attendance_date") < F.date_add("start_date", _EARLY_DAYS))
    )
    with_marks = enrollments.join(
        aggregate_mark_counts(early_marks, "enrollment_id"), "enrollment_id", "left"
    )
    with_history = skew_join(
        with_marks,
        _aggregate_prior_results(enrollments),
        ["student_id", "start_date"],
        "left",
    )
    features = (
        f"coalesce({expression}, 0) AS {name}" for name, expression in _FEATURES.items()
    )
    return with_history.selectExpr("enrollment_id", "start_date", "label", *features)


def _aggregate_prior_results(enrollments: DataFrame) -> DataFrame:
    """Compute cumulative totals over earlier semesters for each student and semester start date."""
    tenths = grade_tenths("grade")
    aggregates = {
        "past_results": F.count("label"),
        "past_failures": F.sum("label"),
        "past_graded": F.count(tenths),
        "past_tenths": F.sum(tenths),
    }
    prior_window = (
        Window.partitionBy("student_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        enrollments.groupBy("student_id", "start_date")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns({name: F.sum(name).over(prior_window) for name in aggregates})
    )


def _fit(train_df: DataFrame) -> dict[str, float]:
    # One all-zero example per label keeps the fit well defined when there is little or no training data.
    dummy_rows = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id", *("0" for _ in _FEATURES)
    )
    examples = train_df.select("label", *_FEATURES).union(dummy_rows)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        examples.select("label", array_to_vector(F.array(*_FEATURES)).alias("features"))
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(_FEATURES, model.coefficients.toArray().tolist())),
    }


def _score_examples(
    examples: DataFrame, weights: dict[str, float], since: date
) -> DataFrame:
    log_odds = sum(
        (F.col(name) * weights[name] for name in _FEATURES), F.lit(weights[_INTERCEPT])
    )
    risk = 1 / (1 + F.exp(-log_odds))
    return examples.filter(F.col("start_date") >= since).select(
        "enrollment_id", "label", risk.alias("risk")
    )
