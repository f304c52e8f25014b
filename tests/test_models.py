"""Tests for model accuracy on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.models.anomalies import unusual_audit_activity
from rollbook.models.demand import forecast_offering_size
from rollbook.models.failure import predict_course_failure, score_course_failure
from rollbook.models.recommendations import recommend_courses
from rollbook.models.segments import FEATURES, student_segments
from rollbook.sources.database import Database
from rollbook.sources.records import get_offering_details
from rollbook.specifications import get_sql_specifications
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    values,
)

ENROLLED = "enrollment JOIN course_offering USING (offering_id) JOIN semester USING (semester_id)"


@pytest.fixture(scope="module")
def generated(data_dir):
    return data_dir / "sf0.1"


def test_failure_model_meets_auc_threshold_on_held_out_semesters(spark, generated):
    predictions = predict_course_failure(spark, generated).toArrow().to_pandas()
    expected = run_sql(
        generated,
        f"SELECT DISTINCT enrollment_id FROM {ENROLLED} WHERE start_date >= '2024-01-01'",
    )
    assert sorted(predictions.enrollment_id) == sorted(
        expected["enrollment_id"].to_pylist()
    )
    assert predictions.risk.between(0, 1).all()

    labeled = predictions.dropna()
    is_failure = labeled.label == 1
    auc = (labeled.risk.rank()[is_failure].mean() - (is_failure.sum() + 1) / 2) / (
        ~is_failure
    ).sum()
    assert auc >= 0.70


def test_saved_model_scores_without_labels_or_future_attendance(
    spark, data_dir, output
):
    tables = Database(spark, data_dir / "sf0.01")
    semester_start = date(2024, 9, 2)
    risks = index_by_key(
        predict_course_failure(spark, tables, output), "enrollment_id", "risk"
    )

    enrollments_df = tables["enrollment"].join(
        get_offering_details(tables, "start_date"), "offering_id"
    )
    known_grade = F.when(F.col("start_date") < semester_start, F.col("grade"))
    week_six_snapshot = dict(tables) | {
        "enrollment": enrollments_df.where(F.col("start_date") <= semester_start)
        .withColumn("grade", known_grade)
        .drop("status"),
        "attendance": tables["attendance"].where(
            F.col("attendance_date") < semester_start + timedelta(42)
        ),
    }
    snapshot_risks = index_by_key(
        score_course_failure(spark, week_six_snapshot, output, semester_start),
        "enrollment_id",
        "risk",
    )
    assert len(set(snapshot_risks.values())) > 100
    assert snapshot_risks == pytest.approx({key: risks[key] for key in snapshot_risks})


def test_forecast_outperforms_median_baseline(spark, generated):
    offering_sizes = run_sql(
        generated,
        """SELECT offering_id, year(start_date) AS year, count(DISTINCT enrollment_id) AS actual
           FROM course_offering JOIN semester USING (semester_id) LEFT JOIN enrollment USING (offering_id)
           GROUP BY ALL""",
    ).to_pylist()
    forecasts = collect_rows(forecast_offering_size(spark, generated))
    held_out = [row for row in offering_sizes if row["year"] == 2024]
    assert values(forecasts, "offering_id actual") == values(
        held_out, "offering_id actual"
    )
    median = np.median(
        [row["actual"] for row in offering_sizes if (row["year"] or 2024) < 2024]
    )
    actual, predicted = np.array(values(forecasts, "actual predicted")).T
    assert predicted.min() >= 0
    assert abs(actual - predicted).mean() <= 0.9 * abs(actual - median).mean()


def test_forecast_ignores_target_year_enrollments(spark, campus):
    tables = Database(spark, campus())
    tables_without_spring = dict(tables) | {
        "enrollment": tables["enrollment"].where("offering_id = 'O1'")
    }
    for source in (tables, tables_without_spring):
        forecasts_df = forecast_offering_size(spark, source, 2025)
        assert index_by_key(forecasts_df, "offering_id", "predicted") == {
            "O2": 1,
            "O3": 1,
            "O4": 1,
        }


def get_courses_by_student(folder, condition):
    courses_by_student = defaultdict(set)
    sql = f"SELECT student_id, course_id FROM {ENROLLED} WHERE {condition}"
    for student, course in values(run_sql(folder, sql).to_pylist()):
        if student is not None and course is not None:
            courses_by_student[student].add(course)
    return courses_by_student


def validate_recommendations(recommendations_df, history):
    catalog = set().union(*history.values())
    recs_by_student = defaultdict(list)
    for student, *rec in values(recommendations_df):
        recs_by_student[student].append(rec)
    assert recs_by_student.keys() <= history.keys()
    for student, taken_courses in history.items():
        ranks, courses, scores = (
            [rec[i] for rec in recs_by_student[student]] for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(catalog - taken_courses)) + 1))
        assert len(set(courses) & (catalog - taken_courses)) == len(courses)
        assert scores == sorted(scores, reverse=True)
    return {
        student: {course for _, course, _ in recs}
        for student, recs in recs_by_student.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, generated):
    history, held_out = (
        get_courses_by_student(generated, f"start_date {op} '2024-07-01'")
        for op in ("<", ">=")
    )
    model_recs = validate_recommendations(recommend_courses(spark, generated), history)
    student_counts = Counter(
        course for taken_courses in history.values() for course in taken_courses
    )
    popular_courses = sorted(
        student_counts, key=lambda course: (-student_counts[course], course)
    )
    baseline_recs = {
        student: set(
            [course for course in popular_courses if course not in taken_courses][:5]
        )
        for student, taken_courses in history.items()
    }

    def count_hits(recs_by_student):
        return sum(
            bool(recs_by_student[student] & held_out[student]) for student in history
        )

    assert count_hits(model_recs) > 3 * count_hits(baseline_recs)


def test_recommendations_are_complete_with_few_candidate_courses(
    spark, messy, any_group_size
):
    validate_recommendations(
        recommend_courses(spark, messy),
        get_courses_by_student(messy, "start_date < '2024-07-01'"),
    )


def test_segments_are_compact_and_ordered_by_grades(spark, data_dir):
    students = student_segments(spark, data_dir / "sf0.01").toArrow().to_pandas()
    scaled_features = students[list(FEATURES)] / students[list(FEATURES)].std(ddof=0)
    centroids = scaled_features.groupby(students.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_points.is_monotonic_decreasing
    assert (squared_distances.argmin(axis=1) == students.segment).mean() >= 0.95
    assert (
        squared_distances[students.index, students.segment].sum()
        <= 0.6 * scaled_features.size
    )


def test_segment_features_match_sql_on_dirty_data(spark, messy):
    expected_sql = f"""
        WITH points AS (
            SELECT student_id,
                   avg(MAP {{'a': 4, 'a-': 3.7, 'b+': 3.3, 'c+': 2.3, 'd': 1, 'f': 0}}[folded]) AS mean_points
            FROM (SELECT DISTINCT *, lower(strip_accents(grade)) AS folded FROM enrollment) GROUP BY ALL
        )
        SELECT student_id, mean_points, sum(days_absent) / sum(days_present + days_late + days_absent) AS absent_share,
               sum(days_late) / sum(days_present + days_late + days_absent) AS late_share
        FROM ({get_sql_specifications()["attendance_rates"]}) JOIN points USING (student_id)
        WHERE attendance_rate IS NOT NULL AND mean_points IS NOT NULL
        GROUP BY ALL"""
    assert_same_rows(
        student_segments(spark, messy).drop("segment"), run_sql(messy, expected_sql)
    )


def test_flags_injected_anomalies_but_not_routine_activity(spark, campus):
    def make_audit_rows(
        account, day, count, hour=10, action="UPDATE", offering_id="O2"
    ):
        action_date = datetime(2025, 2, 1, hour) + timedelta(day)
        return [
            {
                "changed_by": account,
                "action_date": action_date,
                "action_type": action,
                "offering_id": offering_id,
            }
        ] * count

    # Synthetic audit log: routine clerk activity, a nightly delete job and four anomalous bursts.
    audit_rows = make_audit_rows("newcomer", 3, 2) + make_audit_rows(None, 3, 500)
    for day in range(60):
        audit_rows += make_audit_rows("clerk", day, 10 + day // 5) + make_audit_rows(
            "nightly", day, 50, hour=2, action="DELETE"
        )
    audit_rows += make_audit_rows("clerk", 10, 30, hour=3) + make_audit_rows(
        "clerk", 20, 30, action="DELETE"
    )
    audit_rows += make_audit_rows("clerk", 30, 30, offering_id="O1") + make_audit_rows(
        "clerk", 40, 900
    )
    input_dir = campus(
        enrollment_audit=[
            row | {"audit_id": 100 + i} for i, row in enumerate(audit_rows)
        ]
    )
    assert values(
        unusual_audit_activity(spark, input_dir), "changed_by action_day reasons"
    ) == [
        ("clerk", date(2025, 2, 1) + timedelta(day), [reason])
        for day, reason in [
            (10, "night_writes"),
            (20, "deletes"),
            (30, "late_changes"),
            (40, "writes"),
        ]
    ]
