"""Test reports against hand-computed results, invariants or brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, permutations, product
from random import Random

import pytest

from rollbook.plans.sizing import GROUP_ROWS_SETTING
from rollbook.reports import standard, views
from rollbook.reports import timetable
from rollbook.reports.attendance import roll_coverage
from rollbook.reports.courses import course_pairs, course_pathway_rank
from rollbook.reports.estimates import (
    approx_attendance_quantiles,
    approx_attending_students,
    approx_hot_offerings,
)
from rollbook.reports.grades import department_top_students
from rollbook.reports.timetable import exam_slots
from rollbook.sources.database import Database
from rollbook.specifications import get_sql_specifications
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    make_request,
    make_df,
    collect_rows,
    run_sql,
    make_rows,
    values,
)


@pytest.fixture(params=["odd", "generated"])
def tables(request, messy, data_dir):
    return messy if request.param == "odd" else data_dir / "sf0.01"


def collect_as_tuples(df):
    return [tuple(row) for row in df.collect()]


def get_sql_rows(folder, sql):
    return values(run_sql(folder, sql).to_pylist())


def test_standard_reports_return_expected_rows_in_order(spark, campus):
    folder = campus()
    assert collect_as_tuples(standard.active_enrollments(spark, folder, limit=2)) == [
        ("S1", "Ada Brin", "Etching", "Tue 14:00-15:30", "Ona"),
        ("S2", "Bo Cael", "Etching", "Tue 14:00-15:30", "Ona"),
    ]
    assert collect_as_tuples(standard.department_faculty_count(spark, folder)) == [
        ("Arts", 2),
        ("Geology", 1),
        ("Economics", 0),
    ]
    assert collect_as_tuples(standard.course_popularity(spark, folder)) == [
        ("ART1", "Drawing", 2),
        ("ART2", "Etching", 2),
        ("GEO1", "Minerals", 0),
    ]
    assert collect_as_tuples(standard.faculty_workload(spark, folder)) == [
        ("T1", "Ona Vell", "AUT2024", 1, 4),
        ("T1", "Ona Vell", "SPR2025", 2, 6),
        ("T3", "Ruk Sael", "SPR2025", 1, 3),
    ]
    assert values(views.department_summary(spark, folder)) == [
        ("ART", "Arts", 1, 2, 3),
        ("ECO", "Economics", 1, 0, 0),
        ("GEO", "Geology", 2, 1, 1),
    ]


def test_report_accepts_dataframes_instead_of_folder(spark, campus):
    faculty_df = Database(spark, campus())["faculty"].filter("dept_id = 'GEO'")
    assert values(standard.faculty_roster(spark, {"faculty": faculty_df})) == [
        ("T3", "Ruk", "Sael")
    ]


def test_republishing_replaces_all_reports_atomically(
    spark, campus, empty, output, stopping
):
    folder = campus()
    standard.publish_reports(spark, folder, output)
    with stopping():
        standard.publish_reports(spark, empty, output)
    for report in standard.STANDARD_REPORTS:
        assert values(Database(spark, output)[report.__name__]) == values(
            report(spark, folder)
        )

    assert set(
        index_by_key(
            standard.publish_reports(spark, empty, output), "report", "row_count"
        ).values()
    ) == {0}
    assert [report_df.count() for report_df in Database(spark, output).values()] == [
        0
    ] * 6

    standard.publish_reports(spark, folder, output)
    assert (
        spark.read.parquet(
            str(output / "student_roster"), recursiveFileLookup=True
        ).count()
        == 4
    )
    assert spark.read.parquet(str(output / "faculty_roster")).count() == 3


def test_equal_averages_tie_without_floating_point_error(spark, campus):
    # Both students average exactly 3.0, but (3.7 * 4 + 2.3 * 4) / 8 may not be exact in floating point.
    enrollments = make_rows(
        "enrollment_id student_id offering_id grade",
        *[("G1", "S2", "O1", "B"), ("G2", "S2", "O3", "B")],
        *[("G3", "S3", "O1", "A-"), ("G4", "S3", "O3", "C+"), ("G5", "S3", "O2", "B")],
    )
    ranking_df = department_top_students(
        spark, campus(enrollment=enrollments), min_credits=8
    )
    assert values(ranking_df) == [("GEO", 1, "S3", 10, 3.0), ("GEO", 2, "S2", 8, 3.0)]


def test_roll_coverage_matches_sql_for_varied_semester_dates(spark, campus):
    rng, base_date = Random(3), date(1969, 10, 1)
    start_dates = [base_date + timedelta(offset) for offset in range(140)]
    semesters = [(f"X{i}", start) for i, start in enumerate(start_dates)]
    schedules = [
        "Mon 09:00-10:00",
        "Sun 09:00-10:00",
        "Mon/Tue/Wed/Thu/Fri/Sat/Sun 09:00-10:00",
        "never",
    ]
    folder = campus(
        semester=[
            {
                "semester_id": key,
                "start_date": start,
                "end_date": start + timedelta(rng.choice([1, 5, 62, 63, 200])),
            }
            for key, start in semesters
        ],
        course_offering=[
            {"offering_id": key, "semester_id": key, "schedule": rng.choice(schedules)}
            for key, _ in semesters
        ],
        enrollment=[{"enrollment_id": key, "offering_id": key} for key, _ in semesters],
        attendance=[
            {"enrollment_id": key, "attendance_date": start + timedelta(day)}
            for key, start in semesters[5:]
            for day in range(-70, 150)
            if rng.random() < 0.97
        ],
    )
    assert_same_rows(
        roll_coverage(spark, folder),
        run_sql(folder, get_sql_specifications()["roll_coverage"]),
    )


def test_course_pairs_with_single_student(spark, campus):
    assert values(course_pairs(spark, campus(), min_students=1)) == [
        ("ART1", "ART2", 1, 1 / 3)
    ]


def assert_rank_equals_power_iteration(spark, folder, steps):
    student_histories = defaultdict(lambda: defaultdict(set))
    sql = """SELECT student_id, start_date, course_id
             FROM enrollment JOIN course_offering USING (offering_id) JOIN semester USING (semester_id)"""
    enrollments = [row for row in get_sql_rows(folder, sql) if None not in row]
    for student, start_date, course in enrollments:
        student_histories[student][start_date].add(course)
    edge_weights = defaultdict(Counter)
    for history in student_histories.values():
        transitions = (
            product(history[earlier], history[later])
            for earlier, later in pairwise(sorted(history))
        )
        for source, target in set().union(*transitions):
            if source != target:
                edge_weights[source][target] += 1

    courses = {course for _, _, course in enrollments}
    scores = dict.fromkeys(courses, 1 / len(courses))
    for _ in range(steps):
        dangling_mass = sum(
            score for course, score in scores.items() if course not in edge_weights
        )
        next_scores = dict.fromkeys(
            courses, (0.15 + 0.85 * dangling_mass) / len(courses)
        )
        for source, targets in edge_weights.items():
            for target, weight in targets.items():
                next_scores[target] += 0.85 * scores[source] * weight / targets.total()
        scores = next_scores
    assert index_by_key(
        course_pathway_rank(spark, folder, steps), "course_id", "score"
    ) == pytest.approx(scores, rel=1e-9)


def test_pathway_rank_matches_power_iteration(spark, tables):
    assert_rank_equals_power_iteration(spark, tables, steps=20)


def test_pathway_rank_with_oversized_groups_matches_power_iteration(
    spark, messy, configure
):
    configure({GROUP_ROWS_SETTING: 4})
    assert_rank_equals_power_iteration(spark, messy, steps=3)


def test_pathway_rank_redistributes_dangling_node_score_evenly(spark, campus):
    # The only edge is ART1 -> ART2, so ART2 is a dangling node.
    scores = index_by_key(
        course_pathway_rank(spark, campus(), steps=2, damping=0.5), "course_id", "score"
    )
    assert scores == pytest.approx({"ART1": 13 / 32, "ART2": 19 / 32})


def assert_slots_satisfy_constraints(slots, folder):
    offerings_sql = "SELECT offering_id, semester_id FROM course_offering WHERE semester_id IS NOT NULL"
    semester_by_offering = dict(get_sql_rows(folder, offerings_sql))
    exams_by_student_semester = defaultdict(set)
    conflicts = defaultdict(set)
    for student, offering in get_sql_rows(
        folder, "SELECT student_id, offering_id FROM enrollment"
    ):
        if student is not None and offering in semester_by_offering:
            exams_by_student_semester[student, semester_by_offering[offering]].add(
                offering
            )
    for exams in exams_by_student_semester.values():
        for exam, other_exam in permutations(exams, 2):
            conflicts[exam].add(other_exam)

    assert index_by_key(slots, "offering_id", "semester_id") == semester_by_offering
    slot_by_offering = index_by_key(slots, "offering_id", "slot")
    for row in slots:
        used_slots = {
            slot_by_offering[neighbor] for neighbor in conflicts[row["offering_id"]]
        }
        assert row["conflicts"] == len(conflicts[row["offering_id"]])
        assert row["slot"] == min(set(range(1, len(used_slots) + 2)) - used_slots)


def test_exam_slots_satisfy_constraints(spark, data_dir):
    assert_slots_satisfy_constraints(
        collect_rows(exam_slots(spark, data_dir / "sf0.01")), data_dir / "sf0.01"
    )


def test_exam_slots_are_independent_of_group_size_limit(spark, messy, configure):
    baseline_slots = collect_rows(exam_slots(spark, messy))
    assert_slots_satisfy_constraints(baseline_slots, messy)
    configure({GROUP_ROWS_SETTING: 4})
    assert values(exam_slots(spark, messy)) == values(baseline_slots)


def test_exam_slots_skip_pairing_offerings_shared_by_hot_student_ids(
    spark, campus, monkeypatch
):
    enrollments = [
        (f"ALL{student}", f"X{i}") for student in range(5) for i in range(student, 120)
    ]
    enrollments.append(("ALL4", "O4"))
    folder = campus(
        course_offering=[
            {"offering_id": f"X{i}", "semester_id": "SPR2025"} for i in range(120)
        ],
        enrollment=[
            {
                "enrollment_id": student + offering,
                "student_id": student,
                "offering_id": offering,
            }
            for student, offering in enrollments
        ],
    )
    join_results = []
    original_join = timetable.tiled_join

    def spy_on_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(timetable, "tiled_join", spy_on_join)
    assert_slots_satisfy_constraints(collect_rows(exam_slots(spark, folder)), folder)
    assert [pairs_df.count() for pairs_df in join_results] == [117 + 3]


def test_attending_student_estimates_are_within_five_percent(spark, tables):
    exact_counts = get_sql_rows(
        tables,
        """SELECT dept_id, month_start, count(DISTINCT student_id)
           FROM (SELECT *, date_trunc('month', attendance_date)::DATE AS month_start FROM attendance) a
           JOIN enrollment USING (enrollment_id) JOIN course_offering USING (offering_id) JOIN course USING (course_id)
           WHERE lower(strip_accents(a.status)) IN ('present', 'late')
             AND month_start IS NOT NULL AND student_id IS NOT NULL AND dept_id IS NOT NULL
           GROUP BY GROUPING SETS ((dept_id, month_start), (dept_id), (month_start))""",
    )
    levels = {
        (False, False): "department_month",
        (False, True): "department",
        (True, False): "month",
    }
    assert values(
        approx_attending_students(spark, tables), "dept_id month_start students level"
    ) == [
        (
            dept,
            month,
            pytest.approx(student_count, rel=0.05, abs=3),
            levels[dept is None, month is None],
        )
        for dept, month, student_count in exact_counts
    ]


def test_attendance_quantiles_are_within_one_percent_rank_error(spark, tables):
    rates = defaultdict(list)
    sql = f"""SELECT semester_id, attendance_rate
              FROM ({get_sql_specifications()["attendance_rates"]}) JOIN course_offering USING (offering_id)
              WHERE semester_id IS NOT NULL AND attendance_rate IS NOT NULL"""
    for semester, rate in get_sql_rows(tables, sql):
        rates[semester].append(rate)

    estimates = collect_rows(approx_attendance_quantiles(spark, tables))
    assert index_by_key(estimates, "semester_id", "enrollments") == {
        semester: len(rates[semester]) for semester in rates
    }
    for row, percentile in product(estimates, (10, 25, 50, 75)):
        size, ranked_rates = row["enrollments"], enumerate(
            rates[row["semester_id"]], start=1
        )
        allowed_rates = {
            rate
            for rank, rate in ranked_rates
            if abs(rank - percentile / 100 * size) <= 0.01 * size + 1
        }
        assert pytest.approx(row[f"p{percentile}"]) in list(allowed_rates)


def test_hot_offerings_when_cardinality_exceeds_sketch_capacity(spark, campus):
    counts = Counter({f"R{i}": 1 for i in range(29_000)}) + Counter(
        hot=10_861, edge=80, rare=39, few=20
    )
    ids = [*counts.elements(), None]
    result = collect_rows(
        approx_hot_offerings(
            spark,
            campus(
                enroll_requests=[
                    make_request(0, offering_id=offering) for offering in ids
                ]
            ),
        )
    )
    assert index_by_key(result, "offering_id", "requests") == pytest.approx(
        {"hot": 10_861, "edge": 80}, abs=40
    )
    assert {row["total_requests"] for row in result} == {40_000}


def test_course_pairs_with_hot_student_ids(spark, configure):
    configure({GROUP_ROWS_SETTING: 25})
    student_courses = {f"X{i}": range(4 * i, 4 * i + 14) for i in range(5)}
    student_courses |= {f"S{i}": [i % 4, 5, 28 + i % 2] for i in range(9)}
    tables = {
        "enrollment": make_df(
            spark,
            "student_id offering_id",
            [
                (student, f"O{i}")
                for student in student_courses
                for i in student_courses[student]
            ],
        ),
        "course_offering": make_df(
            spark, "offering_id course_id", [(f"O{i}", f"C{i:02}") for i in range(30)]
        ),
    }
    pair_counts = Counter(
        pair
        for courses in student_courses.values()
        for pair in combinations(sorted(courses), 2)
    )
    expected = [
        (f"C{course_a:02}", f"C{course_b:02}", count)
        for (course_a, course_b), count in sorted(pair_counts.items())
        if count >= 3
    ]
    assert (
        values(course_pairs(spark, tables), "course_a course_b students_both")
        == expected
    )
