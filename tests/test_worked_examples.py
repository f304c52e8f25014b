"""Test report rows and schemas against hand-computed results. All rows are synthetic."""

from datetime import date, datetime
from hashlib import sha256

from pytest import approx

from rollbook.integrity.gates import email_gate_update
from rollbook.reports.attendance import absence_streaks, weekly_attendance_trend
from rollbook.reports.enrollment import (
    cohort_retention,
    cross_department_teaching,
    enrollment_rollup,
    inactive_students,
    offering_seat_usage,
)
from rollbook.reports.grades import (
    course_retakes,
    grade_distribution,
    overdue_grades,
    student_transcript,
)
from rollbook.reports.timetable import double_bookings, timetable_clashes
from rollbook.reports.trail import (
    audit_sample,
    enrollment_as_of,
    enrollment_history,
    late_record_changes,
    offering_seat_timeline,
)
from rollbook.reports.views import sql_views
from tests.support.tables import assert_result, make_request, change, make_rows

ENROLLMENT_COLUMNS = "enrollment_id student_id offering_id grade"

# O2 meets on Tuesday from 14:00 to 15:30 with T1, and O4 from 15:00 to 16:00 with T3.
OVERLAPPING_TUESDAY_OFFERINGS = make_rows(
    "offering_id semester_id faculty_id classroom schedule",
    ("O5", "SPR2025", "T1", "R1", "Tue/Thu 15:30-16:30"),
    ("O6", "SPR2025", "T1", "R1", "Thu/Tue/Thu 16:10-17:00"),
    ("O7", "AUT2024", "T1", "R1", "Tue 14:00-17:00"),
    ("O8", "SPR2025", "T1", "R1", "tue 14:00-17:00"),
)


def make_march_timestamp(day, hour=9):
    return datetime(2024, 3, day, hour)


# E7 is graded, moved to another offering, deleted and reinserted. E8 is inserted and deleted on the same day.
MULTI_EVENT_AUDIT_ROWS = make_rows(
    "audit_id enrollment_id student_id offering_id action_type action_date",
    (21, "E7", "S2", "O2", "INSERT", make_march_timestamp(1)),
    (22, "E7", "S2", "O2", "UPDATE", make_march_timestamp(2)),
    (24, "E7", "S2", "O3", "DELETE", make_march_timestamp(5)),
    (25, "E7", "S2", "O3", "INSERT", make_march_timestamp(6)),
    (26, "E7", "S2", "O3", "delete", make_march_timestamp(7)),
    (27, "E7", "S2", "O3", "DELETE", None),
    (28, "E8", "S3", "O2", "INSERT", make_march_timestamp(2)),
    (29, "E8", "S3", "O2", "DELETE", make_march_timestamp(2, 17)),
    (30, "E7", "S2", "O3", "UPDATE", make_march_timestamp(3)),
)


def test_transcript_weights_gpa_by_credits_and_counts_failures_as_attempted(
    spark, campus
):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS,
        *[("E5", "S1", "O4", "b+")] * 2,
        ("E6", "S1", "O3", "F"),
        ("E7", "S2", "O1", "W"),
    )
    assert_result(
        student_transcript(spark, campus(enrollment=enrollment_rows)),
        "student_id string, semester_id string, credits_attempted bigint, credits_earned bigint,"
        " term_gpa double, cumulative_gpa double",
        [
            ("S1", "AUT2024", 4, 4, 4, 4),
            ("S1", "SPR2025", 7, 3, approx(9.9 / 7), approx(25.9 / 11)),
        ],
    )


def test_absence_streak_spans_date_gaps_and_ends_at_correction(spark, campus):
    daily_statuses = [(day, "absent") for day in (1, 2, 5, 6, 7, 8, 9, 12)] + [
        (6, "Late"),
        (8, "Excused"),
    ]
    rows = [
        (10 + index, "E2", date(2025, 3, day), status)
        for index, (day, status) in enumerate(daily_statuses)
    ]
    input_dir = campus(
        attendance=make_rows(
            "attendance_id enrollment_id attendance_date status", *rows
        )
    )
    assert_result(
        absence_streaks(spark, input_dir),
        "enrollment_id string, first_date date, last_date date, absences bigint, ongoing boolean",
        [
            ("E2", date(2025, 3, 1), date(2025, 3, 5), 3, False),
            ("E2", date(2025, 3, 7), date(2025, 3, 12), 4, True),
        ],
    )


def test_history_adds_version_on_offering_change_or_reinsert_but_not_grade_update(
    spark, campus
):
    assert_result(
        enrollment_history(spark, campus(enrollment_audit=MULTI_EVENT_AUDIT_ROWS)),
        "enrollment_id string, version int, student_id string, offering_id string,"
        " valid_from timestamp_ntz, valid_to timestamp_ntz",
        [
            ("E1", 1, "S1", "O1", datetime(2024, 8, 20, 9), None),
            ("E7", 1, "S2", "O2", make_march_timestamp(1), make_march_timestamp(3)),
            ("E7", 2, "S2", "O3", make_march_timestamp(3), make_march_timestamp(5)),
            ("E7", 3, "S2", "O3", make_march_timestamp(6), None),
            ("E8", 1, "S3", "O2", make_march_timestamp(2), make_march_timestamp(2, 17)),
        ],
    )


def test_seat_timeline_omits_days_with_zero_net_change(spark, campus):
    assert_result(
        offering_seat_timeline(spark, campus(enrollment_audit=MULTI_EVENT_AUDIT_ROWS)),
        "offering_id string, seat_date date, net_change bigint, seats bigint",
        [
            ("O1", date(2024, 8, 20), 1, 1),
            ("O2", date(2024, 3, 1), 1, 1),
            ("O2", date(2024, 3, 3), -1, 0),
            ("O3", date(2024, 3, 3), 1, 1),
            ("O3", date(2024, 3, 5), -1, 0),
            ("O3", date(2024, 3, 6), 1, 1),
        ],
    )


def test_cohort_size_includes_students_without_enrollments(spark, campus):
    student_years = [
        ("S1", 2024),
        ("S1", 2025),
        ("S2", 2024),
        ("S4", 2024),
        ("S3", 2026),
    ]
    student_rows = [
        {"student_id": student_id, "enrollment_date": date(year, 1, 1)}
        for student_id, year in student_years
    ]
    assert_result(
        cohort_retention(spark, campus(student=student_rows)),
        "cohort_year int, years_since int, students bigint, cohort_size bigint, retention double",
        [(2024, 0, 1, 3, approx(1 / 3)), (2024, 1, 2, 3, approx(2 / 3))],
    )


def test_timetable_clashes_sum_overlap_minutes_and_ignore_adjacent_meetings(
    spark, campus
):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS,
        *((f"X{number}", "S2", f"O{number}", None) for number in range(2, 9)),
    )
    assert_result(
        timetable_clashes(
            spark,
            campus(
                course_offering=OVERLAPPING_TUESDAY_OFFERINGS,
                enrollment=enrollment_rows,
            ),
        ),
        "student_id string, offering_a string, offering_b string, semester_id string, overlap_minutes int",
        [
            ("S2", "O2", "O4", "SPR2025", 30),
            ("S2", "O4", "O5", "SPR2025", 30),
            ("S2", "O5", "O6", "SPR2025", 40),
        ],
    )


def test_double_bookings_report_room_and_teacher_conflicts_separately(spark, campus):
    assert_result(
        double_bookings(spark, campus(course_offering=OVERLAPPING_TUESDAY_OFFERINGS)),
        "kind string, offering_a string, offering_b string, resource string, semester_id string, overlap_minutes int",
        [
            ("room", "O5", "O6", "R1", "SPR2025", 40),
            ("teacher", "O5", "O6", "T1", "SPR2025", 40),
        ],
    )


def test_update_email_validation_checks_resulting_email(spark, campus):
    updates = [
        {"phone": "1"},
        {"email": "a.b@c"},
        {"email": "a@b.c"},
        {"email": None},
        {"phone": "2"},
    ]
    requests = [
        change(seq, "UPDATE", "student", "S5", **assignments)
        for seq, assignments in enumerate(updates)
    ]
    requests.append(change(9, "UPDATE", "student", "S9", email="unknown"))
    assert_result(
        email_gate_update(
            spark,
            campus(
                student=[{"student_id": "S5", "email": "none"}],
                change_requests=requests,
            ),
        ),
        "request_seq bigint, student_id string, stored_email string, new_email string, error string",
        [
            (0, "S5", "none", "none", "Invalid email format"),
            (1, "S5", "none", "a.b@c", "Invalid email format"),
            (2, "S5", "none", "a@b.c", None),
            (3, "S5", "none", None, None),
            (4, "S5", "none", "a@b.c", None),
        ],
    )


def test_seat_usage_counts_all_statuses_and_ignores_duplicates(spark, campus):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS, *[("E5", "S3", "O2", "W")] * 2, ("E6", "S3", "O9", None)
    )
    assert_result(
        offering_seat_usage(spark, campus(enrollment=enrollment_rows)),
        "offering_id string, max_capacity int, seats_taken bigint, seats_free bigint, state string",
        [
            ("O1", 3, 1, 2, "open"),
            ("O2", 2, 3, 0, "overfull"),
            ("O3", None, 1, None, "unlimited"),
            ("O4", 0, 0, 0, "full"),
        ],
    )


def test_rollup_sums_enrollments_and_credits_and_counts_distinct_students(
    spark, campus
):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS,
        *[("E5", "S1", "O4", None)] * 2,
        ("E6", None, "O4", None),
        ("E7", "S4", "O9", None),
    )
    assert_result(
        enrollment_rollup(spark, campus(enrollment=enrollment_rows)),
        "level string, dept_id string, semester_id string, enrollments bigint, students bigint, credits bigint",
        [
            ("department", "ART", None, 4, 3, 12),
            ("department", "GEO", None, 2, 1, 6),
            ("department_semester", "ART", "AUT2024", 1, 1, 4),
            ("department_semester", "ART", "SPR2025", 3, 3, 8),
            ("department_semester", "GEO", "SPR2025", 2, 1, 6),
            ("semester", None, "AUT2024", 1, 1, 4),
            ("semester", None, "SPR2025", 5, 3, 14),
            ("total", None, None, 6, 3, 18),
        ],
    )


def test_home_department_is_first_of_multiple_student_departments(spark, campus):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS, ("E5", "S4", "O4", None), ("E6", "S9", "O4", None)
    )
    assert_result(
        cross_department_teaching(
            spark,
            campus(
                enrollment=enrollment_rows,
                student=[{"student_id": "S3", "dept_id": "ECO"}],
            ),
        ),
        "teaching_dept_id string, home_dept_id string, enrollments bigint, students bigint, share double",
        [
            ("ART", "ART", 2, 1, 0.5),
            ("ART", "ECO", 1, 1, 0.25),
            ("ART", "GEO", 1, 1, 0.25),
            ("GEO", "ECO", 1, 1, 1),
        ],
    )


def test_padded_or_null_status_is_inactive(spark, campus):
    enrollment_rows = make_rows(
        "enrollment_id student_id offering_id enrollment_date status",
        *[("E5", "S5", "O1", date(2024, 8, 1), "Active ")] * 2,
        ("E6", "S5", "O9", date(2024, 8, 2), None),
        ("E7", "S6", "O1", None, "ÁCTIVE"),
    )
    assert_result(
        inactive_students(
            spark,
            campus(
                enrollment=enrollment_rows,
                student=make_rows("student_id", ("S5",), ("S6",), (None,)),
            ),
        ),
        "student_id string, past_enrollments bigint, last_enrollment_date date",
        [("S4", 0, None), ("S5", 2, date(2024, 8, 2))],
    )


def test_pass_rate_includes_only_grades_a_to_f(spark, campus):
    grades = ["a-", "B+", "D", "F", "I", "W", "A+", "C "]
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS,
        *((f"G{index}", "S4", "O3", grade) for index, grade in enumerate(grades)),
    )
    assert_result(
        grade_distribution(spark, campus(enrollment=enrollment_rows * 2)),
        "course_id string, a_count bigint, b_count bigint, c_count bigint, d_count bigint, f_count bigint,"
        " i_count bigint, w_count bigint, ungraded bigint, off_scale bigint, pass_rate double",
        [
            ("ART1", 2, 1, 0, 1, 1, 1, 1, 1, 2, 0.8),
            ("ART2", 0, 0, 0, 0, 0, 0, 0, 2, 0, None),
        ],
    )


def test_retake_requires_different_semester(spark, campus):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS,
        ("E5", "S3", "O1", "f"),
        ("E6", "S3", "O3", "C"),
        ("E7", "S2", "O2", "B"),
    )
    assert_result(
        course_retakes(spark, campus(enrollment=enrollment_rows)),
        "student_id string, course_id string, attempts bigint, first_semester_id string, first_grade string,"
        " last_semester_id string, last_grade string",
        [("S3", "ART1", 2, "AUT2024", "f", "SPR2025", "C")],
    )


def test_pending_grade_clears_overdue_status_only_if_valid(spark, campus):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS,
        ("E5", "S2", "O1", None),
        ("E6", "S3", "O1", None),
        *[("E7", "S4", "O1", None)] * 2,
    )
    pending_requests = [
        make_request(1, enrollment_id="E5", grade="b"),
        make_request(2, enrollment_id="E6", grade="A+"),
    ]
    assert_result(
        overdue_grades(
            spark, campus(enrollment=enrollment_rows, grade_requests=pending_requests)
        ),
        "faculty_id string, semester_id string, enrollments bigint, missing bigint, offerings bigint, days_overdue int",
        [("T1", "AUT2024", 4, 2, 1, 32)],
    )


def test_rolling_attendance_rate_uses_calendar_weeks_and_applies_corrections(
    spark, campus
):
    attendance_rows = make_rows(
        "attendance_id enrollment_id attendance_date status",
        (6, "E1", date(2024, 9, 4), "absent"),
        (7, "E1", date(2024, 9, 8), "Present"),
        (8, "E1", date(2024, 9, 9), "Excused"),
        (9, "E1", date(2024, 9, 30), "Late"),
    )
    assert_result(
        weekly_attendance_trend(spark, campus(attendance=attendance_rows)),
        "dept_id string, week_start date, marks bigint, attended bigint, rate double, rate_4_weeks double",
        [
            ("ART", date(2024, 9, 2), 3, 2, approx(2 / 3), approx(2 / 3)),
            ("ART", date(2024, 9, 9), 1, 0, 0, 0.5),
            ("ART", date(2024, 9, 30), 1, 1, 1, 0.5),
        ],
    )


def test_as_of_snapshot_uses_event_time_not_log_order(spark, campus):
    audit_rows = make_rows(
        "audit_id enrollment_id student_id offering_id action_type action_date",
        (21, "E5", "S1", "O2", "UPDATE", datetime(2023, 10, 1)),
        (22, "E5", "S1", "O1", "INSERT", datetime(2023, 9, 1)),
        (23, "E5", "S1", "O2", "DELETE", datetime(2023, 10, 1, 0, 0, 1)),
        (24, "E6", "S2", "O1", "INSERT", datetime(2023, 9, 2)),
        (25, "E6", "S2", "O1", "DELETE", datetime(2023, 9, 2)),
        (26, "E7", None, "O1", "UPDATE", datetime(2023, 9, 3)),
    )
    assert_result(
        enrollment_as_of(spark, campus(enrollment_audit=audit_rows)),
        "enrollment_id string, student_id string, offering_id string, last_changed timestamp_ntz",
        [
            ("E5", "S1", "O2", datetime(2023, 10, 1)),
            ("E7", None, "O1", datetime(2023, 9, 3)),
        ],
    )


def test_change_is_late_from_day_31_after_semester_end(spark, campus):
    audit_rows = make_rows(
        "audit_id enrollment_id offering_id action_type action_date changed_by",
        (21, "E1", "O1", "UPDATE", datetime(2025, 1, 13, 23), "dean"),
        (22, "E1", "O1", "UPDATE", datetime(2025, 1, 14), "dean"),
        (23, None, "O1", "DELETE", datetime(2025, 1, 20), "dean"),
        (24, "E5", "O1", "INSERT", datetime(2025, 2, 1), "dean"),
        (25, "E1", "O1", "UPDATE", datetime(2025, 1, 13), "portal"),
    )
    assert_result(
        late_record_changes(spark, campus(enrollment_audit=audit_rows)),
        "changed_by string, semester_id string, changes bigint, late_changes bigint, late_enrollments bigint,"
        " max_delay_days int",
        [("dean", "AUT2024", 3, 2, 1, 37)],
    )


def test_audit_sample_weight_is_group_size_divided_by_sample_size(spark, campus):
    audit_ids = range(100, 140)
    sampled_ids = sorted(
        audit_ids, key=lambda audit_id: sha256(f"review:{audit_id}".encode()).digest()
    )[:25]
    assert_result(
        audit_sample(
            spark,
            campus(
                enrollment_audit=[
                    {"audit_id": audit_id, "action_type": "INSERT"}
                    for audit_id in audit_ids
                ]
            ),
        ),
        "audit_id bigint, enrollment_id string, changed_by string, action_type string, group_size bigint,"
        " weight double",
        [
            (10, "E1", "portal", "INSERT", 1, 1),
            *(
                (audit_id, None, None, "INSERT", 40, 1.6)
                for audit_id in sorted(sampled_ids)
            ),
        ],
    )


def test_row_counts_include_duplicates_for_tables_but_not_views(spark, campus):
    enrollment_rows = make_rows(
        ENROLLMENT_COLUMNS, *[("E5", "S4", "O1", None)] * 2, ("E6", "S9", "O1", None)
    )
    assert_result(
        sql_views(spark, campus(enrollment=enrollment_rows)),
        "name string, kind string, column_count int, row_count bigint",
        [
            ("attendance", "table", 4, 3),
            ("course", "table", 5, 4),
            ("course_offering", "table", 7, 4),
            ("department", "table", 6, 3),
            ("department_summary", "view", 5, 3),
            ("enrollment", "table", 6, 7),
            ("enrollment_audit", "table", 7, 1),
            ("faculty", "table", 8, 3),
            ("semester", "table", 4, 2),
            ("student", "table", 9, 4),
            ("student_courses", "view", 8, 5),
        ],
    )
