"""Test integrity checks and loads against hand-computed results. All rows, including invalid values, are synthetic."""

from datetime import date

from rollbook.integrity import checks
from rollbook.integrity.gates import email_gate_insert
from rollbook.writes.loads import apply_defaults, assign_ids, load_table
from tests.support.tables import assert_result, index_by_key, change, make_rows

FINDING_SCHEMA = "table_name string, rule string, row_key string, value string"
EMAILS = make_rows(
    "student_id email", ("S5", "@\n."), *[("S6", "a.b@c")] * 2, ("S7", ""), ("S8", None)
)


def test_status_check_ignores_case_but_not_whitespace(spark, campus):
    attendance_rows = make_rows(
        "attendance_id status", (6, "LÁTE"), (7, None), *[(8, " Late")] * 2, (9, "")
    )
    assert_result(
        checks.check_attendance_status(spark, campus(attendance=attendance_rows)),
        FINDING_SCHEMA,
        [
            ("attendance", "valid_status", "8", " Late"),
            ("attendance", "valid_status", "9", ""),
        ],
    )


def test_grade_check_reports_a_plus_and_d_minus(spark, campus):
    enrollment_rows = make_rows(
        "enrollment_id grade",
        ("E5", "b+"),
        *[("E6", "A+")] * 2,
        ("E7", "D-"),
        ("E8", "B "),
    )
    assert_result(
        checks.check_grade(spark, campus(enrollment=enrollment_rows)),
        FINDING_SCHEMA,
        [
            ("enrollment", "valid_grade", *finding)
            for finding in [("E6", "A+"), ("E7", "D-"), ("E8", "B ")]
        ],
    )


def test_semester_date_check_reports_single_day_range_and_allows_null_end(
    spark, campus
):
    june_1 = date(2025, 6, 1)
    june_2 = date(2025, 6, 2)
    semester_rows = make_rows(
        "semester_id start_date end_date",
        ("DAY", june_1, june_1),
        ("BACK", june_2, june_1),
        ("OPEN", june_1, None),
    )
    assert_result(
        checks.check_semester_dates(spark, campus(semester=semester_rows)),
        FINDING_SCHEMA,
        [
            ("semester", "date_check", "BACK", "2025-06-02|2025-06-01"),
            ("semester", "date_check", "DAY", "2025-06-01|2025-06-01"),
        ],
    )


def test_foreign_key_check_reports_padded_keys_and_allows_nulls(spark, campus):
    input_dir = campus(
        student=[{"dept_id": "art"}],
        course_offering=make_rows(
            "offering_id course_id semester_id faculty_id", ("O5", "X", None, "T9")
        ),
        enrollment=make_rows(
            "enrollment_id student_id offering_id", *[("E5", "S1 ", "O5")] * 2
        ),
        attendance=make_rows("attendance_id enrollment_id", (6, "E5"), (7, "E9")),
    )
    assert_result(
        checks.check_foreign_key(spark, input_dir),
        FINDING_SCHEMA,
        [
            ("attendance", "enrollment_id", "7", "E9"),
            ("course_offering", "course_id", "O5", "X"),
            ("course_offering", "faculty_id", "O5", "T9"),
            *[("enrollment", "student_id", "E5", "S1 ")] * 2,
            ("student", "dept_id", None, "art"),
        ],
    )


def test_length_check_measures_short_strings_in_characters_and_long_text_in_bytes(
    spark, campus
):
    course_rows = make_rows(
        "course_id course_title description",
        ("FITS", "😀" * 100, "x" * 65_535),
        ("OVER", " " * 101, "é" * 32_768),
    )
    assert_result(
        checks.check_lengths(spark, campus(course=course_rows)),
        "table_name string, rule string, row_key string, size int, max_size int",
        [
            ("course", "course_title", "OVER", 101, 100),
            ("course", "description", "OVER", 65_536, 65_535),
        ],
    )


def test_not_null_check_reports_each_null_and_allows_empty_strings(spark, campus):
    input_dir = campus(
        course=[{"course_id": "NEW", "course_title": ""}],
        department=[{"hod_name": "Ona"}] * 2,
    )
    assert_result(
        checks.check_not_null(spark, input_dir),
        FINDING_SCHEMA,
        [
            ("course", "credits", "NEW", None),
            ("course", "dept_id", "NEW", None),
            *[("department", "dept_name", None, None)] * 2,
        ],
    )


def test_unique_check_is_per_table_and_ignores_case_and_accents(spark, campus):
    emails = [
        "ÁDA@campus.example",
        "bo@campus.example ",
        "ona@campus.example",
        None,
        None,
    ]
    input_dir = campus(
        student=[{"student_id": "S5", "email": email} for email in emails],
        department=[{"dept_id": "FINE", "dept_name": "ARTS"}],
    )
    assert_result(
        checks.check_unique(spark, input_dir),
        FINDING_SCHEMA,
        [
            ("department", "dept_name", "ART", "Arts"),
            ("department", "dept_name", "FINE", "ARTS"),
            ("student", "email", "S1", "ada@campus.example"),
            ("student", "email", "S5", "ÁDA@campus.example"),
        ],
    )


def test_email_format_check_requires_dot_after_at_sign(spark, campus):
    assert_result(
        checks.check_email_format(spark, campus(student=EMAILS)),
        FINDING_SCHEMA,
        [
            ("student", "email_format", "S6", "a.b@c"),
            ("student", "email_format", "S7", ""),
        ],
    )


def test_insert_email_validation_checks_every_row_and_allows_nulls(spark, campus):
    assert_result(
        email_gate_insert(spark, campus(student=EMAILS)).filter("student_id > 'S3'"),
        "student_id string, email string, error string",
        [
            ("S4", "di@campus.example", None),
            ("S5", "@\n.", None),
            *[("S6", "a.b@c", "Invalid email format")] * 2,
            ("S7", "", "Invalid email format"),
            ("S8", None, None),
        ],
    )


def test_default_status_applies_only_when_omitted(spark, campus):
    requests = [
        change(
            1,
            "INSERT",
            "enrollment",
            enrollment_id="E5",
            student_id="S9",
            enrollment_date="2024-02-29",
        ),
        change(
            2,
            "INSERT",
            "enrollment",
            enrollment_id="E5",
            enrollment_date="2025-02-29",
            status=None,
        ),
        change(
            3,
            "INSERT",
            "enrollment",
            offering_id="O1",
            enrollment_date="2025-2-3",
            grade="b",
            status="",
        ),
        change(4, "UPDATE", "enrollment", "E1", grade="B"),
    ]
    assert_result(
        apply_defaults(spark, campus(change_requests=requests)),
        "request_seq bigint, enrollment_id string, student_id string, offering_id string, enrollment_date date,"
        " grade string, status string",
        [
            (1, "E5", "S9", None, date(2024, 2, 29), None, "Active"),
            (2, "E5", None, None, None, None, None),
            (3, None, None, "O1", None, "b", ""),
        ],
    )


def test_new_ids_start_after_max_id_and_order_nulls_first(spark, campus):
    attendance_rows = make_rows(
        "attendance_id enrollment_id attendance_date",
        *[(3, "E1", None)] * 2,
        (9, None, None),
    )
    assert_result(
        assign_ids(spark, campus(attendance=attendance_rows)),
        "attendance_id bigint, enrollment_id string, attendance_date date, new_id bigint",
        [
            (1, "E1", date(2024, 9, 2), 12),
            (2, "E1", date(2024, 9, 4), 13),
            (3, "E1", None, 11),
            (5, "E1", date(2024, 9, 9), 14),
            (9, None, None, 10),
        ],
    )


def test_load_rejects_all_rows_with_duplicate_primary_key(spark, campus, output):
    raw_courses = [
        "N1 ART 0",
        "N2 LAW 3",
        "N3 ART three",
        "N4 ART 3",
        "N5 GEO 2",
        "N5 ART 2",
        "ART1 ART 3",
    ]
    requests = [
        change(
            seq,
            "INSERT",
            "course",
            course_id=course_id,
            course_title="Clay",
            dept_id=dept_id,
            credits=credits,
        )
        for seq, (course_id, dept_id, credits) in enumerate(
            map(str.split, raw_courses), start=1
        )
    ]
    errors = index_by_key(
        load_table(spark, campus(change_requests=requests), output),
        "request_seq",
        "error",
    )
    assert list(errors.values()) == [
        "credits_positive",
        "foreign_key",
        "type",
        None,
        *["primary_key"] * 3,
    ]
