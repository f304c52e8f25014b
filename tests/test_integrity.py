"""Tests for integrity checks and write validation using manually injected defects. The invalid values are synthetic."""

from collections import Counter
from datetime import date

import pytest

from rollbook.errors import BrokenRules
from rollbook.integrity import checks, gates
from rollbook.integrity.identities import duplicate_student_groups
from rollbook.integrity.summary import ENFORCED_CHECKS, WARNING_CHECKS, check_database
from rollbook.sources.database import Database
from rollbook.specifications import get_sql_specifications
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    change,
    run_sql,
    make_rows,
    values,
)


def test_check_database_writes_and_counts_violations_for_all_checks(
    spark, messy, output
):
    summary = values(check_database(spark, messy, output))
    expected = []
    for check in ENFORCED_CHECKS + WARNING_CHECKS:
        violations = run_sql(messy, get_sql_specifications()[check.__name__])
        assert_same_rows(Database(spark, output)[check.__name__], violations)
        counts = Counter(values(violations.to_pylist(), "table_name rule"))
        expected += [
            (check.__name__, *rule, check in WARNING_CHECKS, count)
            for rule, count in counts.items()
        ]
    assert summary == sorted(expected)


def test_strict_mode_publishes_violations_before_raising(spark, campus, output):
    invalid_courses = make_rows(
        "course_id course_title dept_id credits", ("ART0", "Napping", "ART", 0)
    )
    with pytest.raises(BrokenRules):
        check_database(spark, campus(course=invalid_courses), output, strict=True)
    violations = {name: values(df) for name, df in Database(spark, output).items()}
    assert violations.pop("check_credits") == [
        ("course", "credits_positive", "ART0", "0")
    ]
    assert not any(violations.values())


def test_exact_duplicate_violates_primary_key_but_not_composite_key(spark, campus):
    attendance_rows = make_rows(
        "attendance_id enrollment_id attendance_date status",
        (1, "E1", date(2024, 9, 2), "Present"),
        (6, "E1", date(2024, 9, 9), "Late"),
        *[(attendance_id, "E1", None, "Late") for attendance_id in (7, 8)],
    )
    input_dir = campus(attendance=attendance_rows)
    assert values(checks.check_primary_key(spark, input_dir)) == [
        ("attendance", "repeated_key", "1", "2")
    ]
    violations = index_by_key(
        checks.check_unique_composite(spark, input_dir), "row_key", "value"
    )
    assert violations == dict.fromkeys(["5", "6"], "E1|2024-09-09")


def test_only_last_assignment_per_column_is_type_checked(spark, campus):
    def make_credits_request(request_seq, *raw_values, action="UPDATE"):
        assignments = [
            {"column_name": "credits", "raw_value": raw_value}
            for raw_value in raw_values
        ]
        return change(request_seq, action, "course", "ART1") | {
            "assignments": [*assignments, None]
        }

    requests = [
        make_credits_request(1, "four", "4"),
        make_credits_request(2, "x", "4", "4.0"),
        make_credits_request(3, "x", action="DELETE"),
    ]
    assert values(checks.check_types(spark, campus(change_requests=requests))) == [
        (2, "course", "credits", "integer", "4.0")
    ]


def test_child_rows_block_only_deletes_and_primary_key_updates(spark, campus):
    requests = [
        change(1, "DELETE", "student", "S1"),
        change(2, "DELETE", "student", "S4"),
        change(3, "DELETE", "course", "S1"),
        change(4, "UPDATE", "course", "ART1", course_id=None),
        change(5, "UPDATE", "course", "ART1", course_id="ART1", credits="5"),
    ]
    result_df = gates.restrict_delete(spark, campus(change_requests=requests))
    expected = [(1, True, True), (2, True, False), (3, False, False), (4, True, True)]
    assert values(result_df, "request_seq found blocked") == expected


def test_duplicate_students_match_transitively_by_email_and_birth_date(spark, campus):
    dob = date(2004, 2, 29)
    students = make_rows(
        "student_id first_name last_name email dob",
        ("S5", "Ada", "Brin", "ÁDA@campus.example", dob),
        ("S6", "ADA", "Brín", "none", dob),
        ("S7", "Ada ", "Brin", "none", dob),
    )
    groups_df = duplicate_student_groups(spark, campus(student=students))
    assert values(groups_df) == [
        (student_id, "S1", 3) for student_id in ("S1", "S5", "S6")
    ]
