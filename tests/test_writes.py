"""Test the output directory contents of write jobs, including aborted runs."""

from datetime import date, datetime

import pytest

from rollbook.errors import BrokenRules, LoadAbortedError
from rollbook.jobs import JOBS
from rollbook.reports.trail import audit_reconciliation
from rollbook.sources.database import Database
from rollbook.writes import audit, deletes, grading, loads, students
from tests.support.tables import (
    index_by_key,
    make_request,
    change,
    read_database,
    collect_rows,
    run_sql,
    make_rows,
    values,
)

AUDIT_COLUMNS = "audit_id enrollment_id action_type"
EXISTING_AUDIT_RECORD = (10, "E1", "INSERT")


def make_enroll_requests(*pairs):
    return [
        make_request(seq, student_id=student_id, offering_id=offering_id)
        for seq, (student_id, offering_id) in enumerate(pairs, 1)
    ]


def test_update_grades_keeps_latest_valid_grade_and_audits_each_valid_update(
    spark, campus, output
):
    grade_updates = [
        ("E2", "B"),
        ("E2", "b+"),
        ("E2", "b+"),
        ("E2", "A+"),
        ("E2", None),
        ("E9", "Z"),
    ]
    requests = [
        make_request(seq, enrollment_id=key, grade=grade)
        for seq, (key, grade) in enumerate(grade_updates)
    ]
    input_dir = campus(grade_requests=requests)
    outcomes_df = grading.update_grades(spark, input_dir, output)
    assert values(outcomes_df) == values(grading.grade_outcomes(spark, input_dir))
    assert list(index_by_key(outcomes_df, "request_seq", "result").values()) == [
        *(f"Success: Grade updated to {grade}" for grade in ("B", "b+", "b+")),
        *[grading.INVALID_GRADE] * 2,
        grading.NOT_FOUND,
    ]
    output_db = Database(spark, output)
    assert index_by_key(output_db["enrollment"], "enrollment_id", "grade") == {
        "E1": "A",
        "E2": "b+",
        "E3": None,
        "E4": None,
    }
    assert values(output_db["enrollment_audit"], AUDIT_COLUMNS) == [
        EXISTING_AUDIT_RECORD,
        *((n, "E2", "UPDATE") for n in (11, 12, 13)),
    ]


def test_delete_removes_all_duplicate_rows_and_is_audited_once(spark, campus, output):
    requests = [
        change(seq, "DELETE", "enrollment", key)
        for seq, key in enumerate(["E1", "E7", "E7", "E1", None])
    ]
    input_dir = campus(
        enrollment=[{"enrollment_id": "E7"}] * 2, change_requests=requests
    )
    outcomes = index_by_key(
        deletes.delete_enrollments(spark, input_dir, output), "request_seq", "outcome"
    )
    assert list(outcomes.values()) == [
        "blocked",
        "deleted",
        "not_found",
        "blocked",
        "not_found",
    ]
    output_db = Database(spark, output)
    assert values(output_db["enrollment"], "enrollment_id") == [
        ("E1",),
        ("E2",),
        ("E3",),
        ("E4",),
    ]
    assert values(output_db["enrollment_audit"], AUDIT_COLUMNS) == [
        EXISTING_AUDIT_RECORD,
        (11, "E7", "DELETE"),
    ]


def test_subsequent_write_reuses_files_of_unchanged_month_partitions(
    spark, campus, tmp_path
):
    input_dir = campus(
        grade_requests=[make_request(1, enrollment_id="E2", grade="B")],
        change_requests=[change(2, "DELETE", "enrollment", "E3")],
    )
    grading.update_grades(spark, input_dir, tmp_path / "graded")
    deletes.delete_enrollments(spark, tmp_path / "graded", tmp_path / "dropped")
    db_after_update, db_after_delete = (
        Database(spark, tmp_path / name) for name in ("graded", "dropped")
    )
    assert index_by_key(db_after_delete["enrollment"], "enrollment_id", "grade") == {
        "E1": "A",
        "E2": "B",
        "E4": None,
    }
    shared_parts = set(db_after_update.stored("enrollment").parts) & set(
        db_after_delete.stored("enrollment").parts
    )
    assert [part.segment for part in shared_parts] == ["2024-08-01"]


def test_purge_preserves_unrelated_rows(spark, messy, output):
    input_tables = read_database(messy)
    purged_student_ids = {
        row["student_id"]
        for row in collect_rows(deletes.purge_students(spark, messy, output))
    }
    purged_enrollment_ids = {
        row["enrollment_id"]
        for row in input_tables["enrollment"]
        if row["student_id"] in purged_student_ids
    }
    output_db = Database(spark, output)
    for table, column, purged_ids in [
        ("student", "student_id", purged_student_ids),
        ("enrollment", "enrollment_id", purged_enrollment_ids),
        ("attendance", "enrollment_id", purged_enrollment_ids),
    ]:
        assert values(output_db[table]) == values(
            [row for row in input_tables[table] if row[column] not in purged_ids]
        )
    new_audit_rows = values(output_db["enrollment_audit"], AUDIT_COLUMNS)[
        len(input_tables["enrollment_audit"]) :
    ]
    assert sorted(record[1:] for record in new_audit_rows) == sorted(
        (key, "DELETE") for key in purged_enrollment_ids
    )


def test_invalid_stored_email_blocks_updates_until_corrected(spark, campus, output):
    requests = [
        change(1, "UPDATE", "student", "S5", phone="1", address="Old Lane"),
        change(2, "UPDATE", "student", "S5", email="eve@campus.example", dept_id="GEO"),
        change(3, "UPDATE", "student", "S5", phone="3"),
        change(4, "UPDATE", "student", "S5", email=None, phone="4"),
        change(5, "UPDATE", "student", "S9", phone="5"),
    ]
    input_dir = campus(
        student=[{"student_id": "S5", "dept_id": "ART", "email": "eve"}],
        change_requests=requests,
    )
    result_df = students.update_students(spark, input_dir, output)
    assert values(result_df)[-1] == ("S5", "eve@campus.example", "3", None, 2, 2)
    output_db = Database(spark, output)
    assert values(output_db["student"], "student_id dept_id email phone")[-1] == (
        "S5",
        "ART",
        "eve@campus.example",
        "3",
    )
    reasons = index_by_key(
        output_db["refused_student_changes"], "request_seq", "reason"
    )
    assert reasons == {
        1: "Invalid email format",
        4: students.MISSING_EMAIL,
        5: students.UNKNOWN_STUDENT,
    }


@pytest.mark.parametrize(
    "name", ["audit_inserts", "audit_updates", "audit_deletes", "repair_audit_trail"]
)
def test_audit_jobs_append_to_existing_records(spark, messy, output, name):
    new_audit_rows = collect_rows(JOBS[name](spark, messy, output))
    existing_audit_rows = read_database(messy)["enrollment_audit"]
    assert values(Database(spark, output)["enrollment_audit"]) == values(
        existing_audit_rows + new_audit_rows
    )


def test_repaired_audit_trail_reconciles_despite_records_after_repair_time(
    spark, messy, output
):
    repairs_df = audit.repair_audit_trail(
        spark, messy, output, repaired_at=datetime(2023, 10, 1)
    )
    assert values(repairs_df, "enrollment_id") == values(
        audit_reconciliation(spark, messy), "enrollment_id"
    )
    assert audit_reconciliation(spark, output).collect() == []


def test_quarantine_cascades_from_rejected_parent_to_dependent_rows(
    spark, campus, output, caplog
):
    enrollment_date = date(2025, 1, 4)
    input_dir = campus(
        student=make_rows(
            "student_id first_name last_name dept_id email",
            ("S5", "Al", "Brin", "ART", "ÁDA@campus.example"),
        ),
        enrollment=make_rows(
            "enrollment_id student_id offering_id enrollment_date grade",
            ("E5", "S4", "O4", enrollment_date, "Z"),
            ("E6", "S4", "O1", enrollment_date, "ZZZ"),
        ),
    )
    loads.load_database(spark, input_dir, output, loaded_at=datetime(2025, 3, 9, 2, 30))

    output_db = Database(spark, output)
    assert index_by_key(output_db["student_quarantine"], "student_id", "broken") == {
        "S1": ["unique"],
        "S5": ["unique"],
    }
    violations = index_by_key(
        output_db["enrollment_quarantine"], "enrollment_id", "broken"
    )
    assert violations == {
        "E1": ["foreign_key"],
        "E2": ["foreign_key"],
        "E6": ["length"],
    }
    assert (
        output_db["attendance"].count(),
        output_db["attendance_quarantine"].count(),
    ) == (0, 3)
    assert values(
        output_db["enrollment_audit"], "audit_id enrollment_id action_date"
    ) == [
        (audit_id, key, datetime(2025, 3, 9, 2, 30))
        for audit_id, key in enumerate(["E3", "E4", "E5"], 1)
    ]
    assert values(output_db["grade_warnings"], "row_key value") == [("E5", "Z")]
    assert "off the scale" in caplog.text
    assert values(spark.sql("SELECT student_id FROM student_courses")) == [
        ("S2",),
        ("S3",),
        ("S4",),
    ]


def test_load_students_quarantines_invalid_rows_or_aborts(spark, campus, output):
    input_dir = campus(student=[{"student_id": "S5", "email": "eve"}])
    loads.load_students(spark, input_dir, output)
    assert (
        values(Database(spark, output)["student"])
        == values(read_database(input_dir)["student"])[:4]
    )

    with pytest.raises(LoadAbortedError):
        loads.load_students(spark, input_dir, output / "strict", abort_on_error=True)
    aborted_db = Database(spark, output / "strict")
    assert aborted_db["student"].isEmpty()
    assert values(aborted_db["student_quarantine"], "student_id broken") == [
        ("S5", ["email_format", "not_null"])
    ]


def test_load_enrollments_applies_defaults_audits_and_quarantines(
    spark, campus, output
):
    def make_insert_request(seq, offering_id, **overrides):
        row = {
            "enrollment_id": f"N{seq}",
            "student_id": "S4",
            "offering_id": offering_id,
            "enrollment_date": "2025-01-07",
        }
        return change(seq, "INSERT", "enrollment", **row | overrides)

    requests = [
        make_insert_request(1, "O4"),
        make_insert_request(2, "O2", status=None),
        make_insert_request(3, "O3", enrollment_date="7 January"),
    ]
    input_dir = campus(change_requests=requests)
    with pytest.raises(LoadAbortedError):
        loads.load_enrollments(spark, input_dir, output, abort_on_error=True)
    assert Database(spark, output)["enrollment"].count() == 4

    loads.load_enrollments(spark, input_dir, output)
    output_db = Database(spark, output)
    assert values(output_db["enrollment"], "enrollment_id status")[4:] == [
        ("N1", "Active"),
        ("N2", None),
    ]
    assert values(output_db["enrollment_audit"], AUDIT_COLUMNS) == [
        EXISTING_AUDIT_RECORD,
        (11, "N1", "INSERT"),
        (12, "N2", "INSERT"),
    ]
    assert values(output_db["enrollment_quarantine"], "error assignments") == [
        ("type", requests[2]["assignments"])
    ]


def test_load_attendance_assigns_next_sequential_ids(spark, campus, output):
    attendance_rows = [
        ("E1", "2024-09-02", "Late"),
        ("E2", "2025-02-04", "présent"),
        ("E1", "2024-09-11", "ABSENT"),
    ]
    requests = [
        change(
            seq,
            "INSERT",
            "attendance",
            enrollment_id=key,
            attendance_date=day,
            status=status,
            attendance_id=submitted_id,
        )
        for seq, ((key, day, status), submitted_id) in enumerate(
            zip(attendance_rows, ["1", "1", "next"])
        )
    ]
    loads.load_attendance(spark, campus(change_requests=requests), output)
    output_db = Database(spark, output)
    assert values(output_db["attendance"])[3:] == [
        (6, "E2", date(2025, 2, 4), "Present"),
        (7, "E1", date(2024, 9, 11), "Absent"),
    ]
    assert values(output_db["attendance_quarantine"], "request_seq error") == [
        (0, "unique")
    ]


def test_malformed_email_fails_strict_check_and_aborted_load_writes_no_students(
    spark, campus, output
):
    columns = "student_id first_name last_name dept_id email"
    input_dir = campus(student=make_rows(columns, ("S5", "Ed", "Fay", "ART", "nope")))
    with pytest.raises(BrokenRules):
        JOBS["check_database"](spark, input_dir, output / "findings", strict=True)
    with pytest.raises(LoadAbortedError):
        JOBS["load_students"](spark, input_dir, output / "loaded", abort_on_error=True)
    assert sorted(path.name for path in (output / "loaded").iterdir()) == [
        "_manifests",
        "student_quarantine",
    ]
