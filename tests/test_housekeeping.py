"""Tests for archiving semesters and merging duplicate students, with hand-computed expected results."""

from datetime import date

from rollbook.sources.database import Database
from rollbook.writes.archive import archive_semesters
from rollbook.writes.merging import merge_duplicate_students
from tests.support.tables import read_database, make_rows, values

ARCHIVED_TABLES = ("course_offering", "enrollment", "attendance")


def test_incremental_archive_with_retry_does_not_lose_or_duplicate_rows(
    spark, campus, tmp_path, stopping
):
    columns = "attendance_id enrollment_id attendance_date status"
    input_dir = campus(
        attendance=make_rows(
            columns, (5, "E1", date(2024, 9, 9), "Absent"), (8, None, None, "?")
        )
    )
    archive_dir = tmp_path / "archive"
    first_output = tmp_path / "first"
    second_output = tmp_path / "second"
    with stopping(after_publishing=True):
        archive_semesters(spark, input_dir, first_output, archive_dir, date(2025, 1, 1))
    first_summary_df = archive_semesters(
        spark, input_dir, first_output, archive_dir, date(2025, 1, 1)
    )
    assert values(first_summary_df) == [
        ("AUT2024", "attendance", 3),
        ("AUT2024", "course_offering", 1),
        ("AUT2024", "enrollment", 1),
    ]

    second_summary_df = archive_semesters(
        spark, first_output, second_output, archive_dir, date(2026, 1, 1)
    )
    assert [row_count for *_, row_count in values(second_summary_df)] == [
        0,
        0,
        0,
        0,
        3,
        3,
    ]
    source_tables = read_database(input_dir)
    live_db = Database(spark, second_output)
    archive_db = Database(spark, archive_dir)
    for name in ARCHIVED_TABLES:
        assert values(archive_db[name].union(live_db[name])) == list(
            dict.fromkeys(values(source_tables[name]))
        )
    assert values(live_db["attendance"], "attendance_id") == [(8,)]
    assert values(
        spark.read.parquet(f"{archive_dir}/enrollment/*/segment=AUT2024"),
        "enrollment_id",
    ) == [("E1",)]
    audited_deletes = values(
        live_db["enrollment_audit"].filter("action_type = 'DELETE'"),
        "audit_id enrollment_id",
    )
    assert audited_deletes == [(11, "E1"), (12, "E2"), (13, "E3"), (14, "E4")]


def test_merge_reassigns_enrollments_and_resolves_attendance_conflicts(
    spark, campus, output
):
    monday, wednesday, friday = (date(2024, 9, day) for day in (2, 4, 6))
    input_dir = campus(
        student=make_rows(
            "student_id email",
            ("S7", "ADA@campus.example"),
            ("S7", "ADA@campus.example"),
        ),
        enrollment=make_rows(
            "enrollment_id student_id offering_id grade",
            *[("E0", "S7", "O1", None)] * 2,
            ("E7", "S7", "O2", "B"),
            ("E8", "S7", None, None),
            ("E9", "S1", None, None),
        ),
        attendance=make_rows(
            "attendance_id enrollment_id attendance_date status",
            (11, "E0", monday, "ABSENT"),
            (12, "E0", wednesday, "excused"),
            (13, "E0", friday, "Late"),
            (14, "E0", friday, "Present"),
            (15, "E0", None, "Late"),
            (16, "E1", None, "Late"),
        ),
    )
    assert values(merge_duplicate_students(spark, input_dir, output)) == [
        ("attendance", "1", "removed", "E1"),
        ("attendance", "11", "moved", "E1"),
        ("attendance", "12", "removed", "E1"),
        *(("attendance", key, "moved", "E1") for key in ("13", "14", "15")),
        ("enrollment", "E0", "removed", "S1"),
        ("enrollment", "E2", "removed", "S1"),
        ("enrollment", "E7", "moved", "S1"),
        ("enrollment", "E8", "moved", "S1"),
        ("student", "S7", "removed", "S1"),
    ]
    merged_db = Database(spark, output)
    assert values(merged_db["student"], "student_id") == [
        ("S1",),
        ("S2",),
        ("S3",),
        ("S4",),
    ]
    assert values(
        merged_db["enrollment"].filter("student_id IN ('S1', 'S7')"),
        "enrollment_id student_id",
    ) == [(key, "S1") for key in ("E1", "E7", "E8", "E9")]
    assert values(merged_db["attendance"], "attendance_id enrollment_id") == [
        (key, "E1") for key in (2, 5, 11, 13, 14, 15, 16)
    ]
    assert values(
        merged_db["enrollment_audit"], "audit_id enrollment_id student_id action_type"
    )[1:] == [
        (11, "E0", "S7", "DELETE"),
        (12, "E2", "S1", "DELETE"),
        (13, "E7", "S1", "UPDATE"),
        (14, "E8", "S1", "UPDATE"),
    ]
