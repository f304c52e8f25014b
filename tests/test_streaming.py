"""Test that streaming jobs match their SQL specifications across multiple micro-batches and restarts."""

import os
from datetime import date, timedelta
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from rollbook.defaults import LOADED_AT
from rollbook.errors import SchemaMismatchError, UsageError
from rollbook.jobs import JOBS
from rollbook.schema import TABLES
from rollbook.sources.database import Database
from rollbook.sources.records import count_seats_taken
from rollbook.specifications import get_sql_specifications
from rollbook.streaming.records import stream_attendance, stream_audit_activity
from rollbook.streaming.requests import stream_enrollments, stream_grades
from rollbook.streaming.sessions import stream_request_sessions
from rollbook.writes.audit import audit_inserts
from rollbook.writes.maintenance import compact_database
from tests.support.tables import (
    FIRST_REQUEST_TIME,
    assert_same_rows,
    index_by_key,
    make_request,
    read_database,
    collect_rows,
    run_sql,
    make_rows,
    values,
    write_database,
    write_file,
)

SQL_SPECIFICATIONS = get_sql_specifications()

STREAMED_TABLES = {
    "stream_enrollments": "enroll_requests",
    "stream_grades": "grade_requests",
    "stream_new_students": "change_requests",
    "stream_request_sessions": "enroll_requests",
    "stream_attendance": "attendance",
    "stream_audit_activity": "enrollment_audit",
    "stream_course_popularity": "enrollment",
}

by_arrival = itemgetter("delivery_no", "request_seq")


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_processes_rows_exactly_once_across_restarts(
    spark, messy, output, inbox, stopping, name, table
):
    rows = read_database(messy)[table]
    if "delivery_no" in TABLES[table].columns:
        rows.sort(key=by_arrival)
    split_index = len(rows) // 3

    write_file(inbox / "first.parquet", table, rows[:split_index])
    with stopping(batch=0, after_publishing=True):
        JOBS[name](spark, messy, output, inbox)
    write_file(inbox / "later" / "second.parquet", table, rows[split_index:])
    with stopping(batch=1):
        JOBS[name](spark, messy, output, inbox)
    assert Database(spark, output).manifest.batch == 0
    assert_same_rows(
        JOBS[name](spark, messy, output, inbox),
        run_sql(messy, SQL_SPECIFICATIONS[name]),
    )


def test_restarted_backfill_enrolls_and_audits_exactly_once(
    spark, messy, output, stopping
):
    with stopping(batch=1):
        stream_enrollments(spark, messy, output)
    outcomes_df = stream_enrollments(spark, messy, output)
    assert_same_rows(
        outcomes_df, run_sql(messy, SQL_SPECIFICATIONS["stream_enrollments"])
    )

    successes = sorted(
        collect_rows(outcomes_df.filter("result LIKE 'Success%'")), key=by_arrival
    )
    created_ids = [f"ENR{row['request_seq']:012d}" for row in successes]
    before = read_database(messy)
    after = Database(spark, output)
    existing_ids = [row["enrollment_id"] for row in before["enrollment"]]
    assert [key for (key,) in values(after["enrollment"], "enrollment_id")] == sorted(
        existing_ids + created_ids
    )
    initial_audit_count = len(before["enrollment_audit"])
    audit_records = values(after["enrollment_audit"], "audit_id enrollment_id")
    assert audit_records[initial_audit_count:] == list(
        enumerate(created_ids, initial_audit_count)
    )


def test_backfill_rerun_processes_new_deliveries(spark, messy, tmp_path, output):
    tables = read_database(messy)
    early_requests = [
        request for request in tables["enroll_requests"] if request["delivery_no"] <= 5
    ]
    source_dir = write_database(
        tmp_path / "growing", tables | {"enroll_requests": early_requests}
    )
    assert stream_request_sessions(spark, source_dir, output).count() > 0
    write_database(source_dir, tables)
    assert_same_rows(
        stream_request_sessions(spark, source_dir, output),
        run_sql(messy, SQL_SPECIFICATIONS["stream_request_sessions"]),
    )


def test_streamed_grades_update_enrollment_table(spark, messy, output):
    outcomes_df = stream_grades(spark, messy, output)
    final_grades = index_by_key(
        outcomes_df.filter("is_final"), "enrollment_id", "grade"
    )
    before = read_database(messy)
    after = Database(spark, output)
    expected = [
        row | {"grade": final_grades.get(row["enrollment_id"], row["grade"])}
        for row in before["enrollment"]
    ]
    assert values(after["enrollment"]) == values(expected)
    success_count = outcomes_df.filter("result LIKE 'Success%'").count()
    assert (
        after["enrollment_audit"].count()
        == len(before["enrollment_audit"]) + success_count
    )


def test_attendance_batch_rewrites_only_affected_segment(spark, campus, output, inbox):
    columns = "attendance_id enrollment_id attendance_date status"
    autumn = date(2024, 9, 2)
    spring = date(2025, 2, 4)
    folder = campus()
    attendance_rows = make_rows(
        columns, (1, "E1", autumn, "late"), (7, "E2", spring, "Absent")
    )
    write_file(inbox / "1.parquet", "attendance", attendance_rows)
    stream_attendance(spark, folder, output, inbox)
    initial_parts = set(Database(spark, output).stored("current_attendance").parts)

    corrections = [
        (3, "E2", spring, "Late"),
        (8, "E2", spring, "Present"),
        (9, "E2", spring, "?"),
    ]
    write_file(
        inbox / "2.parquet",
        "attendance",
        make_rows(columns, *corrections, (10, "E9", autumn, "Late")),
    )
    # A file restored from an archive keeps its old modification time but must still be ingested.
    os.utime(inbox / "2.parquet", (1_000_000, 1_000_000))
    current_df = stream_attendance(spark, folder, output, inbox)
    assert values(current_df) == [
        ("E1", autumn, 1, "Late"),
        ("E2", spring, 8, "Present"),
    ]
    after = Database(spark, output)
    assert len(initial_parts & set(after.stored("current_attendance").parts)) == 1
    assert values(after["attendance_quarantine"], "attendance_id error") == [
        (9, "status"),
        (10, "foreign_key"),
    ]


def test_late_request_merges_sessions_across_midnight(spark, campus, output, inbox):
    midnight = FIRST_REQUEST_TIME.replace(hour=0)

    def make_request_at(minutes, offering):
        return make_request(
            0,
            student_id="S1",
            offering_id=offering,
            requested_at=midnight + timedelta(minutes=minutes),
        )

    folder = campus()
    write_file(
        inbox / "1.parquet",
        "enroll_requests",
        [
            make_request_at(-5_000, "O1"),
            make_request_at(-10, "O1"),
            make_request_at(50, "O1"),
            make_request_at(51, None),
        ],
    )
    assert stream_request_sessions(spark, folder, output, inbox).count() == 3
    write_file(inbox / "2.parquet", "enroll_requests", [make_request_at(20, "O2")])
    sessions = values(
        stream_request_sessions(spark, folder, output, inbox),
        "first_at requests offerings",
    )
    assert sessions == [
        (midnight - timedelta(minutes=5_000), 1, 1),
        (midnight - timedelta(minutes=10), 4, 2),
    ]


def test_stream_rejects_output_dir_of_another_job(spark, campus, output):
    folder = campus()
    stream_audit_activity(spark, folder, output)
    with pytest.raises(UsageError, match="another job"):
        stream_attendance(spark, folder, output)


def test_stream_with_partitioned_input_matches_sql(spark, messy, output, inbox):
    Database(spark, messy)["attendance"].write.partitionBy("status").parquet(
        str(inbox / "marks" / "deep")
    )
    attendance_df = stream_attendance(spark, messy, output / "marks", inbox / "marks")
    assert_same_rows(
        attendance_df, run_sql(messy, SQL_SPECIFICATIONS["stream_attendance"])
    )
    Database(spark, messy)["enroll_requests"].write.partitionBy("delivery_no").parquet(
        str(inbox / "calls")
    )
    outcomes_df = stream_enrollments(spark, messy, output / "calls", inbox / "calls")
    assert_same_rows(
        outcomes_df, run_sql(messy, SQL_SPECIFICATIONS["stream_enrollments"])
    )


def test_file_with_missing_column_blocks_stream_until_removed(
    spark, campus, output, inbox
):
    folder = campus()
    write_file(
        inbox / "1.parquet",
        "grade_requests",
        [make_request(1, enrollment_id="E2", grade="B")],
    )
    pq.write_table(
        pq.read_table(inbox / "1.parquet").drop_columns("grade"), inbox / "2.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="2.parquet .* grade is missing"):
        stream_grades(spark, folder, output, inbox)
    assert Database(spark, output).manifest.batch == -1
    with pytest.raises(UsageError, match="not finished"):
        compact_database(spark, output, output.with_name("compact"))
    (inbox / "2.parquet").unlink()
    assert stream_grades(spark, folder, output, inbox).count() == 1


def test_stream_resumes_from_inbox_after_multipart_backfill(
    spark, campus, tmp_path, output, inbox
):
    audit_inserts(spark, campus(), tmp_path / "audited")
    stream_audit_activity(spark, tmp_path / "audited", output)
    record = {"audit_id": 99, "action_date": LOADED_AT, "changed_by": "registrar"}
    write_file(inbox / "1.parquet", "enrollment_audit", [record])
    activity_df = stream_audit_activity(spark, tmp_path / "audited", output, inbox)
    assert values(activity_df, "changed_by records") == [
        ("portal", 1),
        ("registrar", 5),
    ]


def test_compacted_stream_preserves_segments_without_duplicate_audit_records(
    spark, campus, tmp_path, output, inbox
):
    folder = campus()
    compacted_dir = tmp_path / "compact"
    write_file(
        inbox / "1.parquet",
        "grade_requests",
        [make_request(1, enrollment_id="E2", grade="B")],
    )
    stream_grades(spark, folder, output, inbox)
    compact_database(spark, output, compacted_dir)
    initial_parts = set(Database(spark, compacted_dir).stored("enrollment").parts)

    write_file(
        inbox / "2.parquet",
        "grade_requests",
        [make_request(2, enrollment_id="E3", grade="C")],
    )
    stream_grades(spark, folder, compacted_dir, inbox)
    after = Database(spark, compacted_dir)
    assert values(after["enrollment_audit"], "audit_id enrollment_id") == [
        (10, "E1"),
        (11, "E2"),
        (12, "E3"),
    ]
    assert [
        part.segment for part in initial_parts & set(after.stored("enrollment").parts)
    ] == ["2024-08-01"]


def test_later_batch_does_not_rescan_audit_or_enrollment_tables_for_counts(
    spark, campus, output, inbox
):
    folder = campus()
    write_file(
        inbox / "1.parquet",
        "enroll_requests",
        [make_request(1, student_id="S2", offering_id="O1")],
    )
    stream_enrollments(spark, folder, output, inbox)
    assert all(
        "seat_ledger" in path
        for path in count_seats_taken(Database(spark, output)).inputFiles()
    )

    # Rescanning the audit table would pick up this sentinel ID.
    write_file(
        folder / "enrollment_audit.parquet", "enrollment_audit", [{"audit_id": 500}]
    )
    write_file(
        inbox / "2.parquet",
        "enroll_requests",
        [make_request(2, student_id="S3", offering_id="O1")],
    )
    stream_enrollments(spark, folder, output, inbox)
    assert values(Database(spark, output)["enrollment_audit"], "audit_id") == [
        (11,),
        (12,),
        (500,),
    ]


def test_late_request_does_not_rewrite_unaffected_daily_segments(
    spark, campus, output, inbox
):
    folder = campus()
    days = [FIRST_REQUEST_TIME + timedelta(days=day) for day in range(5)]
    write_file(
        inbox / "1.parquet",
        "enroll_requests",
        [make_request(0, student_id="S1", requested_at=day) for day in days],
    )
    stream_request_sessions(spark, folder, output, inbox)
    initial_parts = set(Database(spark, output).stored("request_sessions").parts)

    late_requests = [
        make_request(1, student_id="S2", requested_at=days[0]),
        make_request(2, student_id="S1", requested_at=days[1]),
    ]
    write_file(inbox / "2.parquet", "enroll_requests", late_requests)
    assert stream_request_sessions(spark, folder, output, inbox).count() == 6
    assert (
        len(
            initial_parts
            & set(Database(spark, output).stored("request_sessions").parts)
        )
        == 4
    )
