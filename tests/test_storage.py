"""Test schema validation, database revisions and the shared checkpoint directory."""

import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.errors import MissingTableError, SchemaMismatchError, UsageError
from rollbook.integrity.inventory import scan_table
from rollbook.plans.lineage import CHECKPOINT_SETTING, materialize, get_checkpoint_dir
from rollbook.sources.database import Database
from rollbook.sources.revision import Revision
from rollbook.streaming.records import stream_attendance
from rollbook.writes.audit import audit_inserts
from rollbook.writes.loads import load_attendance
from rollbook.writes.maintenance import compact_database
from tests.support.tables import change, values

NEW_ATTENDANCE_RECORD = {
    "enrollment_id": "E2",
    "attendance_date": "2025-02-04",
    "status": "Late",
}


def without_credits(courses):
    return courses.drop_columns("credits")


def with_text_credits(courses):
    return without_credits(courses).append_column(
        "credits", courses["credits"].cast(pa.string())
    )


def with_notes(courses):
    return courses.append_column("note", courses["dept_id"])


def copy_with_corrupt_course_file(folder, target_dir, transform):
    """Copy the database, storing the course table as a directory with one original and one transformed file."""
    shutil.copytree(folder, target_dir, ignore=shutil.ignore_patterns("course.parquet"))
    (target_dir / "course.parquet").mkdir()
    courses = pq.read_table(folder / "course.parquet")
    pq.write_table(courses, target_dir / "course.parquet" / "1.parquet")
    pq.write_table(transform(courses), target_dir / "course.parquet" / "2.parquet")
    return target_dir


@pytest.mark.parametrize(
    ("spoil", "found"), [(without_credits, "missing"), (with_text_credits, "string")]
)
def test_opening_table_reports_mismatched_column(spark, campus, spoil, found):
    folder = campus()
    pq.write_table(
        spoil(pq.read_table(folder / "course.parquet")), folder / "course.parquet"
    )
    with pytest.raises(SchemaMismatchError, match=f"credits is {found}, expected int"):
        Database(spark, folder)["course"]


@pytest.mark.parametrize("spoil", [without_credits, with_text_credits])
def test_scan_validates_schema_of_every_file(spark, campus, tmp_path, spoil):
    with pytest.raises(SchemaMismatchError, match="course"):
        scan_table(
            spark, copy_with_corrupt_course_file(campus(), tmp_path / "spoiled", spoil)
        )


def test_scan_accepts_extra_and_all_null_columns(spark, campus, tmp_path):
    folder = copy_with_corrupt_course_file(campus(), tmp_path / "wider", with_notes)
    profile_df = scan_table(spark, folder).filter("column_name = 'description'")
    assert values(profile_df) == [("course", "description", 5, "string", 8, 8)]


def test_input_can_be_partitioned_by_declared_and_extra_columns(
    spark, campus, tmp_path, output
):
    unpartitioned_dir = campus(
        change_requests=[change(1, "INSERT", "attendance", **NEW_ATTENDANCE_RECORD)]
    )
    ignore_attendance = shutil.ignore_patterns("attendance.parquet")
    partitioned_dir = shutil.copytree(
        unpartitioned_dir, tmp_path / "partitioned", ignore=ignore_attendance
    )
    attendance_df = Database(spark, unpartitioned_dir)["attendance"]
    sharded_df = attendance_df.selectExpr("*", "attendance_id % 2 AS shard")
    sharded_df.write.partitionBy("attendance_date", "shard").parquet(
        str(partitioned_dir / "attendance.parquet")
    )

    load_attendance(spark, partitioned_dir, output)
    assert values(Database(spark, output)["attendance"]) == [
        *values(attendance_df),
        (6, "E2", date(2025, 2, 4), "Late"),
    ]
    profile_df = scan_table(spark, output).filter("column_name = 'attendance_date'")
    assert values(profile_df, "row_count null_count") == [(4, 0)]
    streamed_df = stream_attendance(spark, output).select(attendance_df.columns)
    assert values(streamed_df) == values(Database(spark, output)["attendance"])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="holds no table 'student'"):
        Database(spark, tmp_path)["student"]


def test_readers_have_snapshot_isolation(spark, output):
    first_revision = Revision(spark, output)
    first_revision.append("numbers", spark.range(2))
    snapshot = first_revision.publish()

    second_revision = Revision.continuing(spark, output)
    second_revision.replace(
        "numbers", second_revision["numbers"].selectExpr("id + 10 AS id")
    )
    assert values(Database(spark, output)["numbers"]) == [(0,), (1,)]
    assert values(second_revision.publish()["numbers"]) == [(10,), (11,)]
    assert values(snapshot["numbers"]) == [(0,), (1,)]


def test_only_one_concurrent_revision_is_published(spark, output):
    first_revision = Revision(spark, output)
    second_revision = Revision(spark, output)
    first_revision.publish()
    with pytest.raises(FileExistsError):
        second_revision.publish()


def test_job_rejects_same_input_and_output_path(spark, campus):
    folder = campus()
    with pytest.raises(UsageError, match="must differ"):
        audit_inserts(spark, folder, f"file://{folder}/")


def test_compacted_database_is_self_contained_and_relocatable(spark, campus, tmp_path):
    audit_inserts(spark, campus(), tmp_path / "audited")
    stats_df = compact_database(spark, tmp_path / "audited", tmp_path / "compact")
    assert values(stats_df.filter("table_name = 'enrollment_audit'")) == [
        ("enrollment_audit", 2, 5)
    ]

    copied_db = Database(
        spark, shutil.copytree(tmp_path / "compact", tmp_path / "else where")
    )
    assert all(
        "else%20where" in path for df in copied_db.values() for path in df.inputFiles()
    )
    assert values(copied_db["enrollment_audit"]) == values(
        Database(spark, tmp_path / "audited")["enrollment_audit"]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={CHECKPOINT_SETTING: "hdfs:///work/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(UsageError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
