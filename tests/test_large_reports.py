"""Tests that reports size their partitions by the row count of a large table."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from rollbook.plans.sizing import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from rollbook.reports.attendance import absence_streaks, attendance_rates
from rollbook.sources.database import Database
from rollbook.sources.records import get_latest_marks
from rollbook.specifications import get_sql_specifications
from tests.support.tables import assert_same_rows, run_sql


def test_attendance_is_deduplicated_in_bounded_partitions(spark, campus, configure):
    configure({TASK_ROWS_SETTING: 50, GROUP_ROWS_SETTING: 20})
    enrollment_ids = [f"N{i}" for i in range(200)]
    attendance_rows = [
        {
            "attendance_id": 100 + i,
            "enrollment_id": enrollment_id,
            "attendance_date": date(2024, 1, 1) + timedelta(days=i % 3),
            "status": [
                "Absent",
                "absent",
                "Late",
                "Absent",
                "Present",
                "Absent",
                "Ill",
            ][i % 7],
        }
        for i, enrollment_id in enumerate(enrollment_ids * 4 + ["E2"] * 100)
    ]
    input_dir = campus(
        enrollment=[
            {"enrollment_id": enrollment_id} for enrollment_id in enrollment_ids
        ],
        attendance=attendance_rows,
    )
    for report in (attendance_rates, absence_streaks):
        assert_same_rows(
            report(spark, input_dir),
            run_sql(input_dir, get_sql_specifications()[report.__name__]),
        )
    latest_marks_df = get_latest_marks(Database(spark, input_dir)["attendance"])
    rows_per_partition = (
        latest_marks_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(row_count for _, row_count in rows_per_partition) < 100
