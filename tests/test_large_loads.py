"""Tests that loads partition large tables evenly, even when a foreign key is skewed."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from rollbook.plans.sizing import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from rollbook.sources.database import Database
from rollbook.specifications import get_sql_specifications
from rollbook.writes.loads import load_database
from tests.support.tables import assert_same_rows, run_sql


def test_load_splits_skewed_attendance_across_tasks(spark, campus, output, configure):
    configure({TASK_ROWS_SETTING: 50, GROUP_ROWS_SETTING: 20})
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(500)]
    attendance_rows = [
        {
            "attendance_id": 100 + i,
            "enrollment_id": enrollment_id,
            "attendance_date": day,
            "status": "Late",
        }
        for i, (enrollment_id, day) in enumerate(
            zip(["E2"] * 440 + ["E9"] * 30 + [None] * 30, days)
        )
    ]
    input_dir = campus(
        attendance=attendance_rows + attendance_rows[:5] + attendance_rows[5:6] * 30
    )
    assert_same_rows(
        load_database(spark, input_dir, output),
        run_sql(input_dir, get_sql_specifications()["load_database"]),
    )
    rows_per_file = (
        Database(spark, output)["attendance"]
        .groupBy(F.input_file_name())
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_file) < 220
