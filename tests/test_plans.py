"""Test physical query plans. Other tests also check every job for unscalable operators as they run it."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.jobs import JOBS
from tests.support.plans import (
    get_physical_plan,
    get_scanned_columns,
    find_unscalable_operators,
)


@pytest.fixture(autouse=True)
def large_tables(configure):
    """Disable automatic broadcast joins so that queries are planned as if all tables were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )


def test_plan_check_detects_unscalable_operators(spark):
    df = spark.range(10, numPartitions=2)
    global_window_df = df.select(F.row_number().over(Window.orderBy("id")))
    python_udf_df = df.select(F.udf(str, useArrow=False)("id"))
    for unscalable_df in (
        df.crossJoin(df),
        global_window_df,
        python_udf_df,
        df.repartition(3),
    ):
        assert len(find_unscalable_operators(unscalable_df)) == 1


def test_report_prunes_unused_columns(spark, messy):
    assert sorted(
        map(sorted, get_scanned_columns(JOBS["course_popularity"](spark, messy)))
    ) == [
        ["course_id", "course_title"],
        ["course_id", "offering_id"],
        ["enrollment_id", "offering_id"],
    ]


@pytest.mark.parametrize(
    "name", ["student_courses", "check_foreign_key", "restrict_delete"]
)
def test_joins_do_not_scan_long_text_columns(spark, messy, name):
    assert not set().union(*get_scanned_columns(JOBS[name](spark, messy))) & {
        "address",
        "description",
    }


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("active_enrollments", "TakeOrderedAndProject"),
        ("course_popularity", "TakeOrderedAndProject"),
        ("department_top_students", "10, Partial"),
        ("audit_sample", "25, Partial"),
        ("enrollment_as_of", "LessThanOrEqual(action_date"),
        ("check_credits", "LessThanOrEqual(credits,0)"),
    ],
)
def test_limits_and_filters_are_applied_before_shuffle(spark, messy, name, step):
    assert step in get_physical_plan(JOBS[name](spark, messy))


def test_view_filter_is_pushed_down_to_file_scans(spark, messy):
    plan = get_physical_plan(
        JOBS["student_courses"](spark, messy).filter("student_id = 'ST1'")
    )
    filtered_scans = [
        line for line in plan.splitlines() if "EqualTo(student_id,ST1)" in line
    ]
    assert ["enrollment_id" in scan for scan in filtered_scans] == [True, False]


def test_department_summary_avoids_row_fanout(spark, messy):
    plan = get_physical_plan(JOBS["department_summary"](spark, messy))
    assert "Expand" not in plan
    assert plan.count("Join") == 1
