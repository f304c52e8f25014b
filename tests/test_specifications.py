"""Test that every job with a SQL specification returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.jobs import JOBS
from rollbook.plans.sizing import GROUP_ROWS_SETTING
from rollbook.specifications import get_sql_specifications
from tests.support.plans import find_unscalable_operators
from tests.support.tables import assert_same_rows, run_sql

SQL_SPECIFICATIONS = get_sql_specifications()

SPLITTING_JOBS = [
    "course_pairs",
    "double_bookings",
    "duplicate_student_groups",
    "email_gate_update",
    "enrollment_history",
    "stream_enrollments",
    "timetable_clashes",
]

# The messy dataset has no malformed stored emails and no semesters old enough to archive.
JOBS_REQUIRING_GENERATED_ROWS = ["archive_semesters", "check_email_format"]


def run_selected_jobs(request, spark, folder, spark_conf):
    """Run the job for each selected test that uses the calling fixture and return futures keyed by job name.

    Query planning dominates on such small inputs, so jobs run concurrently, each in its own Spark session.
    """

    def run_job(name):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result_df = JOBS[name](session, folder)
        assert find_unscalable_operators(result_df) == []
        return result_df.toArrow()

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, messy):
    return run_selected_jobs(request, spark, messy, {})


@pytest.fixture(scope="module")
def with_split_groups(request, spark, messy):
    return run_selected_jobs(
        request,
        spark,
        messy,
        {GROUP_ROWS_SETTING: 3, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty):
    return run_selected_jobs(request, spark, empty, {})


@pytest.mark.parametrize("name", JOBS_REQUIRING_GENERATED_ROWS)
def test_job_matches_sql_on_generated_data(spark, data_dir, name):
    expected = run_sql(data_dir / "sf0.01", SQL_SPECIFICATIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir / "sf0.01"), expected)


@pytest.mark.parametrize(
    "name",
    [name for name in SQL_SPECIFICATIONS if name not in JOBS_REQUIRING_GENERATED_ROWS],
)
def test_job_matches_sql_on_messy_data(on_odd_rows, messy, name):
    expected = run_sql(messy, SQL_SPECIFICATIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(on_odd_rows[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    sorted(JOBS.keys() - {"score_course_failure", "compact_database", "run_sql"}),
)
def test_job_handles_empty_tables(on_no_rows, empty, name):
    result = on_no_rows[name].result()
    if name in SQL_SPECIFICATIONS:
        assert_same_rows(result, run_sql(empty, SQL_SPECIFICATIONS[name]))
    else:
        assert result.num_rows == 0
