"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from rollbook.cli import main
from rollbook.defaults import current_account, now
from rollbook.jobs import JOBS
from rollbook.sources.database import Database
from tests.support.tables import values


@pytest.mark.usefixtures("spark")
def test_prints_report_with_row_limit(campus, capsys):
    main(["course_popularity", str(campus()), "--limit", "1"])
    stdout = capsys.readouterr().out
    assert "Drawing" in stdout
    assert "Etching" not in stdout


def test_write_job_accepts_paths_and_parameters(spark, campus, output, tmp_path):
    path_args = [
        str(campus()),
        "--output",
        str(output),
        "--save",
        str(tmp_path / "result"),
    ]
    main(
        [
            "audit_inserts",
            *path_args,
            "--changed-by",
            "desk",
            "--loaded-at",
            "2025-02-01 09:30",
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert (
        values(saved_df, "changed_by action_date")
        == [("desk", datetime(2025, 2, 1, 9, 30))] * 4
    )
    assert Database(spark, output)["enrollment_audit"].count() == 5


@pytest.mark.usefixtures("spark")
def test_run_sql_queries_views_and_job_output(campus, output, capsys):
    input_dir = str(campus())
    main(["run_sql", input_dir, "SELECT max(faculty_name) FROM student_courses"])
    assert "Ona Vell" in capsys.readouterr().out
    main(["publish_reports", input_dir, "--output", str(output)])
    main(["run_sql", str(output), "SELECT max(course_title) FROM course_popularity"])
    assert "Minerals" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(
        SystemExit, match="^rollbook faculty_roster: .* holds no table 'faculty'$"
    ):
        main(["faculty_roster", str(tmp_path)])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_audit_defaults_to_current_time_and_account(spark, campus, output):
    started_at = now()
    main(["audit_inserts", str(campus()), "--output", str(output)])
    _, account, action_date = values(
        Database(spark, output)["enrollment_audit"], "audit_id changed_by action_date"
    )[-1]
    assert account == current_account() and started_at <= action_date <= now()
