"""Shared Spark session and database fixtures."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.plans.sizing import GROUP_ROWS_SETTING
from rollbook.session import build_session
from rollbook.sources.revision import Revision
from tests.support.campus import MessyCampus, make_clean_campus
from tests.support.plans import find_unscalable_operators
from tests.support.tables import write_database


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Short jobs on small data run faster without the optimizing JIT compiler and large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def screened_writes():
    """Fail any test that writes Parquet from a query plan containing unscalable operators."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert find_unscalable_operators(writer._df) == []
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    return write_database(
        tmp_path_factory.mktemp("messy"), MessyCampus(seed=1).tables(requests=600)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_database(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def campus(tmp_path):
    """Provide a factory that writes the clean campus database plus any extra rows and returns its path."""

    def write_campus(**extra_rows) -> Path:
        tables = make_clean_campus()
        extended_tables = {
            name: tables.get(name, []) + rows for name, rows in extra_rows.items()
        }
        return write_database(tmp_path / "campus", tables | extended_tables)

    return write_campus


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterward."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(
    params=[pytest.param(100_000, id="whole"), pytest.param(16, id="split")]
)
def any_group_size(request, configure):
    """Run a test twice: with a group size limit that leaves groups intact, and with one that forces splits."""
    configure({GROUP_ROWS_SETTING: request.param})


@pytest.fixture
def stopping(monkeypatch):
    """Provide a context manager that injects and expects a crash when a job publishes.

    The crash occurs on the given batch, or on a publish without a batch id if none is given.
    """

    @contextmanager
    def expect_crash(batch: int | None = None, after_publishing: bool = False):
        original_publish = Revision.publish
        crash_batch = batch

        def crash_on_publish(revision, batch=None):
            if batch != crash_batch:
                return original_publish(revision, batch)
            if after_publishing:
                original_publish(revision, batch)
            raise SimulatedCrash("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Revision, "publish", crash_on_publish)
            yield

    return expect_crash
