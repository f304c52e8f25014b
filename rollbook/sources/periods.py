"""Incremental merges that rewrite only affected date partitions, so cost does not grow with table history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.sources.revision import Revision


def period_start(date_col: Column | str, unit: str) -> Column:
    """Truncate a date to its month, quarter or year and return it as a string partition value."""
    return F.coalesce(F.trunc(date_col, unit).cast("string"), F.lit("undated"))


def merge_by_period(
    revision: Revision,
    table_name: str,
    changes: DataFrame,
    period: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite only the date partitions of a table that are affected by ``changes``.

    ``merge_fn`` receives the existing rows of those partitions, plus any rows not yet partitioned, and returns
    their replacement. Only partition values are collected to the driver, at most one per calendar period.
    """
    affected_periods = {row[0] for row in changes.select(period).distinct().collect()}
    if affected_periods:
        revision.append_segments(
            table_name,
            merge_fn(revision.take_segments(table_name, affected_periods.__contains__)),
            period,
        )


def merge_enrollments(
    revision: Revision, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the enrollment table's monthly ``enrollment_date`` partitions that are affected by ``changes``."""
    merge_by_period(
        revision,
        "enrollment",
        changes,
        period_start("enrollment_date", "month"),
        merge_fn,
    )
