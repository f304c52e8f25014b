"""Helpers for inspecting physical plans to catch operations that work on small data but do not scale."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_UNSCALABLE_PATTERNS = {
    "a join without equal keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over all rows": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
    "a shuffle that a retry may deal out differently": r"RoundRobinPartitioning|\brand\(",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Once the DataFrame has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Return descriptions of the operators in the physical plan that no job is allowed to use."""
    plan = get_physical_plan(df)
    return [
        description
        for description, pattern in _UNSCALABLE_PATTERNS.items()
        if re.search(pattern, plan)
    ]


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each Parquet scan in the physical plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]
