"""Reference SQL implementations of the jobs, used by tests to cross-check results.

Each query is a ``sql/JOB.sql`` file next to the job's code. It uses the DuckDB dialect and expects
tables to be registered under their own names. The jobs themselves never run these queries.
"""

from __future__ import annotations

from pathlib import Path


def get_sql_specifications() -> dict[str, str]:
    """Return all available reference SQL queries, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
