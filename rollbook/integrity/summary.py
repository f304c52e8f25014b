"""Running every check on the stored tables as one job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import BrokenRules
from rollbook.integrity import checks
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import union_all
from rollbook.sources.database import Database, Folder
from rollbook.sources.revision import Revision

# A database that passes these keeps every declared rule.
ENFORCED_CHECKS = (
    checks.check_primary_key,
    checks.check_unique,
    checks.check_unique_composite,
    checks.check_not_null,
    checks.check_foreign_key,
    checks.check_credits,
    checks.check_email_format,
    checks.check_semester_dates,
    checks.check_attendance_status,
    checks.check_lengths,
)
WARNING_CHECKS = (checks.check_grade,)


def check_database(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run every check on one state of the tables, and count the findings of each table and rule.

    Each check's findings are written as a table named after it. With ``strict``, any finding but
    a warning then fails the job, so that a scheduler can hold back the jobs that follow.
    """
    tables = Database(spark, database)
    revision = Revision.apart_from(spark, database, output)

    def counted(check: Callable[..., DataFrame]) -> DataFrame:
        findings = revision.replace(check.__name__, check(spark, tables))
        name = F.lit(check.__name__).alias("check_name")
        is_warning = F.lit(check in WARNING_CHECKS).alias("warning")
        return findings.groupBy(name, "table_name", "rule", is_warning).agg(
            F.count("*").alias("findings")
        )

    summary = union_all(
        run_concurrently(
            spark,
            *(partial(counted, check) for check in ENFORCED_CHECKS + WARNING_CHECKS),
        )
    )
    revision.publish()
    if strict and not summary.filter("NOT warning").isEmpty():
        raise BrokenRules(
            f"{tables.folder} breaks declared rules; see the findings in {revision.folder}"
        )
    return summary
