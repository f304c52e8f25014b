"""Archival of past semesters' records from the live database."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import ACCOUNT, LOADED_AT
from rollbook.errors import UsageError
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import skew_join, prefilter_by_keys, union_all
from rollbook.plans.lineage import materialize
from rollbook.schema import ATTENDANCE, COURSE_OFFERING, DELETE, ENROLLMENT, Table
from rollbook.sources.database import Folder
from rollbook.sources.revision import Revision
from rollbook.writes.audit import record_writes

# Ordered parent to child: archiving cascades from each table to the next.
_ARCHIVED_TABLES = (COURSE_OFFERING, ENROLLMENT, ATTENDANCE)


def archive_semesters(
    spark: SparkSession,
    database: Folder,
    output: Folder | None = None,
    archive: Folder | None = None,
    cutoff: date = date(2023, 1, 1),
    changed_by: str = ACCOUNT,
    changed_at: datetime = LOADED_AT,
) -> DataFrame:
    """Archive the offerings, enrollments and attendance marks of semesters that ended before ``cutoff``.

    The archive is an append-only database with a plain Parquet directory
    ``TABLE/*/segment=SEMESTER`` per semester. ``output`` becomes the live database, with a DELETE audit
    record for each archived enrollment. Rows are deduplicated. The archive is published first and its
    writes are idempotent, so an interrupted job loses no data and is safe to rerun. Returns the
    number of ``records`` moved per semester and table.
    """
    live_revision, archive_revision = Revision.of(
        spark, database, output
    ), Revision.apart_from(spark, database, archive)
    if archive_revision.folder == live_revision.folder:
        raise UsageError("the archive and the output need folders of their own")
    archive_revision = Revision.continuing(spark, archive_revision.folder)

    semesters = (
        live_revision["semester"]
        .filter(F.col("end_date") < cutoff)
        .selectExpr("semester_id", "semester_id AS ended")
    )
    to_archive, to_retain, parents = {}, {}, semesters
    for table in _ARCHIVED_TABLES:
        rows, parent_key = live_revision[table.name], parents.columns[0]
        to_archive[table.name] = materialize(
            skew_join(
                prefilter_by_keys(rows, parents, parent_key).distinct(),
                parents,
                parent_key,
            )
        )
        to_retain[table.name] = skew_join(
            rows, parents, parent_key, "left_anti"
        ).distinct()
        parents = to_archive[table.name].select(table.key, "ended")

    run_concurrently(
        spark,
        *(
            partial(_add_to_archive, archive_revision, table, to_archive[table.name])
            for table in _ARCHIVED_TABLES
        ),
        *(
            partial(live_revision.replace, name, rows)
            for name, rows in to_retain.items()
        ),
        partial(
            record_writes,
            live_revision,
            to_archive[ENROLLMENT.name],
            DELETE,
            ["enrollment_id"],
            changed_by,
            changed_at,
        ),
    )
    archive_revision.publish()
    live_revision.publish()

    weighted_inputs = [(name, rows, 1) for name, rows in to_archive.items()] + [
        (name, semesters, 0) for name in to_archive
    ]
    weighted_df = union_all(
        rows.selectExpr("ended", f"'{name}' AS table_name", f"{weight} AS weight")
        for name, rows, weight in weighted_inputs
    )
    return weighted_df.groupBy(F.col("ended").alias("semester_id"), "table_name").agg(
        F.sum("weight").alias("records")
    )


def _add_to_archive(vault: Revision, table: Table, rows: DataFrame) -> None:
    if table.name in vault:
        row_struct = F.struct(*table.columns).alias("whole")
        existing_df = prefilter_by_keys(vault[table.name], rows, table.key).select(
            row_struct
        )
        rows = rows.select("*", row_struct).join(existing_df, "whole", "left_anti")
    vault.append_segments(table.name, rows, F.col("ended"))
