"""Compact a database to keep reads fast after many appends."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import MissingTableError, UsageError
from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.joins import union_all
from rollbook.sources.database import Database, Folder, read_parts
from rollbook.sources.revision import Revision
from rollbook.streaming.runner import copy_progress, is_run_incomplete


def compact_database(
    spark: SparkSession, database: Folder, output: Folder | None = None
) -> DataFrame:
    """Copy a database into one self-contained folder, with a single part for each table or segment.

    A job's output references the unchanged files of its input, and a stream adds a part with every
    micro-batch. The copy depends on none of those, so the earlier folders can be deleted afterwards.
    A stream resumes where it left off once its output is pointed at the copy.
    Returns each table's number of ``parts`` before compaction and its ``row_count``.
    """
    source = Database(spark, database)
    revision = Revision.apart_from(spark, database, output)
    if not source:
        raise MissingTableError(f"{source.folder} holds no tables")
    if is_run_incomplete(spark, source.folder):
        raise UsageError(
            f"the stream that writes {source.folder} has not finished its run; run it again first"
        )
    run_concurrently(
        spark, *(partial(_copy_table, source, revision, name) for name in source)
    )
    copy_progress(spark, source.folder, revision.folder)
    published = revision.publish(source.manifest.batch if source.manifest else None)
    part_counts = {name: len(source.stored(name).parts) for name in source}
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{part_counts[name]} AS parts",
            "count(*) AS row_count",
        )
        for name, df in published.items()
    )


def _copy_table(source: Database, revision: Revision, name: str) -> None:
    metadata = source.stored(name)
    revision.create(name, metadata.ddl)
    if unsegmented_parts := [part for part in metadata.parts if not part.segment]:
        revision.append(
            name, read_parts(source.spark, name, metadata.ddl, unsegmented_parts)
        )
    if segmented_parts := [part for part in metadata.parts if part.segment]:
        segment = F.regexp_extract(F.input_file_name(), "/segment=([^/]+)/[^/]+$", 1)
        revision.append_segments(
            name, read_parts(source.spark, name, metadata.ddl, segmented_parts), segment
        )
