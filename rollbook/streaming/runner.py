"""File stream runner with exactly-once micro-batch commits.

Each micro-batch publishes one revision of the output directory and records its batch id in the
manifest. When Spark replays a batch after a restart, it is skipped if it was already committed,
and otherwise reprocessed against the same snapshot.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.schema import REQUEST_TABLES, Table
from rollbook.sources import files
from rollbook.sources.database import Database, Folder
from rollbook.sources.revision import Revision
from rollbook.streaming.arrivals import (
    get_source_glob,
    read_input_stream,
    verify_new_files,
)

# Each batch scans the stored tables, so request backfills process a week of daily deliveries per batch.
_DELIVERIES_PER_BATCH = 7

# Approximate batch size for splitting a large backlog when processing order does not matter.
_BYTES_PER_BATCH = 256 * 2**30

# Output subdirectories that track processed files, validated files and backfilled requests.
_CHECKPOINT = "_checkpoint"
_VERIFIED = "_verified"
_LANDED = "_deliveries"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's source, outputs and micro-batch handler.

    Attributes:
        table: Table definition of the incoming files.
        outputs: DDL schemas of the tables that the job adds to the database, keyed by table name.
        apply_batch: Writes a micro-batch, given the output revision, the batch and its id.
        aggregate: Optional stateful aggregation. If set, each batch contains the updated aggregate rows.
        start: Optional callback that initializes the output tables before the first batch.
    """

    table: Table
    outputs: Mapping[str, str]
    apply_batch: Callable[[Revision, DataFrame, int], object]
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    start: Callable[[Revision], object] | None = None

    def run(
        self,
        spark: SparkSession,
        database: Folder,
        output: Folder | None,
        inbox: Folder | None,
    ) -> Database:
        """Process all available input and return the updated output database."""
        folder = self._prepare(Revision.of(spark, database, output))
        _write_run_marker(spark, folder, "started")
        if inbox is not None:
            inbox = files.qualify_path(spark, os.fspath(inbox))
            verify_new_files(spark, self.table, inbox, f"{folder}/{_VERIFIED}")
            self._drain(self._arrivals(spark, inbox), folder)
        elif self._is_ordered:
            for landing_dir in _land_deliveries(
                Database(spark, database)[self.table.name], folder
            ):
                self._drain(self._arrivals(spark, landing_dir), folder)
        elif source_glob := get_source_glob(Database(spark, database), self.table):
            self._drain(self._arrivals(spark, source_glob), folder)
        _write_run_marker(spark, folder, "finished")
        return Database(spark, folder)

    @property
    def _is_ordered(self) -> bool:
        return self.table in REQUEST_TABLES

    def _arrivals(self, spark: SparkSession, source: str) -> DataFrame:
        # File modification times do not reflect request order, so read all available requests in one batch.
        return read_input_stream(
            spark, self.table, source, None if self._is_ordered else _BYTES_PER_BATCH
        )

    def _prepare(self, revision: Revision) -> str:
        """Publish the initial revision if none exists, and return the output directory."""
        if not revision.previous.tables:
            for name, ddl in self.outputs.items():
                revision.create(name, ddl)
            if self.start:
                self.start(revision)
            revision.publish(batch=-1)
        elif (
            revision.previous.batch is None
            or not self.outputs.keys() <= revision.previous.tables.keys()
        ):
            raise UsageError(f"{revision.folder} holds the output of another job")
        return revision.folder

    def _drain(self, stream: DataFrame, folder: str) -> None:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            revision = Revision.continuing(stream.sparkSession, folder)
            if batch_id > revision.previous.batch:
                self.apply_batch(revision, batch_df, batch_id)
                revision.publish(batch=batch_id)
            elif self.aggregate:
                # Force evaluation of the replayed batch; otherwise the state store is not updated.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            self.aggregate(stream).writeStream.outputMode("update")
            if self.aggregate
            else stream.writeStream
        )
        writer = writer.foreachBatch(publish_batch).option(
            "checkpointLocation", f"{folder}/{_CHECKPOINT}"
        )
        writer.trigger(availableNow=True).start().awaitTermination()


def is_run_incomplete(spark: SparkSession, folder: str) -> bool:
    """Return whether the latest run in ``folder`` is active or was interrupted, so input may be partly processed."""
    return (files.find_last_match(spark, f"{folder}/_runs/*ed") or "").endswith(
        "started"
    )


def copy_progress(spark: SparkSession, folder: str, target: str) -> None:
    """Copy checkpoints and backfill progress to ``target`` so the stream resumes there without reprocessing."""
    for name in (_CHECKPOINT, _VERIFIED):
        if files.exists(spark, f"{target}/{name}"):
            files.move(
                spark,
                f"{target}/{name}",
                files.new_unique_path(f"{target}/_superseded"),
            )
        if files.exists(spark, f"{folder}/{name}"):
            files.copy(spark, f"{folder}/{name}", f"{target}/{name}")
    if files.exists(spark, f"{folder}/{_LANDED}"):
        _read_landed_requests(spark, folder).write.parquet(
            files.new_unique_path(f"{target}/{_LANDED}/earlier")
        )


def _write_run_marker(spark: SparkSession, folder: str, state: str) -> None:
    last_marker = files.find_last_match(spark, f"{folder}/_runs/*ed")
    marker_seq = (
        int(last_marker.rpartition("/")[2].partition(".")[0]) + 1 if last_marker else 0
    )
    files.create_text(spark, f"{folder}/_runs/{marker_seq:010d}.{state}", "")


def _read_landed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("request_seq bigint").parquet(
        f"{folder}/{_LANDED}", recursiveFileLookup=True
    )


def _land_deliveries(requests: DataFrame, folder: str) -> Iterator[str]:
    """Copy requests to the output's internal inbox in delivery order, one week of deliveries at a time.

    Yields the inbox path whenever it may contain unprocessed files. Requests landed by an earlier run
    are excluded by ``request_seq``, regardless of which delivery they belong to.
    """
    spark = requests.sparkSession
    inbox = f"{folder}/{_LANDED}/inbox"
    if files.exists(spark, inbox):
        yield inbox
    if files.exists(spark, f"{folder}/{_LANDED}"):
        requests = requests.join(
            _read_landed_requests(spark, folder), "request_seq", "left_anti"
        )

    staging_dir = files.new_unique_path(f"{folder}/_staging")
    requests.withColumn("delivery", F.col("delivery_no")).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    partition_dirs = files.list_partition_dirs(spark, staging_dir, "delivery")
    for count, delivery_no in enumerate(sorted(partition_dirs, key=int), start=1):
        files.move(
            spark,
            partition_dirs[delivery_no],
            files.new_unique_path(f"{inbox}/delivery={delivery_no}"),
        )
        if count % _DELIVERIES_PER_BATCH == 0 or count == len(partition_dirs):
            yield inbox
