"""Streaming file sources that support any mix of unpartitioned and ``column=value`` directories."""

from __future__ import annotations

import re
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rollbook.errors import SchemaMismatchError, UsageError
from rollbook.plans.concurrency import run_concurrently
from rollbook.schema import Table
from rollbook.sources.database import Database, verify_columns

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_AT_ONCE = 16


def read_input_stream(
    spark: SparkSession, table: Table, source: str, max_batch_bytes: int | None
) -> DataFrame:
    """Recursively read the Parquet files under ``source`` as a stream.

    Spark's partition discovery requires a uniform directory depth, so partition values are parsed from file paths.
    """

    def build_column_expr(name: str, data_type: str) -> str:
        if data_type.startswith("array"):
            return name
        partition_expr = (
            f"regexp_substr(_metadata.file_path, '(?<=/{name}=)[^/]+(?=/)')"
        )
        # The value is URL-encoded twice: once in the directory name and again in the URI.
        for _ in range(2):
            partition_expr = f"url_decode(replace({partition_expr}, '+', '%2B'))"
        return f"coalesce({name}, CAST(nullif({partition_expr}, '{_NULL_PARTITION}') AS {data_type})) AS {name}"

    reader = _create_stream_reader(spark, table.ddl)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(source).selectExpr(
        *(build_column_expr(field.name, field.type) for field in table.fields)
    )


def verify_new_files(
    spark: SparkSession, table: Table, inbox: str, checkpoint: str
) -> None:
    """Validate the schema of each new file, raising on missing columns that would otherwise be read as null."""
    schema_errors = []

    def verify_file(path: str) -> None:
        partition_cols = {
            field.name: F.lit(None).cast(field.type)
            for field in table.fields
            if f"/{field.name}=" in path
        }
        try:
            verify_columns(
                table,
                spark.read.parquet(_escape_glob(path)).withColumns(partition_cols),
                path,
            )
        except SchemaMismatchError as error:
            schema_errors.append(error)
            raise

    def verify_batch(files_df: DataFrame, _batch_id: int) -> None:
        paths = (row.path for row in files_df.toLocalIterator())
        while checks := [
            partial(verify_file, path) for path in islice(paths, _FILES_AT_ONCE)
        ]:
            run_concurrently(spark, *checks)

    # An invalid file stays in its batch, which succeeds on retry once the file is fixed or removed.
    files_df = (
        _create_stream_reader(spark, _FILE_LISTING_SCHEMA)
        .option("ignoreMissingFiles", True)
        .load(inbox, "binaryFile")
    )
    writer = (
        files_df.select("path")
        .writeStream.foreachBatch(verify_batch)
        .option("checkpointLocation", checkpoint)
    )
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        if schema_errors:
            raise schema_errors[0]


def get_source_glob(database: Database, table: Table) -> str | None:
    """Return a single glob matching all parts of a stored table, or None if it has no files.

    A checkpoint requires a fixed number of sources, and later runs read the inbox as a single source.
    """
    if not database[table.name].inputFiles():
        return None
    locations = [
        re.fullmatch("([^:]+:(?://[^/]*)?)/(.*)", part.path).groups()
        for part in database.stored(table.name).parts
    ]
    filesystems = {filesystem for filesystem, _ in locations}
    if len(filesystems) > 1:
        raise UsageError(
            f"{table.name} lies on several file systems; run compact_database first"
        )
    return f"{filesystems.pop()}/{{{','.join(_escape_glob(path) for _, path in locations)}}}"


def _create_stream_reader(spark: SparkSession, ddl: str) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.schema(ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
