"""DataFrame utilities for document tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.lineage import materialize
from rollbook.sources.database import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{os.fspath(folder)}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def text_digest() -> Column:
    """Return the 20-byte SHA-1 digest of a document's text, for use as a join key."""
    return F.unhex(F.sha1(text_or_empty()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no column name in ``df`` equals or ends with it."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once per row."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in this context completes.

    They can be as large as the corpus, and Spark would otherwise keep them until the next garbage collection.
    """
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_size(
    spark: SparkSession, megabytes: int = 4
) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to roughly ``megabytes`` for jobs run in this context.

    Each batch is held off-heap by both the executor and its Python worker, which retains the memory afterwards.
    """
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(megabytes * 10**6))


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and immediately delete the shuffle files used to compute it."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)
