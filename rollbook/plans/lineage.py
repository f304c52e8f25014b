"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import UsageError
from rollbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise UsageError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return context.getCheckpointDir()


def new_output_dir(spark: SparkSession) -> str:
    """Return a unique output directory for a job that was not given one."""
    return files.new_unique_path(f"{get_checkpoint_dir(spark)}/rollbook-output")


@cache
def _get_scratch_dir(context: SparkContext, shared: str) -> str:
    """Return the application's directory for intermediate results, which is deleted on exit."""
    return files.new_temporary_path(context, f"{shared}/rollbook-scratch")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage for files that are not needed after the application exits."""
    return files.new_unique_path(
        _get_scratch_dir(spark.sparkContext, get_checkpoint_dir(spark))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back, truncating its lineage.

    Unlike ``checkpoint()``, this allows downstream column pruning and gives the optimizer
    the actual size instead of an estimate that grows with every loop iteration.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized.pop(df, None):
            files.remove(df.sparkSession, path)
