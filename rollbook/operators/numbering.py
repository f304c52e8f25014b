"""Assign gapless sequential IDs in sort order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.concurrency import run_concurrently
from rollbook.plans.lineage import materialize


def with_serial_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: DataFrame | int = 0
) -> DataFrame:
    """Add sequential IDs as ``id_column``, in ascending ``order_by`` order with nulls first.

    IDs start at ``after`` + 1 or, if ``after`` is a DataFrame, at the maximum of its only column + 1.

    Rows are numbered within each partition after a distributed sort, and only per-partition counts
    and first row IDs are collected to compute offsets. The sorted rows are materialized first, because
    recomputing the sort may change partition boundaries. If ``order_by`` uniquely identifies each
    row, the IDs are independent of input order and partitioning.
    """
    position_columns = {
        "_partition": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df, max_id = run_concurrently(
        df.sparkSession,
        lambda: materialize(df.orderBy(*order_by).withColumns(position_columns)),
        lambda: (
            after
            if isinstance(after, int)
            else after.agg(F.max(*after.columns)).first()[0]
        ),
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )

    next_id = (max_id or 0) + 1
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_id - first_row_id
        next_id += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_partition]")
    return sorted_df.withColumn(id_column, F.col("_place") + offset).drop(
        *position_columns
    )
