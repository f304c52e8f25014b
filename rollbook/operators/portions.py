"""Aggregate and join large tables with a bounded number of rows per task.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that a task can receive tens of
millions, which take gigabytes to hash or sort. This module sizes tasks by row count instead.
``sized_like`` is a scan with at least as many rows as the input that is cheap to count and sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordered import find_skewed_groups
from rollbook.plans.joins import Keys, to_key_list, with_match_flag
from rollbook.plans.sizing import get_rows_per_task


def repartition_and_aggregate(
    rows: DataFrame,
    keys: Keys,
    aggregates: Sequence[Column],
    sized_like: DataFrame,
    dealt_by: Keys | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(keys).agg(*aggregates)`` for data where most groups have one or two rows.

    Rows are first repartitioned by ``dealt_by`` (default: ``keys``), since map-side aggregation
    would fill memory without reducing the shuffle. Only skewed keys are aggregated map-side.
    """
    keys = to_key_list(keys)
    num_tasks = _estimate_task_count(sized_like)
    if not num_tasks:
        return rows.groupBy(keys).agg(*aggregates)
    dealt_by = to_key_list(dealt_by or keys)
    is_skewed = _is_skewed_key(rows, dealt_by)
    non_skewed = (
        rows.filter(~is_skewed)
        .repartition(num_tasks, *dealt_by)
        .groupBy(keys)
        .agg(*aggregates)
    )
    return non_skewed.union(rows.filter(is_skewed).groupBy(keys).agg(*aggregates))


def match_in_portions(
    rows: DataFrame, table: DataFrame, on: Keys, flag: str, sized_like: DataFrame
) -> DataFrame:
    """Flag matches like ``with_match_flag``, keeping partitions balanced for a downstream sort.

    Rows with a skewed key, including null, are salted across all tasks, and the lookup key is replicated to each.
    """
    keys = to_key_list(on)
    num_tasks = _estimate_task_count(sized_like)
    if not num_tasks:
        return with_match_flag(rows, table, keys, flag)
    num_salts = F.when(_is_skewed_key(sized_like, keys), num_tasks).otherwise(1)
    salted_keys = [*keys, "_salt"]
    # Hashing the partition ID spreads even exact duplicates, and is deterministic across task retries.
    row_salt = (
        F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts).cast("int")
        + 1
    )
    lookup = table.select(
        *keys, F.explode(F.sequence(F.lit(1), num_salts)).alias("_salt")
    ).repartition(num_tasks, *salted_keys)
    return (
        rows.withColumn("_salt", row_salt)
        .repartition(num_tasks, *salted_keys)
        .join(lookup.distinct().withColumn(flag, F.lit(True)), salted_keys, "left")
        .select(*rows.columns, F.isnotnull(flag).alias(flag))
    )


def _estimate_task_count(rows: DataFrame) -> int | None:
    """Return the number of tasks needed, or None if the input is too small to need repartitioning."""
    spark = rows.sparkSession
    num_tasks = math.ceil(rows.count() / get_rows_per_task(spark))
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 2 else None
    )


def _is_skewed_key(rows: DataFrame, keys: list[str]) -> Column:
    skewed_hashes = list(find_skewed_groups(rows, keys))
    return F.xxhash64(*keys).isin(skewed_hashes) if skewed_hashes else F.lit(False)
