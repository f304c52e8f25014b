"""Session settings that tune the amount of work per task. They never affect results."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

GROUP_ROWS_SETTING = "spark.rollbook.groupRows"
DEFAULT_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.rollbook.taskRows"
DEFAULT_TASK_ROWS = 500_000

FILTER_KEYS_SETTING = "spark.rollbook.filterKeys"
DEFAULT_FILTER_KEYS = 2**23


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task when hashing or sorting a large table."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_rows_per_tile(spark: SparkSession) -> int:
    """Return the row count per side of a join tile, chosen so that its output is about the maximum group size."""
    return math.isqrt(group_rows(spark))


def get_filter_word_count(spark: SparkSession) -> int:
    """Return the Bloom filter size in 64-bit words, or 0 if the filter is disabled.

    The setting is the number of keys at which the filter, at one byte per key, has a 3% false positive rate.
    """
    return -(-int(spark.conf.get(FILTER_KEYS_SETTING, str(DEFAULT_FILTER_KEYS))) // 8)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
