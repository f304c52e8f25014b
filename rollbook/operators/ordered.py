"""Running aggregates over ordered groups of any size.

A window function sorts each group in one task, and adaptive query execution cannot split it. This
module range-partitions skewed groups into consecutive slices processed by separate tasks. A running
aggregate is computed within each slice, then merged with a summary of the preceding slices.
Non-skewed groups are not split and cost the same as a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.walks import GroupFunction, map_sorted_groups
from rollbook.plans.joins import Keys, to_key_list
from rollbook.plans.lineage import materialize
from rollbook.plans.sizing import group_rows, get_shuffle_partitions

# Slice ID column: null in unsplit groups, and increasing with the sort order in split groups.
SLICE = "slice"

_SAMPLES_PER_SKEWED_GROUP = 200
_MIN_GROUPS_TO_SPLIT = 1_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over consecutive row ranges can be merged.

    Attributes:
        value: The expression to aggregate. Nulls are skipped.
        aggregate: The aggregate function, applied to rows in order.
        merge: Combines the partial result of the farther range with that of the nearer one.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum of a number, or a running count of a condition; 0 for an empty frame."""
    zero = F.lit(0)
    return RunningAggregate(
        value.cast("bigint"),
        F.sum,
        lambda acc, x: F.coalesce(acc, zero) + F.coalesce(x, zero),
    )


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate that selects the nearest non-null ``value``."""
    return RunningAggregate(
        value, lambda column: F.last(column, True), lambda acc, x: F.coalesce(x, acc)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered ascending by ``order``, with skewed groups split into slices."""

    rows: DataFrame
    keys: list[str]
    order: list[str]
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Keys,
        order: Keys,
        sized_like: DataFrame | None = None,
        is_materialized: bool = False,
    ) -> OrderedGroups:
        """Detect skewed groups by sampling and split them into slices. Tied rows share a slice.

        ``df`` is read more than once, so it should be a scan or a materialized result. If it is
        expensive, pass ``sized_like``: a scan with groups at least as large, to be sampled instead.
        If skew is detected, ``df`` is then materialized unless ``is_materialized`` is set.
        """
        keys = to_key_list(keys)
        order = to_key_list(order)
        spark = df.sparkSession
        null_slice = F.lit(None).cast("int")
        skewed_groups = find_skewed_groups(
            df if sized_like is None else sized_like, keys
        )
        if not skewed_groups:
            return cls(df.withColumn(SLICE, null_slice), keys, order, is_split=False)

        if sized_like is not None and not is_materialized:
            df = materialize(df)
        is_skewed = F.xxhash64(*keys).isin(list(skewed_groups))
        num_slices = min(
            2 * math.ceil(sum(skewed_groups.values()) / group_rows(spark)),
            get_shuffle_partitions(spark),
        )
        partitioned = df.filter(is_skewed).repartitionByRange(num_slices, *keys, *order)
        sliced = materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))
        return cls(
            df.filter(~is_skewed).withColumn(SLICE, null_slice).unionByName(sliced),
            keys,
            order,
            is_split=True,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply ``func`` to filter rows or add columns, preserving keys, order and slices."""
        return replace(self, rows=func(self.rows))

    def split_groups(self) -> OrderedGroups:
        """Return only the groups that were split into slices."""
        return self.transform(lambda df: df.filter(F.isnotnull(SLICE)))

    def with_preceding(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the rows of the group that come strictly before each row."""
        return self._with_running(aggregates, F.asc)

    def with_following(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the rows of the group that come strictly after each row."""
        return self._with_running(aggregates, F.desc)

    def walk(
        self, func: GroupFunction, schema: str, then_by: Sequence[str] = ()
    ) -> DataFrame:
        """Apply ``func`` to the sorted rows of each unsplit group and each slice of a split group."""
        return map_sorted_groups(
            self.rows, [*self.keys, SLICE], [*self.order, *then_by], func, schema
        )

    def _with_running(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> OrderedGroups:
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            *map(direction, self.order)
        )
        preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        df = self.rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_rows)
                for name, agg in aggregates.items()
            }
        )
        if self.is_split:
            df = self._with_carried(df, aggregates, direction)
        merged = {
            name: agg.merge(
                F.col(f"_carried.{name}") if self.is_split else F.lit(None), F.col(name)
            )
            for name, agg in aggregates.items()
        }
        return replace(self, rows=df.withColumns(merged).drop("_carried"))

    def _with_carried(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Add ``_carried``, a struct of each aggregate over the slices preceding the row's own slice."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            *map(direction, self.order)
        )
        keyed_df = df.withColumn("_group", F.struct(*self.keys))
        slice_ends = (
            keyed_df.filter(F.isnotnull(SLICE))
            .withColumn("_ends_slice", F.lead(F.lit(False), 1, True).over(slice_window))
            .filter("_ends_slice")
        )
        preceding_slices = (
            Window.partitionBy("_group")
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = [
            agg.aggregate(agg.merge(F.col(name), agg.value))
            .over(preceding_slices)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        summaries = slice_ends.select(
            "_group", SLICE, F.struct(*prefix_aggregates).alias("_carried")
        )
        # Safe to broadcast: slices are ranges, so there are fewer summaries than split groups plus shuffle partitions.
        return keyed_df.join(F.broadcast(summaries), ["_group", SLICE], "left").drop(
            "_group"
        )


def find_skewed_groups(df: DataFrame, keys: list[str]) -> dict[int, float]:
    """Return estimated row counts by key hash for groups too large for one task.

    The largest groups are returned first, up to a limit no lower than the shuffle partition count,
    so any group excluded by that limit is no larger than an average partition.
    """
    spark = df.sparkSession
    max_group_rows = group_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_SKEWED_GROUP / max_group_rows)
    largest_groups = (
        df.select(keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") > max_group_rows * fraction)
        .orderBy(F.desc("count"))
        .take(max(_MIN_GROUPS_TO_SPLIT, get_shuffle_partitions(spark)))
    )
    return {
        key_hash: sample_count / fraction for key_hash, sample_count in largest_groups
    }
