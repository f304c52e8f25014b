"""Join helpers for skewed keys.

The only forced broadcast is a Bloom filter of bounded size. Spark broadcasts any other input
only after checking its size.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.lineage import materialize
from rollbook.plans.sizing import (
    get_filter_word_count,
    get_shuffle_partitions,
    get_rows_per_tile,
)

Keys = str | Iterable[str]

_SAMPLED_ROWS_PER_TILE = 10


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Perform ``rows.join(table, on, how)`` in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if the join
    shares its shuffle with no other operator. A ``distinct`` or ``groupBy`` on the same key
    just before or after it silently disables the optimization. Joining on expressions equivalent to
    the key gives the join its own shuffle, and costs nothing when a side is broadcast. The two
    sides use different expressions so that ``table`` may itself be a lookup join on the same key.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in to_key_list(on)}
    condition = " AND ".join(
        f"least({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def with_match_flag(
    rows: DataFrame, table: DataFrame, on: Keys, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's key exists in ``table``. Null keys never match."""
    distinct_keys = (
        table.select(to_key_list(on)).distinct().withColumn(flag, F.lit(True))
    )
    return skew_join(rows, distinct_keys, on, "left").withColumn(
        flag, F.isnotnull(flag)
    )


def prefilter_by_keys(rows: DataFrame, lookup_keys: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key is in ``lookup_keys``, plus some false positives, without shuffling ``rows``.

    Use this before an exact join or aggregation when looking up a few keys in a large table. A semi
    join would shuffle the table whenever Spark cannot tell in advance that the key set is small. This
    builds a Bloom filter instead, whose size is bounded regardless of the key count. Key types must
    match on both sides. ``get_filter_word_count`` sets the filter size, and 0 disables filtering.
    """
    num_words = get_filter_word_count(rows.sparkSession)
    if not num_words:
        return rows
    key_hash = f"xxhash64({', '.join(to_key_list(on))})"
    word_index = f"pmod({key_hash}, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    bloom_filter = lookup_keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
        "left_semi",
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Perform a salted inner join for many-to-many keys.

    The output for a key is the Cartesian product of its two sides, so a key can overload a task while
    its input still looks small to AQE. Each hot key is therefore salted into a grid: a left row is
    replicated across one row of tiles and a right row across one column, so every pair matches in
    exactly one tile of bounded size. The grids are sized from a sample, which affects only how
    evenly the work is distributed. Both inputs are read twice.
    """
    keys, spark = to_key_list(on), left.sparkSession
    sampled_per_tile = min(get_rows_per_tile(spark), _SAMPLED_ROWS_PER_TILE)
    tagged_keys = union_all(
        [left.selectExpr(*keys, "1 AS _down"), right.selectExpr(*keys, "1 AS _across")]
    )
    grid_sizes = materialize(
        tagged_keys.sample(sampled_per_tile / get_rows_per_tile(spark), seed=0)
        .groupBy(keys)
        .agg(
            *(
                F.expr(f"count({axis}) div {sampled_per_tile} + 1 AS {axis}")
                for axis in ("_down", "_across")
            )
        )
        .filter("_down * _across > 1")
    )
    salted_keys = [*keys, "_down", "_across"]

    def add_salt(rows: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        return (
            skew_join(rows, grid_sizes, keys, "left")
            .fillna(1, [hash_axis, explode_axis])
            .withColumn(hash_axis, F.pmod(F.xxhash64(*rows.columns), hash_axis) + 1)
            .withColumn(explode_axis, F.explode(F.sequence(F.lit(1), explode_axis)))
            # An explicit partition count stops AQE from coalescing partitions whose input is small.
            .repartition(get_shuffle_partitions(spark), *salted_keys)
        )

    return (
        add_salt(left, "_down", "_across")
        .join(add_salt(right, "_across", "_down"), salted_keys)
        .drop("_down", "_across")
    )
