"""Apply a sequential function to sorted groups, for logic where each row depends on earlier rows."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rollbook

# A group function takes the rows of one group as named tuples and yields plain tuples.
GroupFunction = Callable[[Iterator[Any]], Iterable[tuple]]

_OUTPUT_BATCH_ROWS = 10_000

# Pickle group functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(rollbook)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: GroupFunction,
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's sorted rows and return its output with the given ``schema``.

    Spark shuffles and sorts the rows, then streams them to Python in Arrow batches that span many groups.
    Unlike ``applyInPandas``, this needs neither a whole group in memory nor a separate UDF call per
    group. The caller must choose keys that avoid skew, and may set ``num_partitions``.
    """
    columns = df.columns
    get_group_key = attrgetter(*keys)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", columns)
        records = (
            row
            for batch in batches
            for row in map(record_type, *map(_to_pylist, batch.columns))
        )
        results = (
            result
            for _, group in groupby(records, get_group_key)
            for result in func(group)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    partitioned = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list like ``column.to_pylist()``, but several times faster for strings, integers and booleans."""
    if not (
        pa.types.is_string(column.type)
        or pa.types.is_integer(column.type)
        or pa.types.is_boolean(column.type)
    ):
        return column.to_pylist()
    # Exclude nulls from the NumPy conversion, since they would coerce integers to floats.
    values = np.full(len(column), None)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values.tolist()
