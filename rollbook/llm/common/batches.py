"""Utilities for splitting a task's Arrow batches to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

import rollbook
from rollbook.llm.common.arrays import lengths_to_offsets, is_run_start

Batches = Iterator[pa.RecordBatch]

# Small enough that a chunk's per-word arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

# Fixed per-row overhead, so that chunks of very short texts are also bounded.
_ROW_BYTES = 256

# Pickle functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(rollbook)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a text column into evenly sized slices, each exceeding ``chunk_bytes`` by at most one text."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )
    num_chunks = -(-offsets[-1] // chunk_bytes)
    return run_slices(offsets[:-1] * num_chunks // max(offsets[-1], 1))


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
        )
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def chunked_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, data_type)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer ``key``."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_group_batches(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Yield one batch per group. The input must be sorted by the integer ``key``."""
    return (
        batch[rows]
        for batch in align_batches_to_groups(batches, key)
        for rows in run_slices(batch[key].to_numpy())
    )
