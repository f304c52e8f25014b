"""NumPy helpers for ragged arrays: many short sequences that a task stores in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd integer nearest to 2^64 divided by the golden ratio. Spreads small counters across 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each hash and small integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values without sorting. Return each element's code and the index of one occurrence per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    positions = np.empty(len(encoded.dictionary), np.intp)
    positions[codes] = np.arange(len(values))
    return codes, positions


def dense_rank_tuples(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank tuples of 32-bit integers in ascending order, given one array per tuple field.

    Returns each tuple's zero-based rank and the index of one occurrence per rank.
    """
    order, ranks = None, columns[0].astype(np.uint64)
    for column in columns[1:] if len(columns) > 1 else columns:
        ranks *= int(column.max(initial=0)) + 1
        ranks += (column if order is None else column.take(order)).astype(
            np.uint32, copy=False
        )
        ranks, permutation = _sort_with_indices(ranks)
        order = permutation if order is None else order.take(permutation)
        is_new_rank = is_run_start(ranks)
        np.cumsum(is_new_rank, out=ranks)
    dense_ranks = np.empty(len(order), np.int32)
    dense_ranks[order] = (ranks - 1).astype(np.int32)
    return dense_ranks.astype(np.intp), order[is_new_rank]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Sorting keys with their index packed into the low bits is three times as fast as ``argsort``.
    Key bits that do not fit alongside the index are handled by a second sort on nearly sorted data.
    """
    index_bits = len(keys).bit_length()
    overflow_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed_keys = keys >> overflow_bits << index_bits
    packed_keys |= np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    order = (packed_keys & (2**index_bits - 1)).view(np.int64)
    if not overflow_bits:
        return packed_keys >> index_bits, order
    keys = keys.take(order)
    tiebreak_order = np.argsort(keys, kind="stable")
    return keys.take(tiebreak_order), order.take(tiebreak_order)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
