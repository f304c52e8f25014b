"""Elias-Fano encoding of sorted integers (Vigna, "Quasi-succinct indices", 2013).

Each value takes about 4 + log2(mean gap) bits. The low bits are bit-packed and the high bits are
unary-coded: the value at index i sets bit i + (value >> width). Cumulative counts of ones and zeros
before each 64-bit word of that bit vector give random access without decoding other values. All
queries are vectorized.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rollbook.llm.common.arrays import lengths_to_offsets, is_run_start

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << 7

# Select lookup table: entry 8 * byte + k is the position of that byte's k-th set bit (zero-based).
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").ravel()


class EliasFano(NamedTuple):
    """An encoded non-decreasing sequence. The fields are plain arrays and may be memory-mapped."""

    width: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sequence of fewer than 2^29 values, each in the range [0, 2^56]."""
        values = values.astype("<i8")
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        low = np.concatenate(
            [np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)]
        )

        bit_positions = (values >> width) + np.arange(len(values))
        unary = np.zeros(((bit_positions[-1] + 1) // 64 + 1) * 64, bool)
        unary[bit_positions] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = lengths_to_offsets(np.bitwise_count(high))
        zeros = 64 * np.arange(len(ones)) - ones
        return cls(
            np.array([width]), low, high, ones.astype(np.int32), zeros.astype(np.int32)
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._select(indices, ones=True) - indices) << self.width[
            0
        ] | self._low_bits(indices)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value, or -1 if absent. The sequence must have no duplicates.

        This is a successor (lower bound) search: two zeros in the unary bit vector delimit the values
        that share the target's high bits, and that range is binary searched.
        """
        result = np.full(len(values), -1)
        query_indices = np.flatnonzero(values >> self.width[0] < self.zeros_before[-1])
        query_highs = values[query_indices] >> self.width[0]
        query_lows = values[query_indices] & ((1 << self.width[0]) - 1)
        # Sorted queries often share their high bits, so select once per run.
        run_starts = is_run_start(query_highs)
        query_highs = query_highs[run_starts]
        run_ids = np.cumsum(run_starts) - 1
        end = (self._select(query_highs, ones=False) - query_highs)[run_ids]
        begin = (
            (self._select(np.maximum(query_highs - 1, 0), ones=False) - query_highs + 1)
            * (query_highs > 0)
        )[run_ids]

        while len(active := np.flatnonzero(begin < end)):
            query_indices = query_indices[active]
            query_lows = query_lows[active]
            begin = begin[active]
            end = end[active]
            mid = (begin + end) >> 1
            mid_lows = self._low_bits(mid)
            matches = np.flatnonzero(mid_lows == query_lows)
            is_smaller = mid_lows < query_lows
            result[query_indices[matches]] = mid[matches]
            begin = begin + is_smaller * (mid + 1 - begin)
            end = mid + is_smaller * (end - mid)
        return result

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_positions = indices * self.width[0]
        return unaligned_words[bit_positions >> 3] >> (bit_positions & 7) & (
            (1 << self.width[0]) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the ones (or zeros) with the given zero-based ``ranks`` in the unary bit vector."""
        rank_offsets = self.ones_before if ones else self.zeros_before
        word_indices = (
            np.searchsorted(rank_offsets, ranks.astype(np.int32), "right") - 1
        )
        words = self.high[word_indices] if ones else ~self.high[word_indices]
        ranks = (ranks - rank_offsets[word_indices]).view(np.uint64)

        # Each byte of `prefix_counts` holds the popcount up to and including that byte of the word.
        prefix_counts = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        skip_mask = (
            (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_counts
        ) & _BYTE_MSB_MASK
        shift = (skip_mask >> 7) * _BYTE_LSB_MASK >> 56 << 3
        lookup_indices = (
            (words >> shift & 255) * 8 + ranks - (prefix_counts << 8 >> shift & 255)
        )
        return (
            word_indices * 64
            + shift.view(np.int64)
            + _SELECT_IN_BYTE[lookup_indices.view(np.int64)]
        )
