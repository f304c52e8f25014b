"""Multi-pattern search (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

Symbols are integers, such as word ids. A cursor reads the block of symbols where a pattern would
end, and the shift table gives how far it can advance without missing a match. When the shift is
zero, the block's hash selects a bucket of patterns with that suffix, the prefix hash narrows down
the candidates, and a symbol-by-symbol comparison verifies them.
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)

_MAX_BLOCK_SIZE = 3

# The search is vectorized over many cursors, each scanning this many positions.
_LANE = 64


class WuManber:
    """Search tables for equal-length patterns, each given by its start offset in ``symbols``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.symbols = symbols
        self.starts = starts
        self.length = length
        self.block = min(_MAX_BLOCK_SIZE, (length + 1) // 2)
        self.slot_bits = max(16, (8 * len(symbols)).bit_length())

        max_shift = length - self.block + 1
        self.shifts = np.full(
            1 << self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._suffix_slots(symbols, starts - shift)] = shift

        keys = self._bucket_keys(symbols, starts)
        self.bucketed = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.bucketed]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match in the text."""
        candidates = self._stops(text)
        keys = self._bucket_keys(text, candidates)
        first = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - first
        positions = candidates[lengths_to_segment_ids(sizes)]
        patterns = self.bucketed[concat_ranges(first, sizes)]
        for offset in range(self.length):
            is_match = (
                text[positions + offset] == self.symbols[self.starts[patterns] + offset]
            )
            positions = positions[is_match]
            patterns = patterns[is_match]
        return positions, patterns

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        end = len(text) - self.length + 1
        cursors = np.arange(0, end, _LANE)
        limits = np.minimum(cursors + _LANE, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._suffix_slots(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def _suffix_slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash(symbols, starts + self.length - self.block, self.block) >> (
            64 - self.slot_bits
        )

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that sort patterns by bucket and then prefix hash, so lookups stay fast in large buckets."""
        return (
            self._suffix_slots(symbols, starts) << 32
            | _hash(symbols, starts, self.length - self.block) >> 32
        )


def _hash(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset].astype(np.uint64)) * GOLDEN_GAMMA
    return mix64(hashes)
