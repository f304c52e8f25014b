"""Plan sequence packing from a histogram of item lengths.

The Martello-Toth reduction ("Lower bounds and reduction procedures for the bin packing problem",
1990) first fixes every bin of up to three items that dominates all other completions for one of
its items. Anything else that could share a bin with that item fits in the space taken by the chosen
completion, so some optimal packing contains this bin. Best-fit decreasing packs the rest.

Identical bins are processed together, so time and memory depend on the capacity, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

# The contents of a bin, as (item length, item count) pairs.
BinPattern = tuple[tuple[int, int], ...]


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[BinPattern, int]]:
    """Return ``(pattern, bin count)`` pairs that pack exactly the items in the histogram."""
    fixed_bins, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[BinPattern, int]], dict[int, int]]:
    """Return the bins that can be fixed without losing optimality, and a histogram of the remaining items."""
    unpacked = _UnpackedPieces(histogram)
    fixed_bins = []
    changed = True
    while changed:
        changed = False
        for length in unpacked.lengths[::-1]:
            while (
                length in unpacked.counts
                and (
                    completion := _find_dominant_completion(unpacked, length, capacity)
                )
                is not None
            ):
                # Removing items only removes alternatives, so the bin stays dominant as long as it can be filled.
                contents = Counter([length, *completion])
                fixed_bins.append(
                    (tuple(contents.items()), unpacked.take_all(contents))
                )
                changed = True
    return fixed_bins, unpacked.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[BinPattern, int]]:
    """Place each item, longest first, in the bin with the least free space that still fits it."""
    bins_by_free_space: dict[int, list[tuple[BinPattern, int]]] = {}
    free_spaces: list[int] = []

    def add_bins(pattern: BinPattern, free_space: int, num_bins: int) -> None:
        if num_bins:
            if free_space not in bins_by_free_space:
                insort(free_spaces, free_space)
            bins_by_free_space.setdefault(free_space, []).append((pattern, num_bins))

    add_bins((), capacity, sum(histogram.values()))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            pattern, num_bins = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[index]
            # The chosen bin remains the best fit for items of this length until it runs out of space.
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            add_bins(pattern, free_space, num_bins - bins_used)
            add_bins(
                (*pattern, (length, items_per_bin)),
                free_space - items_per_bin * length,
                bins_used,
            )
            remaining -= bins_used * items_per_bin
    return [
        (pattern, num_bins)
        for free_space in free_spaces
        for pattern, num_bins in bins_by_free_space[free_space]
        if pattern
    ]


class _UnpackedPieces:
    """Length histogram of the items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)

    def shortest(self, reserved: int) -> Iterator[int]:
        """Yield each item's length in ascending order, excluding one item of length ``reserved``."""
        return (
            length
            for length in self.lengths
            for _ in range(self.counts[length] - (length == reserved))
        )

    def fitting(self, free_space: int, *reserved: int) -> Iterator[int]:
        """Yield the distinct lengths that fit ``free_space``, longest first, not counting ``reserved`` items."""
        lengths = (
            self.lengths[index]
            for index in reversed(range(bisect_right(self.lengths, free_space)))
        )
        return (
            length for length in lengths if self.counts[length] > reserved.count(length)
        )

    def take_all(self, contents: Mapping[int, int]) -> int:
        """Remove items to fill as many bins with ``contents`` as possible, and return the bin count."""
        num_bins = min(
            self.counts[length] // items_per_bin
            for length, items_per_bin in contents.items()
        )
        for length, items_per_bin in contents.items():
            self.counts[length] -= num_bins * items_per_bin
            if not self.counts[length]:
                del self.counts[length], self.lengths[bisect_left(self.lengths, length)]
        return num_bins


def _find_dominant_completion(
    unpacked: _UnpackedPieces, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a dominant completion of up to two items for an item of ``length``, or None if none is found."""
    free_space = capacity - length
    longest = next(unpacked.fitting(free_space, length), None)
    if longest is None:
        return ()
    if longest == free_space:
        return (longest,)
    shortest_three = list(islice(unpacked.shortest(length), 3))
    if len(shortest_three) == 3 and sum(shortest_three) <= free_space:
        return None

    second = next(
        unpacked.fitting(min(longest, free_space - longest), length, longest), 0
    )
    for alt_first in unpacked.fitting(longest, length):
        if alt_first <= second or 2 * alt_first <= longest:
            break
        alt_second = next(
            unpacked.fitting(min(alt_first, free_space - alt_first), length, alt_first),
            0,
        )
        if alt_second > second and alt_first + alt_second > longest:
            return None
    return (longest, second) if second else (longest,)
