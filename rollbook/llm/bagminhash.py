"""Weighted MinHash signatures (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018).

An element of weight w covers levels 1 to w. Each level is a rate-1 Poisson process whose points
are assigned to random signature slots, and each slot keeps the bag's earliest point. Points depend
only on the element and the level, so the probability that two bags match in a slot is exactly
their weighted Jaccard similarity.

Levels are not simulated individually. The levels between consecutive powers of two start as a
single process, which is split in half only if it has a point before the time horizon. A high-weight
element therefore costs little more than a low-weight one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.common.arrays import (
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    salt_hashes,
)

# Sets the initial time horizon so that every slot is filled for about 95% of bags.
_HORIZON_MARGIN = 3

# Target total points per step. When few processes remain, each draws several points at once.
_POINTS_PER_STEP = 16_384

# A point is a random 64-bit value. The low bits select its slot and the rest determine its waiting time.
_SLOT_BITS = 24


class Bags(NamedTuple):
    """``count`` multisets as parallel arrays: each distinct element's bag id, 64-bit hash and positive integer weight."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Return one signature of ``size`` 64-bit values per bag. Empty bags get all zeros."""
    total_weights = np.bincount(bags.owners, bags.weights, bags.count)
    min_times = np.full(bags.count * size, np.inf)
    signatures = np.zeros(bags.count * size, np.uint64)
    horizons = size * (np.log(size) + _HORIZON_MARGIN) / np.maximum(total_weights, 1)
    while len(bags.owners):
        for bag_ids, times, points in _generate_all_points(
            *_generate_first_points(bags, horizons), horizons
        ):
            slots = bag_ids * size + (
                (points & (2**_SLOT_BITS - 1)) * size >> _SLOT_BITS
            ).view(np.int64)
            np.minimum.at(min_times, slots, times)
            min_idx = np.flatnonzero(min_times[slots] == times)
            signatures[slots[min_idx]] = points[min_idx]

        unfilled = np.isinf(min_times.reshape(-1, size)).any(axis=1)[bags.owners]
        bags = Bags(
            bags.count,
            bags.owners[unfilled],
            bags.elements[unfilled],
            bags.weights[unfilled],
        )
        horizons *= 2
    return signatures.reshape(-1, size)


def _generate_first_points(bags: Bags, horizons: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the bag id, arrival time and value of each covered level's first point, if it precedes the horizon."""
    # Each process covers `widths` levels above `lows`: level 1, then 2, then 3-4, then 5-8 and so on.
    process_counts = np.frexp(bags.weights - 1)[1] + 1
    element_idx = lengths_to_segment_ids(process_counts)
    highs = 1 << concat_ranges(0, process_counts)
    lows = highs >> 1
    widths = highs - lows
    points = salt_hashes(bags.elements[element_idx], highs)
    times = _exponential_wait_times(points) / widths
    results = []

    while len(element_idx):
        bag_ids = bags.owners[element_idx]
        is_active = (times < horizons[bag_ids]) & (lows < bags.weights[element_idx])
        leaf_idx = np.flatnonzero(is_active & (widths == 1))
        split_idx = np.flatnonzero(is_active & (widths > 1))
        results.append((bag_ids[leaf_idx], times[leaf_idx], points[leaf_idx]))

        # Assign the point to one half at random. The other half has no arrivals yet, so it draws a new point.
        element_idx = element_idx[split_idx]
        lows = lows[split_idx]
        widths = widths[split_idx] >> 1
        times = times[split_idx]
        points = points[split_idx]
        new_points = salt_hashes(bags.elements[element_idx], lows + widths)
        in_upper_half = (mix64(points ^ new_points) & 1).view(np.int64)
        lows = np.concatenate(
            [lows + in_upper_half * widths, lows + (1 - in_upper_half) * widths]
        )
        times = np.concatenate(
            [times, times + _exponential_wait_times(new_points) / widths]
        )
        points = np.concatenate([points, new_points])
        element_idx = np.tile(element_idx, 2)
        widths = np.tile(widths, 2)
    return tuple(map(np.concatenate, zip(*results)))


def _generate_all_points(
    bag_ids: np.ndarray,
    times: np.ndarray,
    first_points: np.ndarray,
    horizons: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's first point, followed by all subsequent points up to the horizon."""
    yield bag_ids, times, first_points
    num_drawn = 1
    while len(bag_ids):
        steps = int(np.clip(_POINTS_PER_STEP // len(bag_ids), 1, 2 * num_drawn))
        points = salt_hashes(
            first_points, np.arange(num_drawn, num_drawn + steps)[:, None]
        )
        arrivals = _exponential_wait_times(points)
        arrivals[0] += times
        if steps > 1:
            arrivals = np.cumsum(arrivals, axis=0)
        before_horizon = arrivals < horizons[bag_ids]
        selected_idx = np.flatnonzero(before_horizon)
        yield np.tile(bag_ids, steps)[selected_idx], arrivals.ravel()[
            selected_idx
        ], points.ravel()[selected_idx]
        active_idx = np.flatnonzero(before_horizon[-1])
        bag_ids = bag_ids[active_idx]
        times = arrivals[-1][active_idx]
        first_points = first_points[active_idx]
        num_drawn = num_drawn + steps


def _exponential_wait_times(points: np.ndarray) -> np.ndarray:
    """Convert points to exponentially distributed waiting times with mean 1."""
    return -np.log(
        ((points >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )
