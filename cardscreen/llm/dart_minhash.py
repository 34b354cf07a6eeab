"""DartMinHash signatures of weighted sets (Christiani, 2020).

For each element, hashing generates a Poisson process of points (*darts*) on a weight-by-rank plane. A dart hits a
set if it lies below the set's weight for that element, and each dart is assigned to one signature coordinate. Two
sets have the same lowest-rank dart in a coordinate with a probability equal to their weighted Jaccard similarity.
Darts are generated in rank order and only until every coordinate has one, so ``k`` coordinates cost about
``k log k`` darts plus the set's weight, rather than ``k`` hashes per element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from cardscreen.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

# The cumulative distribution of the number of darts in a region of area 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
_REGIONS_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets of 64-bit ``elements`` with positive ``weights``, in flat arrays delimited by ``offsets``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> WeightedSets:
        """Return the sets at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        element_idx = concat_ranges(self.offsets[indices], sizes)
        return WeightedSets(
            self.elements[element_idx],
            self.weights[element_idx],
            lengths_to_offsets(sizes),
        )

    def units(self) -> WeightedSets:
        """Split each element into numbered unit-weight elements plus a remainder, preserving similarity."""
        counts = np.ceil(self.weights).astype(np.int64)
        unit_idx = concat_ranges(0, counts)
        elements = mix64(
            np.repeat(self.elements, counts) + unit_idx.view(np.uint64) * GOLDEN_GAMMA
        )
        weights = np.minimum(np.repeat(self.weights, counts) - unit_idx, 1)
        return WeightedSets(elements, weights, lengths_to_offsets(counts)[self.offsets])


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return each set's signature: the fingerprint of its lowest-rank dart in each of ``size`` coordinates."""
    signatures = np.zeros((len(sets.offsets) - 1, size), np.uint64)
    units = sets.units()
    pending = np.arange(len(signatures))
    expected_hits = size * (math.log(size) + 3)
    while len(pending):
        cumulative_cost = np.cumsum(expected_hits + np.diff(units.offsets)[pending])
        for batch_idx in np.split(
            pending, np.flatnonzero(np.diff(cumulative_cost // _REGIONS_IN_CACHE)) + 1
        ):
            signatures[batch_idx] = _find_earliest_darts(
                units.take(batch_idx), size, expected_hits
            )
        pending = pending[(signatures[pending] == 0).any(axis=1)]
        expected_hits = 2 * expected_hits
    return signatures


def _find_earliest_darts(
    units: WeightedSets, size: int, expected_hits: float
) -> np.ndarray:
    """Return the fingerprint of the lowest-rank dart per set and coordinate, or 0 if there is no hit.

    Darts are generated up to the rank at which a set averages ``expected_hits`` hits. A region spans one unit of
    an element's weight by one unit of rank.
    """
    set_idx = np.repeat(np.arange(len(units.offsets) - 1), np.diff(units.offsets))
    rank_limit = (expected_hits / np.add.reduceat(units.weights, units.offsets[:-1]))[
        set_idx
    ]

    n_regions = np.ceil(rank_limit).astype(np.int64)
    unit_idx = np.repeat(np.arange(len(set_idx)), n_regions)
    base_rank = concat_ranges(0, n_regions)
    regions = mix64(units.elements[unit_idx] + base_rank.view(np.uint64) * GOLDEN_GAMMA)
    counts = np.searchsorted(_POISSON_CDF, _hash_to_unit_interval(regions))

    region_idx = np.repeat(np.arange(len(regions)), counts)
    darts = mix64(
        regions[region_idx] + concat_ranges(1, counts).view(np.uint64) * GOLDEN_GAMMA
    )
    unit_idx = unit_idx[region_idx]
    rank = base_rank[region_idx] + _hash_to_unit_interval(darts)
    position_hash = mix64(darts)
    hits = np.flatnonzero(
        (rank < rank_limit[unit_idx])
        & (_hash_to_unit_interval(position_hash) < units.weights[unit_idx])
    )

    coordinate = (position_hash[hits].astype(np.uint32).astype(np.int64) * size) >> 32
    flat_idx = set_idx[unit_idx[hits]] * size + coordinate
    rank = rank[hits]
    min_rank = np.full((len(units.offsets) - 1) * size, np.inf)
    np.minimum.at(min_rank, flat_idx, rank)
    earliest = np.flatnonzero(rank == min_rank[flat_idx])
    signatures = np.zeros(len(min_rank), np.uint64)
    signatures[flat_idx[earliest]] = darts[hits[earliest]] | np.uint64(1)
    return signatures.reshape(-1, size)


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
