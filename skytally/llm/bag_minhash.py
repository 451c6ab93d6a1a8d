"""BagMinHash (Ertl, 2018): signatures whose components collide with probability equal to the weighted Jaccard index.

Weights are integers, and each unit of an element's weight has its own rate-one Poisson process. Each point is
assigned to a random component, and the signature stores the minimum arrival time per component. Two bags collide on
a component if and only if the earliest point of their union comes from a unit that is in both.

The processes form a hierarchy, so the cost is roughly logarithmic in the weight. A range of units is one process with
rate equal to its width. On a split, one half inherits the first point and the other samples a waiting time from there.
A range is split only if it starts below the weight and its first point falls within the time horizon.
"""

import math
from typing import NamedTuple

import numpy as np

from skytally.llm.words import GOLDEN_GAMMA, mix64, expand_counts

# The initial horizon fills every component for about 90% of bags. The rest are retried with a larger horizon.
_HORIZON_MARGIN = 2.3
_POINTS_PER_BATCH = 1 << 14


class _Processes(NamedTuple):
    """Poisson processes over weight ranges, each with the weight above its range start and its first arrival time."""

    bag: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    present: np.ndarray
    time: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(column[indices] for column in self))


def compute_signatures(
    bag_ids: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_bags: int, size: int
) -> np.ndarray:
    """Compute a `size`-component signature per bag from each element's bag id, 64-bit hash and positive weight.

    Each signature depends only on its own bag. All components of an empty bag's signature are infinite.
    """
    signatures = np.full((n_bags, size), np.inf)
    horizons = (
        size
        * (math.log(size) + _HORIZON_MARGIN)
        / np.maximum(np.bincount(bag_ids, weights, n_bags), 1)
    )
    roots = _init_root_processes(bag_ids, hashes, weights)
    while len(roots.bag):
        _record_points(_split_to_unit_ranges(roots, horizons), horizons, signatures)
        roots = roots.where(np.isinf(signatures).any(axis=1)[roots.bag])
        horizons = 1.5 * horizons
    # Round to float32 because the last bit of a logarithm can differ between processors.
    return signatures.astype(np.float32)


def _waiting_times(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _init_root_processes(
    bag_ids: np.ndarray, hashes: np.ndarray, weights: np.ndarray
) -> _Processes:
    """Create a root process for each of the ranges (0, 1], (1, 2], (2, 4], (4, 8], ... that a weight overlaps."""
    element_idx, levels = expand_counts(1 + np.frexp(weights - 1)[1])
    lower_bounds = (1 << levels) >> 1
    seeds = mix64(hashes[element_idx] + levels.view(np.uint64))
    widths = np.maximum(lower_bounds, 1)
    return _Processes(
        bag_ids[element_idx],
        seeds,
        widths,
        weights[element_idx] - lower_bounds,
        _waiting_times(seeds) / widths,
    )


def _split_to_unit_ranges(ranges: _Processes, horizons: np.ndarray) -> _Processes:
    """Split ranges to unit width, keeping those within the element's weight that have a point within the horizon."""
    units = []
    while len(ranges.bag):
        relevant = (ranges.present > 0) & (ranges.time <= horizons[ranges.bag])
        units.append(ranges.where(relevant & (ranges.width == 1)))
        bag, seed, width, present, time = (
            column.repeat(2) for column in ranges.where(relevant & (ranges.width > 1))
        )
        side, width = np.arange(len(bag)) & 1, width >> 1
        inherits_point = mix64(~seed) & 1 == side
        seed = mix64(seed + 1 + side.view(np.uint64))
        time = np.where(inherits_point, time, time + _waiting_times(seed) / width)
        ranges = _Processes(bag, seed, width, present - side * width, time)
    return _Processes(*map(np.concatenate, zip(*units)))


def _record_points(
    units: _Processes, horizons: np.ndarray, signatures: np.ndarray
) -> None:
    """Update `signatures` in place with points up to the horizon, sampling more per process as fewer remain active."""
    size, n_sampled = signatures.shape[1], 0
    bag = units.bag
    seed = units.seed
    time = units.time
    while len(bag):
        steps = np.arange(
            n_sampled,
            n_sampled + max(1, _POINTS_PER_BATCH // len(bag)),
            dtype=np.uint64,
        )
        bits = mix64(seed + GOLDEN_GAMMA * (steps[:, None] + 1))
        increments = _waiting_times(mix64(bits))
        increments[0] += time
        times = np.vstack(
            [time, increments.cumsum(axis=0) if len(steps) > 1 else increments]
        )
        components = ((bits >> 32) * np.uint64(size) >> 32).view(np.int64)
        valid_times = np.where(times[:-1] <= horizons[bag], times[:-1], np.inf)
        np.minimum.at(
            signatures.reshape(-1),
            (bag * size + components).ravel(),
            valid_times.ravel(),
        )
        active = np.flatnonzero(times[-1] <= horizons[bag])
        bag = bag[active]
        seed = seed[active]
        time = times[-1, active]
        n_sampled = n_sampled + len(steps)
