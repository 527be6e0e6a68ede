"""Vectorized BagMinHash signatures (Ertl, KDD 2018) for batches of bags (multisets).

Each element has one Poisson process per weight level 1, 2, 3, ..., and each point is assigned to a
random signature slot. A slot stores the earliest point over all levels covered by the bag's
weights, so two bags collide in it with probability equal to their weighted Jaccard similarity.

To avoid iterating over levels, a range of levels is treated as one higher-rate process, which is
split in two only while its next point could still update the signature. Random values are hashes of
the element and the range, so every bag generates the same points, regardless of when it stops.
"""

from typing import NamedTuple, Self

import numpy as np

from cutline.llm.arrays import combine_hashes

MAX_WEIGHT = 2**31


class _PoissonProcesses(NamedTuple):
    """Processes over levels ``low`` + 1 to ``high``, each with a current ``time`` and ``slot``."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    slot: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return self._make(column[mask] for column in self)

    def seeds(self) -> np.ndarray:
        return combine_hashes(
            self.element, (self.low << 32 | self.high).view(np.uint64)
        )


def _to_uniform(random_bits: np.ndarray) -> np.ndarray:
    """Map the upper 40 bits to uniform values in (0, 1). The lower 24 bits select the slot."""
    return ((random_bits >> 24).view(np.int64) + 0.5) / 2**40


def _to_slots(random_bits: np.ndarray, n_slots: int) -> np.ndarray:
    return ((random_bits & 0xFFFFFF) * n_slots >> 24).view(np.int64)


def _advance_processes(processes: _PoissonProcesses, n_slots: int) -> _PoissonProcesses:
    """Advance each process to its first point after ``time``."""
    random_bits = combine_hashes(processes.seeds(), 0)
    wait_times = -np.log(_to_uniform(random_bits)) / (processes.high - processes.low)
    return processes._replace(
        time=processes.time + wait_times, slot=_to_slots(random_bits, n_slots)
    )


def _split_processes(processes: _PoissonProcesses, n_slots: int) -> _PoissonProcesses:
    """Split the level range of each process in two.

    One child inherits the current point with probability proportional to its rate, and the other
    draws a new point. Low ranges are split off first, so a weight w is isolated in O(log w) steps.
    """
    low, high = processes.low, processes.high
    split_level = np.minimum(2 * low, (low + high) // 2)
    in_lower_range = _to_uniform(processes.seeds()) * (high - low) < split_level - low

    def select_subrange(use_lower: np.ndarray) -> _PoissonProcesses:
        bounds = np.where(use_lower, [low, split_level], [split_level, high])
        return processes._replace(low=bounds[0], high=bounds[1])

    children = select_subrange(in_lower_range), _advance_processes(
        select_subrange(~in_lower_range), n_slots
    )
    return _PoissonProcesses._make(
        np.concatenate(columns) for columns in zip(*children)
    )


def _update_minima(
    minima: np.ndarray, bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray
) -> None:
    """Update ``minima`` in place with single-level points after ``times`` until none can improve."""
    n_slots = minima.shape[1]
    n_drawn = 0
    while len(bag_ids):
        batch_size = 1 + n_drawn // 3
        random_bits = combine_hashes(
            seeds,
            np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None],
        )
        wait_times = -np.log(_to_uniform(random_bits))
        wait_times[0] += times
        points = np.cumsum(wait_times, axis=0) if batch_size > 1 else wait_times
        flat_indices = bag_ids * n_slots + _to_slots(random_bits, n_slots)
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[bag_ids]
        bag_ids = bag_ids[is_active]
        seeds = seeds[is_active]
        times = points[-1][is_active]
        n_drawn = n_drawn + batch_size


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Compute one signature row of ``n_slots`` values per bag. Empty bags get all infinities.

    The input arrays have one entry per distinct (bag, element) pair. Elements are 64-bit hashes,
    and weights are integers from 1 to ``MAX_WEIGHT``.
    """
    minima = np.full((n_bags, n_slots), np.inf)
    _update_minima(minima, bag_ids, elements, np.zeros(len(bag_ids)))

    is_multilevel = weights > 1
    ones = np.ones(np.count_nonzero(is_multilevel), np.int64)
    initial_state = (
        bag_ids[is_multilevel],
        elements[is_multilevel],
        weights[is_multilevel],
        ones,
        ones * MAX_WEIGHT,
        ones * 0.0,
        ones,
    )
    processes = _advance_processes(_PoissonProcesses(*initial_state), n_slots)
    while len(processes.bag):
        fully_covered = processes.where(processes.high <= processes.weight)
        np.minimum.at(
            minima.reshape(-1),
            fully_covered.bag * n_slots + fully_covered.slot,
            fully_covered.time,
        )
        can_update = processes.time <= minima.max(axis=1)[processes.bag]
        processes = processes.where(can_update & (processes.low < processes.weight))
        is_single_level = processes.high - processes.low == 1
        single_levels = processes.where(is_single_level)
        _update_minima(
            minima, single_levels.bag, single_levels.seeds(), single_levels.time
        )
        processes = _split_processes(processes.where(~is_single_level), n_slots)
    # Round to float32 to mask last-bit differences in logarithm results across CPUs.
    return minima.astype(np.float32)
