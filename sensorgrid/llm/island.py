"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin. Genes are whole bins, so crossover transfers entire bins.
"""

from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_POPULATION_SIZE = 4
_INJECTED_BINS = 4
_ELIMINATED_BINS = 12


@dataclass(frozen=True)
class Island:
    """A bin packing instance with its own random number generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self) -> list[np.ndarray]:
        """Return the initial population of two greedy packings: best-fit decreasing and minimum bin slack."""
        unassigned = np.full(len(self.lengths), _UNASSIGNED)
        return [self.best_fit(unassigned), self.fill_tightly(unassigned)]

    def evolve(
        self,
        packings: list[np.ndarray],
        max_generations: int,
        gather_room: bool = False,
    ) -> tuple[list[np.ndarray], int]:
        """Evolve `packings` and return the fittest ones, best first, with the number of generations run.

        Stops early once the bin count reaches its lower bound. With `gather_room`, continues until all free capacity is
        in a single bin, which helps when the free capacity of several shards can add up to a whole bin.
        """
        population = {self.cost(packing): packing for packing in packings}
        generation = 0
        while generation < max_generations and not self._is_unbeatable(
            population[min(population)], gather_room
        ):
            best_costs = sorted(population)[:_POPULATION_SIZE]
            rank_a, rank_b, donor_rank = self.random.integers(len(best_costs), size=3)
            parent = population[best_costs[min(rank_a, rank_b)]]
            child = self.crossover(parent, population[best_costs[donor_rank]])
            for offspring in (child, self.mutate(min(child, parent, key=self.cost))):
                population[self.cost(offspring)] = offspring
            generation += 1
        return [
            population[cost] for cost in sorted(population)[:_POPULATION_SIZE]
        ], generation

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self._loads(packing)
        return int(np.count_nonzero(loads)), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that held their items, and best-fit the rest.

        A donor bin is more likely to be selected the more it raises the bin loads of its items. Best-fit alone rarely
        packs as tightly as the bins it replaces, so the displaced items are then improved by pairwise swaps.
        """
        gain = np.bincount(
            donor, self._loads(donor)[donor] - self._loads(receiver)[receiver]
        )
        n_injected = self.random.integers(1, _INJECTED_BINS, endpoint=True)
        injected_bins = np.argsort(gain * self.random.random(len(gain)))[-n_injected:]
        is_injected = np.isin(donor, injected_bins)
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._traded(self.best_fit(child), np.flatnonzero(child == _UNASSIGNED))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate a few underfilled bins and a few random bins, then repack their items."""
        slack = self.capacity - self._loads(packing)
        underfilled_bins = np.argsort(slack * self.random.random(len(slack)))[
            -_ELIMINATED_BINS:
        ]
        eliminated_bins = np.concatenate(
            [underfilled_bins, self.random.integers(len(slack), size=_ELIMINATED_BINS)]
        )
        return self.fill_tightly(
            np.where(np.isin(packing, eliminated_bins), _UNASSIGNED, packing)
        )

    def best_fit(self, partial: np.ndarray) -> np.ndarray:
        """Assign each unassigned item, longest first, to the fullest bin that fits it (best-fit decreasing)."""
        packing = partial.copy()
        loads = self._loads(partial)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins = len(loads)
        items, lengths = self._unplaced(partial)
        for item, length in zip(reversed(items), reversed(lengths)):
            index = bisect_left(bins_by_slack, (length, 0))
            slack, bin_id = (
                bins_by_slack.pop(index)
                if index < len(bins_by_slack)
                else (self.capacity, n_bins)
            )
            packing[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            insort(bins_by_slack, (slack - length, bin_id))
        return _renumber_bins(packing)

    def fill_tightly(self, partial: np.ndarray) -> np.ndarray:
        """Repeatedly open a bin for the longest unassigned item and add the items that minimize its slack."""
        packing = partial.copy()
        new_bin = partial.max() + 1
        items, lengths = self._unplaced(partial)
        while items:
            packing[items.pop()] = new_bin
            slack = self.capacity - lengths.pop()
            for index in _solve_subset_sum(lengths, slack, self.random.uniform(0.5, 1)):
                packing[items.pop(index)] = new_bin
                del lengths[index]
            new_bin += 1
        return _renumber_bins(packing)

    def _traded(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Swap each of `items` with the item in another partially filled bin that reduces the cost most, if any."""
        packing, loads = packing.copy(), self._loads(packing)
        candidates = np.flatnonzero(loads[packing] < self.capacity)
        for item in np.intersect1d(items, candidates):
            item_bin = packing[item]
            other_bins = packing[candidates]
            deltas = self.lengths[candidates] - self.lengths[item]
            is_feasible = (other_bins != item_bin) & (
                np.maximum(loads[item_bin] + deltas, loads[other_bins] - deltas)
                <= self.capacity
            )
            gains = np.where(
                is_feasible, deltas * (loads[item_bin] + deltas - loads[other_bins]), 0
            )
            if gains[best := gains.argmax()] > 0:
                loads[[item_bin, other_bins[best]]] += deltas[best], -deltas[best]
                packing[[item, candidates[best]]] = other_bins[best], item_bin
        return packing

    def _is_unbeatable(self, packing: np.ndarray, gather_room: bool) -> bool:
        loads = self._loads(packing)
        if gather_room:
            return np.count_nonzero(loads < self.capacity) <= 1
        return len(loads) <= max(
            -(-self.lengths.sum() // self.capacity),
            (2 * self.lengths > self.capacity).sum(),
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _unplaced(self, partial: np.ndarray) -> tuple[list[int], list[int]]:
        """Return the unassigned items and their lengths, shortest first."""
        items = np.flatnonzero(partial == _UNASSIGNED)
        items = items[self.lengths[items].argsort(kind="stable")]
        return items.tolist(), self.lengths[items].tolist()


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def _solve_subset_sum(
    lengths: list[int], capacity: int, start_fraction: float
) -> list[int]:
    """Return the indices, in descending order, of the subset of `lengths` with the largest sum within `capacity`.

    `lengths` must be sorted in ascending order. The search starts at `start_fraction` of the capacity and stops at the
    first exact fit, which saves the short items for the last bins. Each state is a bitset in which bit n is set if a
    subset of the lengths tried so far sums to n.
    """
    n_candidates = bisect_right(lengths, capacity)
    if not n_candidates or lengths[n_candidates - 1] == capacity:
        return [n_candidates - 1] if n_candidates else []
    start_index = bisect_right(lengths, capacity * start_fraction) - 1
    mask = (2 << capacity) - 1
    states = [1]
    while len(states) <= n_candidates and not states[-1] >> capacity:
        states.append(
            (
                states[-1]
                | states[-1] << lengths[(start_index + 1 - len(states)) % n_candidates]
            )
            & mask
        )
    selected = []
    total = states.pop().bit_length() - 1
    while total:
        if not states.pop() >> total & 1:
            selected.append((start_index - len(states)) % n_candidates)
            total -= lengths[selected[-1]]
    return sorted(selected, reverse=True)
