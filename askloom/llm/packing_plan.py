"""Build a bin-packing plan from a histogram of piece lengths.

Runtime depends on the sequence capacity rather than the number of pieces, because each packing pattern is
applied as many times as the counts allow in a single step.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENTS = 3


class PackingPattern(NamedTuple):
    """The ordered piece lengths in a sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    times: int


class PieceInventory:
    """Counts of the pieces not yet packed, with an index of the sums reachable with one, two or three lengths.

    ``ways[k][total]`` is the number of ``k``-tuples of available lengths that sum to ``total``.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(_MAX_COMPLEMENTS):
            self.ways.append(
                np.convolve(self.ways[-1], self.counts > 0)[: capacity + 1]
            )

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove a combination of lengths as many times as the counts allow and return the resulting pattern."""
        required = Counter(lengths)
        n_sequences = int(
            min(self.counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.counts[length] -= n_sequences * count
            if not self.counts[length]:
                self._unindex(length)
        return PackingPattern(lengths, n_sequences)

    def _unindex(self, length: int) -> None:
        """Subtract from ``ways`` the tuples that contain ``length`` once, twice or three times."""

        def shift_ways(k: int, copies: int) -> np.ndarray:
            return np.pad(self.ways[k], (copies * length, 0))[: len(self.counts)]

        self.ways[1] -= shift_ways(0, 1)
        self.ways[2] -= 2 * shift_ways(1, 1) + shift_ways(0, 2)
        self.ways[3] -= 3 * shift_ways(2, 1) + 3 * shift_ways(1, 2) + shift_ways(0, 3)

    def _completions(
        self, prefix: tuple[int, ...], gap: int, k: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``prefix`` extended with ``k`` available lengths, in non-increasing order, that sum to ``gap``.

        The most balanced combinations come first, which saves short pieces for small gaps that only they can fill.
        """
        if k == 0:
            yield prefix
            return
        lengths = np.arange(-(-gap // k), min(gap, prefix[-1]) + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self.ways[k - 1][gap - lengths] > 0)
        ].tolist():
            if self.counts[length] > prefix.count(length):
                yield from self._completions((*prefix, length), gap - length, k - 1)

    def exact_fill(self, length: int, k: int) -> tuple[int, ...] | None:
        """Return ``length`` and ``k`` available complements that exactly fill a sequence, or None if there are none."""
        gap = len(self.counts) - 1 - length
        return (
            next(self._completions((length,), gap, k), None)
            if self.counts[length] and self.ways[k][gap]
            else None
        )


def _best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Place pieces, longest first, into the smallest gap that fits. Identical sequences are updated in bulk."""
    capacity = len(counts) - 1
    by_gap = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            gap = min(
                (gap for gap, patterns in by_gap.items() if patterns and gap >= length),
                default=capacity,
            )
            lengths, n_sequences = by_gap[gap].pop() if gap < capacity else ((), 0)
            per_sequence = min(gap // length, remaining)
            n_filled = min(remaining // per_sequence, n_sequences or remaining)
            by_gap[gap - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, n_filled)
            )
            if n_sequences > n_filled:
                by_gap[gap].append(PackingPattern(lengths, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    return [pattern for gap in sorted(by_gap) for pattern in by_gap[gap]]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly the given number of pieces of each length from 1 to ``capacity``.

    Longest first, pieces are combined into full sequences with a single complement, then with pairs, then
    with triples, and the remainder is packed by best-fit decreasing. A single complement never increases the
    sequence count. Pairs and triples can, by consuming short pieces that the remainder needs, so the result
    is the plan from the pass with the fewest total sequences.
    """
    inventory = PieceInventory(counts, capacity)
    exact_patterns = []
    plans = []
    for k in range(1, _MAX_COMPLEMENTS + 1):
        for length in sorted(counts, reverse=True):
            while lengths := inventory.exact_fill(length, k):
                exact_patterns.append(inventory.take(lengths))
        plans.append(exact_patterns + _best_fit_decreasing(inventory.counts))
    return min(reversed(plans), key=lambda plan: sum(pattern.times for pattern in plan))
