"""Build a sequence packing plan from a histogram of piece lengths.

Runtime and plan size depend on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A sequence layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together hold ``counts[length]`` pieces of each length.

    In descending length order, each piece is combined with up to three others that fill its sequence exactly, for as
    long as such pieces are available. Pieces with no exact complement are then packed with best-fit decreasing.
    """
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"the length of every piece must be between 1 and {capacity}")
    inventory = _PieceInventory(counts, capacity)
    plan = []
    for first_length in sorted(counts, reverse=True):
        while inventory.counts[first_length] and (
            pieces := inventory.full_sequence(first_length)
        ):
            num_sequences = min(
                int(inventory.counts[length]) // per_sequence
                for length, per_sequence in pieces.items()
            )
            for length, per_sequence in pieces.items():
                inventory.add(length, -per_sequence * num_sequences)
            plan.append(PackingPattern(pieces, num_sequences))
    return plan + best_fit_decreasing(
        {length: int(count) for length, count in enumerate(inventory.counts) if count},
        capacity,
    )


class _PieceInventory:
    """Unassigned piece counts, with a subset-sum table counting the ways up to three pieces can reach each total."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add pieces, or remove them if ``count`` is negative. The table tracks at most ``_MAX_COMPLEMENT`` per length."""
        tracked_count = min(self.counts[length], _MAX_COMPLEMENT)
        self.counts[length] += count
        delta = min(self.counts[length], _MAX_COMPLEMENT) - tracked_count
        subset_sizes = range(1, _MAX_COMPLEMENT + 1)
        for _ in range(abs(delta)):
            for size in reversed(subset_sizes) if delta > 0 else subset_sizes:
                self._ways[size, length:] += (
                    np.sign(delta) * self._ways[size - 1, :-length]
                )

    def full_sequence(self, first_length: int) -> Counter | None:
        """Return the fewest pieces, including one of ``first_length``, that fill a sequence exactly, or ``None``."""
        remaining_capacity = len(self.counts) - 1 - first_length
        self.add(first_length, -1)
        subset_sizes = np.flatnonzero(self._ways[:, remaining_capacity])
        pieces = (
            Counter(
                [first_length, *self._complement(remaining_capacity, subset_sizes[0])]
            )
            if len(subset_sizes)
            else None
        )
        self.add(first_length, 1)
        return pieces

    def _complement(self, target: int, size: int) -> list[int]:
        """Find ``size`` lengths that sum to ``target``, preferring similar ones to save short pieces for small gaps."""
        if not size:
            return []
        lengths = np.flatnonzero(
            (self.counts[: target + 1] > 0) & (self._ways[size - 1, target::-1] > 0)
        )
        for length in map(
            int, lengths[np.argsort(abs(lengths * size - target), kind="stable")]
        ):
            self.add(length, -1)
            other_lengths = (
                self._complement(target - length, size - 1)
                if self._ways[size - 1, target - length]
                else None
            )
            self.add(length, 1)
            if other_lengths is not None:
                return [length, *other_lengths]
        raise AssertionError("the table of sums disagrees with the stock")


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the fullest sequence they fit in. Identical sequences are filled in bulk."""

    def get_remaining_capacity(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * per_sequence for length, per_sequence in pattern.pieces.items()
        )

    plan: list[PackingPattern] = []
    for length, num_remaining in sorted(counts.items(), reverse=True):
        while num_remaining:
            best_idx = bisect_left(plan, length, key=get_remaining_capacity)
            best_pattern = (
                plan.pop(best_idx)
                if best_idx < len(plan)
                else PackingPattern(Counter(), num_remaining)
            )
            per_sequence = min(
                get_remaining_capacity(best_pattern) // length, num_remaining
            )
            num_filled = min(best_pattern.sequences, num_remaining // per_sequence)
            insort(
                plan,
                PackingPattern(
                    best_pattern.pieces + Counter({length: per_sequence}), num_filled
                ),
                key=get_remaining_capacity,
            )
            if best_pattern.pieces and num_filled < best_pattern.sequences:
                insort(
                    plan,
                    PackingPattern(
                        best_pattern.pieces, best_pattern.sequences - num_filled
                    ),
                    key=get_remaining_capacity,
                )
            num_remaining -= num_filled * per_sequence
    return plan
