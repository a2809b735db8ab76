"""Build a bin-packing plan for training sequences from the histogram of piece lengths.

Running time and plan size depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

MAX_COMPLEMENT = 3

# (piece counts by length for one sequence, number of sequences that use this pattern)
PackingPattern = tuple[Counter, int]


class SumIndex:
    """A direct-address subset-sum index over combinations of up to three available pieces.

    ``ways[k, total]`` counts the combinations of k pieces that sum to ``total``, considering at most three pieces per
    length. A lookup shows whether a gap can be filled exactly, and the table only changes as a length runs out.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove them if ``count`` is negative."""
        old_capped_count = min(self.available[length], MAX_COMPLEMENT)
        self.available[length] += count
        delta = min(self.available[length], MAX_COMPLEMENT) - old_capped_count
        for _ in range(delta):
            for num_pieces in range(MAX_COMPLEMENT, 0, -1):
                self.ways[num_pieces, length:] += self.ways[num_pieces - 1, :-length]
        for _ in range(-delta):
            for num_pieces in range(1, MAX_COMPLEMENT + 1):
                self.ways[num_pieces, length:] -= self.ways[num_pieces - 1, :-length]

    def complement(self, gap: int) -> list[int] | None:
        """Return the lengths of the fewest available pieces (at most three) that sum to ``gap``, or None."""
        feasible_sizes = np.flatnonzero(self.ways[:, gap])
        return self._choose(gap, feasible_sizes[0]) if len(feasible_sizes) else None

    def _choose(self, gap: int, num_pieces: int) -> list[int]:
        """Select the combination that maximizes the minimum length, saving short pieces for gaps that need them."""
        if num_pieces == 0:
            return []
        lengths = np.arange(gap // num_pieces, 0, -1)
        for length in lengths[
            (self.available[lengths] > 0)
            & (self.ways[num_pieces - 1, gap - lengths] > 0)
        ].tolist():
            self.add(length, -1)
            rest = (
                self._choose(gap - length, num_pieces - 1)
                if self.ways[num_pieces - 1, gap - length]
                else None
            )
            self.add(length, 1)
            if rest is not None:
                return [length, *rest]
        raise AssertionError("The index counted a choice that does not exist.")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover exactly the pieces in ``counts``: exact fits first, then best fit for the rest."""
    index = SumIndex(counts, capacity)
    patterns = []
    residual_counts = {}
    for length in sorted(counts, reverse=True):
        while index.available[length]:
            index.add(length, -1)
            complement = index.complement(capacity - length)
            index.add(length, 1)
            piece_counts = Counter([length, *(complement or [])])
            num_sequences = int(
                min(
                    index.available[piece_length] // copies
                    for piece_length, copies in piece_counts.items()
                )
            )
            for piece_length, copies in piece_counts.items():
                index.add(piece_length, -copies * num_sequences)
            if complement is None:
                residual_counts[length] = num_sequences
            else:
                patterns.append((piece_counts, num_sequences))
    return patterns + best_fit_decreasing(residual_counts, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are batched."""

    def get_gap(group: tuple) -> int:
        return group[0]

    groups = [(capacity, Counter(), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, piece_counts, num_sequences = groups.pop(
                bisect_left(groups, length, key=get_gap)
            )
            copies = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            remaining -= num_filled * copies
            insort(
                groups,
                (
                    gap - copies * length,
                    piece_counts + Counter({length: copies}),
                    num_filled,
                ),
                key=get_gap,
            )
            if num_filled < num_sequences:
                insort(
                    groups, (gap, piece_counts, num_sequences - num_filled), key=get_gap
                )
    return [
        (piece_counts, num_sequences)
        for _, piece_counts, num_sequences in groups
        if piece_counts
    ]
