"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned from a histogram of lengths.

Sequences that hold the same piece lengths are represented as one run, so the running time and plan size depend on
the capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from gramsieve.llm.assembly.configurations import solve_cutting_stock

# (length, piece count) pairs in descending order of length.
_LengthCounts = deque[tuple[int, int]]


class Run(NamedTuple):
    """``n_sequences`` sequences with the same ``(length, repeats)`` ``slots``, each with ``room`` free capacity."""

    n_sequences: int
    room: int
    slots: tuple[tuple[int, int], ...] = ()

    def fill(self, n_sequences: int, length: int, repeats: int = 1) -> "Run":
        """Return a run of ``n_sequences`` of these sequences, each with ``repeats`` more pieces of ``length``."""
        return Run(
            n_sequences, self.room - length * repeats, (*self.slots, (length, repeats))
        )


def plan_packing_runs(
    histogram: Mapping[int, int], capacity: int, small_share: float, n_groups: int
) -> list[Run]:
    """Return runs of sequences that hold exactly the pieces in ``histogram``, which maps lengths to counts.

    1. Sort pieces longer than ``small_share`` of the capacity into ``n_groups`` groups of equal count, and round
       each up to its group's maximum length. Pieces too long to share a sequence with another need no rounding.
    2. Solve a linear program for the best combinations of the rounded sizes.
    3. Substitute the actual pieces for the rounded ones.
    4. Pack the small pieces, and the few left unassigned by the linear program, using best-fit decreasing.
    """
    large_lengths = [
        length
        for length in sorted(histogram, reverse=True)
        if length > small_share * capacity
    ]
    unpairable_lengths = [
        length for length in large_lengths if length + large_lengths[-1] > capacity
    ]
    runs = [
        Run(0, capacity).fill(histogram[length], length)
        for length in unpairable_lengths
    ]

    groups = _split_into_equal_groups(
        deque(
            (length, histogram[length])
            for length in large_lengths[len(unpairable_lengths) :]
        ),
        n_groups,
    )
    rounded_sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array([sum(count for _, count in group) for group in groups], np.int64)
    for slots, n_sequences in solve_cutting_stock(rounded_sizes, demands, capacity):
        filled_runs = [Run(n_sequences, capacity)]
        for group in np.repeat(np.arange(len(groups)), slots):
            filled_runs = [
                run.fill(n, length)
                for run in filled_runs
                for length, n in _pop_longest(groups[group], run.n_sequences)
            ]
        runs += filled_runs

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length <= small_share * capacity
        }
    )
    for group in groups:
        remaining.update(dict(group))
    return _pack_best_fit(runs, remaining, capacity)


def _split_into_equal_groups(
    length_counts: _LengthCounts, n_groups: int
) -> list[_LengthCounts]:
    group_size = -(-sum(count for _, count in length_counts) // n_groups)
    groups = []
    while length_counts:
        groups.append(deque(_pop_longest(length_counts, group_size)))
    return groups


def _pop_longest(
    length_counts: _LengthCounts, n_pieces: int
) -> Iterator[tuple[int, int]]:
    """Remove up to ``n_pieces`` of the longest pieces and yield them as ``(length, count)`` pairs."""
    while n_pieces and length_counts:
        length, count = length_counts.popleft()
        n_popped = min(count, n_pieces)
        if n_popped < count:
            length_counts.appendleft((length, count - n_popped))
        n_pieces -= n_popped
        yield length, n_popped


def _pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    free_capacity = attrgetter("room")
    runs = sorted(runs, key=free_capacity)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit_idx = bisect_left(runs, length, key=free_capacity)
            run = (
                runs.pop(best_fit_idx)
                if best_fit_idx < len(runs)
                else Run(count, capacity)
            )
            # A sequence that receives a piece remains the best fit until no further piece of this length fits.
            repeats = min(run.room // length, count)
            n_sequences = min(run.n_sequences, count // repeats)
            insort(runs, run.fill(n_sequences, length, repeats), key=free_capacity)
            if run.slots and n_sequences < run.n_sequences:
                insort(
                    runs,
                    run._replace(n_sequences=run.n_sequences - n_sequences),
                    key=free_capacity,
                )
            count -= n_sequences * repeats
    return runs
