"""Plan how to pack pieces into sequences using only the histogram of their lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved
within 1 + epsilon in linear time" (1981). Sequences with the same contents are planned together, so
time and memory depend on the capacity and not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Stopping criteria for column generation: relative optimality gap and maximum pricing rounds.
_TOLERANCE, _MAX_PRICINGS = 1e-4, 500


class Layout(NamedTuple):
    """A packing pattern shared by ``count`` sequences, each with ``free`` unused capacity.

    ``contents`` lists the ``(length, pieces per sequence)`` pairs in order.
    """

    free: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, per_sequence: int = 1) -> "Layout":
        """Return a copy for ``count`` sequences, adding ``per_sequence`` pieces of ``length``."""
        return Layout(
            self.free - length * per_sequence,
            count,
            (*self.contents, (length, per_sequence)),
        )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, num_groups: int
) -> list[Layout]:
    """Return layouts that hold exactly ``histogram[length]`` pieces of each length.

    Builds two plans and returns the one with fewer sequences. Treating only pieces above a quarter
    of the capacity as large makes many groups affordable, which suits natural text. A cutoff of
    one eighth has a better worst case.
    """
    plans = [
        _build_grouped_plan(histogram, capacity, capacity // 4 + 1, num_groups),
        _build_grouped_plan(
            histogram, capacity, capacity // 8 + 1, -(-num_groups // 4)
        ),
    ]
    return min(plans, key=lambda layouts: sum(layout.count for layout in layouts))


def _build_grouped_plan(
    histogram: Mapping[int, int], capacity: int, min_large_length: int, num_groups: int
) -> list[Layout]:
    unassigned = dict(histogram)
    large_counts = {
        length: n
        for length, n in histogram.items()
        if min_large_length <= length < capacity
    }
    layouts = []
    if large_counts:
        group_histograms = group_lengths(large_counts, num_groups)
        sizes = np.array(list(group_histograms))
        demands = np.array(
            [sum(group.values()) for group in group_histograms.values()], float
        )
        for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
            planned = [Layout(capacity, count)]
            # Leave the last slot to best fit, since it gains the rounding slack from the others:
            # a piece from its own group still fits, and often a longer one does too.
            for size in np.repeat(sizes, configuration)[:-1].tolist():
                planned = [
                    new
                    for old in planned
                    for new in _fill_layout(old, group_histograms[size])
                ]
            layouts += [layout for layout in planned if layout.contents]
    for layout in layouts:
        for length, per_sequence in layout.contents:
            unassigned[length] -= per_sequence * layout.count
    return _best_fit(layouts, unassigned, capacity)


def group_lengths(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, dict[int, int]]:
    """Split lengths into equal-frequency groups and return their histograms, keyed by max length.

    Rounding only serves to limit the number of distinct lengths, so it is skipped when there are
    already at most ``num_groups``.
    """
    if len(histogram) <= num_groups:
        return {
            length: {length: n} for length, n in sorted(histogram.items(), reverse=True)
        }
    per_group = -(-sum(histogram.values()) // num_groups)
    group_histograms: dict[int, dict[int, int]] = defaultdict(dict)
    max_length = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                max_length, free_slots = length, per_group
            assigned = min(count, free_slots)
            group_histograms[max_length][length] = (
                group_histograms[max_length].get(length, 0) + assigned
            )
            count = count - assigned
            free_slots = free_slots - assigned
    return dict(group_histograms)


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return each selected configuration (piece counts by size) with its number of sequences.

    The linear programme over all configurations is solved by the revised simplex method with
    column generation (Gilmore and Gomory, 1961), and its solution is rounded down.
    """
    basis = np.diag(capacity // sizes)
    # Perturb the demands to avoid degeneracy: equal demands would tie nearly every pivot.
    perturbed_demands = demands * (
        1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    )
    basis_inv = np.diag(1 / basis.diagonal())
    primal = perturbed_demands / basis.diagonal()
    duals = 1 / basis.diagonal()
    for _ in range(_MAX_PRICINGS):
        candidates = _solve_pricing_problem(sizes, duals, capacity)
        lower_bound = max(
            primal.sum() / (candidates @ duals).max(),
            sizes @ perturbed_demands / capacity,
        )
        if primal.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        for _ in sizes:
            entering = candidates[(candidates @ duals).argmax()]
            if (gain := entering @ duals - 1) < _TOLERANCE / 2:
                break
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            blocking = np.flatnonzero(direction > 1e-7)
            leaving = blocking[(primal[blocking] / direction[blocking]).argmin()]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = primal[leaving] / direction[leaving]
            direction[leaving] -= 1
            changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            primal = primal - step * direction
            duals = duals - gain * pivot_row
            basis[:, leaving] = entering
    counts = np.floor(basis_inv @ demands + 1e-6).astype(np.int64)
    return [
        (basis[:, column], int(counts[column])) for column in np.flatnonzero(counts > 0)
    ]


def _solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration containing it with the highest total dual value."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + duals, 0)
        best_value[capacities] = values.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[capacities] >= 0)):
        added = last_item[capacities[unfilled]]
        configurations[unfilled, added] += 1
        capacities[unfilled] -= sizes[added]
    return configurations


def _fill_layout(layout: Layout, group_histogram: dict[int, int]) -> Iterator[Layout]:
    """Add one piece to each sequence, consuming ``group_histogram`` in place until it is empty."""
    remaining = layout.count
    while remaining and group_histogram:
        length, available = next(iter(group_histogram.items()))
        assigned = min(remaining, available)
        yield layout.extended(assigned, length)
        remaining, group_histogram[length] = remaining - assigned, available - assigned
        if not group_histogram[length]:
            del group_histogram[length]
    if remaining:
        yield layout._replace(count=remaining)


def _best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Apply best-fit decreasing: put each piece in the fullest sequence it fits, or a new one."""
    layouts = sorted(layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=lambda layout: layout.free)
            best_layout = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, remaining)
            )
            per_sequence = min(best_layout.free // length, remaining)
            count = min(best_layout.count, remaining // per_sequence)
            insort(layouts, best_layout.extended(count, length, per_sequence))
            if best_layout.contents and count < best_layout.count:
                insort(layouts, best_layout._replace(count=best_layout.count - count))
            remaining -= count * per_sequence
    return layouts
