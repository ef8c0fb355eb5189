"""Naive reference implementations of the sequential algorithms, without blocking or pruning."""

import numpy as np

TIE_TOLERANCE = 1e-9


def select_min_cost(candidates):
    """Return the lowest-cost ``(cost, *tie_breakers)`` tuple, treating costs within `TIE_TOLERANCE` as tied."""
    min_cost = min(candidate[0] for candidate in candidates)
    return min(
        (
            candidate
            for candidate in candidates
            if candidate[0] <= min_cost + TIE_TOLERANCE
        ),
        key=lambda x: x[1:],
    )


def segments(values, penalty):
    """Return the optimal segmentation of a sequence of scalars or vectors as slices."""
    values = np.array(values, float)
    best = [(0.0, 0, (0,))]
    for end in range(1, len(values) + 1):
        errors = [
            ((values[start:end] - values[start:end].mean(axis=0)) ** 2).sum()
            for start in range(end)
        ]
        best.append(
            select_min_cost(
                [
                    (cost + error + penalty, count + 1, (*breakpoints, end))
                    for (cost, count, breakpoints), error in zip(best, errors)
                ]
            )
        )
    breakpoints = best[-1][2]
    return [slice(start, end) for start, end in zip(breakpoints, breakpoints[1:])]


def find_optimal_states(values, levels, transition_cost):
    """Return the state names along the minimum-cost (Viterbi) path."""
    paths = [(0.0, ())]
    for value in values:
        paths = [
            select_min_cost(
                [
                    (
                        cost
                        + (value - level) ** 2
                        + transition_cost * (path[-1:] not in [(), (state,)]),
                        (*path, state),
                    )
                    for cost, path in paths
                ]
            )
            for state, level in enumerate(levels.values())
        ]
    return [list(levels)[state] for state in select_min_cost(paths)[1]]


def min_clustering_sse(values, n_levels):
    """Return the minimum sum of squared errors using at most ``n_levels`` clusters."""
    values = np.sort(values)
    sums = np.append(0, values.cumsum())
    squares = np.append(0, (values**2).cumsum())
    best = np.append(0, np.full(len(values), np.inf))
    for _ in range(n_levels):
        for end in range(len(values), 0, -1):
            errors = (
                squares[end]
                - squares[:end]
                - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
            )
            best[end] = min(best[end], (best[:end] + errors).min())
    return best[-1]


def group_by_keys(rows, n_keys):
    """Group rows by their first ``n_keys`` values, collecting the remaining values in input order."""
    groups = {}
    for row in rows:
        groups.setdefault(row[:n_keys], []).append(row[n_keys:])
    return groups
