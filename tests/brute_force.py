"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from functools import cache
from itertools import combinations

import numpy as np


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def groups(nodes, has_edge) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for u, v in combinations(components, 2):
        if components[u] is not components[v] and has_edge(u, v):
            merged = components[u] | components[v]
            components.update(dict.fromkeys(merged, merged))
    return components


def residual_sum_of_squares(points) -> float:
    """Return the residual sum of squares of a least-squares line fitted to the points."""
    x, y = np.array(points, dtype=float).T
    x, y = x - x.mean(), y - y.mean()
    return float(y @ y - (x @ y) ** 2 / (x @ x)) if len(x) > 1 else 0.0


def min_segmentation_cost(points, min_points: int, penalty: float) -> float:
    @cache
    def min_cost_from(start: int) -> float:
        ends = range(start + min_points, len(points) - min_points + 1)
        split_costs = (
            residual_sum_of_squares(points[start:end]) + min_cost_from(end)
            for end in ends
        )
        return penalty + min([residual_sum_of_squares(points[start:]), *split_costs])

    return min_cost_from(0)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
