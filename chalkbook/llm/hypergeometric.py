"""Hypergeometric sampling of how many rows move between each pair of blocks in a uniformly random permutation."""

import math
from collections.abc import Iterator, Sequence

import numpy as np

# NumPy's sampler requires both the good and the bad count to be below this limit.
_NUMPY_LIMIT = 10**9


def sample_communication_matrix(
    row_sums: Sequence[int], column_sums: Sequence[int], seed: int
) -> Iterator[list[int]]:
    """Yield the rows of a matrix with the given row and column sums, distributed as under a random permutation."""
    rng = np.random.default_rng(seed)
    capacities = list(column_sums)
    for unassigned in row_sums:
        row, remaining_capacity = [], sum(capacities)
        for capacity in capacities:
            remaining_capacity -= capacity
            row.append(hypergeometric(rng, capacity, remaining_capacity, unassigned))
            unassigned -= row[-1]
        capacities = [
            capacity - assigned for capacity, assigned in zip(capacities, row)
        ]
        yield row


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Sample the number of good items in ``draws`` draws without replacement, for any population size."""
    min_good = max(draws - bad, 0)
    max_good = min(good, draws)
    if min_good == max_good:
        return max_good
    if max(good, bad) < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    # Use inverse transform sampling over the outcomes whose probability is non-negligible in double precision.
    mean = draws * good / (good + bad)
    half_width = 10 * math.sqrt(mean * bad / (good + bad)) + 30
    outcomes = np.arange(
        max(min_good, int(mean - half_width)), min(max_good, int(mean + half_width)) + 1
    )
    k = outcomes[:-1].astype(float)
    log_ratios = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    log_probs = np.append(0, np.cumsum(log_ratios))
    cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
    return int(outcomes[np.searchsorted(cumulative, rng.random() * cumulative[-1])])
