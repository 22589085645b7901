"""Optimal piecewise linear segmentation of short series."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign_segments(xs: Column, ys: Column, min_points: int, penalty: float) -> Column:
    """Return each point's 1-based segment number, given coordinate arrays sorted by ascending x."""

    @pandas_udf("array<int>")
    def segment_series(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(
            [
                optimal_segmentation(x, y, min_points, penalty)
                for x, y in zip(xs, ys, strict=True)
            ]
        )

    return segment_series(xs, ys)


def optimal_segmentation(
    x: np.ndarray, y: np.ndarray, min_points: int, penalty: float
) -> np.ndarray:
    """Return the segment numbers that exactly minimise squared residuals plus ``penalty`` per segment.

    Each segment has at least ``min_points`` points, which must be two or more. A series that is
    too short to split is returned as a single segment.
    """
    num_points = len(x)
    if num_points < 2 * min_points:
        return np.ones(num_points, dtype=np.int32)
    x, y = x - np.median(x), y - np.median(y)
    prefix_sums = np.pad(
        np.cumsum([np.ones(num_points), x, y, x * x, x * y, y * y], axis=1),
        ((0, 0), (1, 0)),
    )

    # cost[i] is the minimum cost of the first i points, and start[i] is where their last segment starts.
    # End positions less than min_points apart are independent, so they are computed in one vectorised step.
    cost = np.full(num_points + 1, np.inf)
    start = np.zeros(num_points + 1, dtype=int)
    cost[0] = 0.0
    for first_end in range(min_points, num_points + 1, min_points):
        ends = slice(first_end, first_end + min_points)
        n, sx, sy, sxx, sxy, syy = (
            prefix_sums[:, ends, None] - prefix_sums[:, None, :first_end]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            rss = syy - sy * sy / n - (sxy - sx * sy / n) ** 2 / (sxx - sx * sx / n)
        candidate_costs = (
            np.where(n >= min_points, rss, np.inf) + cost[:first_end] + penalty
        )
        cost[ends], start[ends] = candidate_costs.min(axis=1), candidate_costs.argmin(
            axis=1
        )

    is_segment_start = np.zeros(num_points, dtype=np.int32)
    end = num_points
    while end:
        end = start[end]
        is_segment_start[end] = 1
    return np.cumsum(is_segment_start, dtype=np.int32)
