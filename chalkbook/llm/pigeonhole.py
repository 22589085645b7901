"""Find 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018. Split the bits into m partitions
and give them thresholds, -1 or more, that sum to ``distance - m + 1``. Any fingerprint within the
distance is then within the threshold in some partition. This holds for any allocation of thresholds,
so each fingerprint uses the one with the lowest estimated cost and skips partitions where its bucket
is skewed. The estimates only affect performance: every match is found regardless of their accuracy.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkbook.llm.tiles import TILE_ROWS, Tile, compare_in_tiles, contract_to_stars

FINGERPRINT_BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
# Partition histograms are built over slices of at most this many bits, which bounds their size.
_SLICE_BITS = 13


class BitPartition(NamedTuple):
    """A group of bit positions, with the corpus's Hamming distance distribution for each slice of them.

    ``shares[s][d, value]`` is the fraction of fingerprints at distance ``d`` from ``value`` in slice ``s``.
    """

    bits: np.ndarray
    shares: list[np.ndarray]

    def costs(self, fingerprints: np.ndarray, corpus_size: int) -> np.ndarray:
        """Estimate the cost for each threshold from -1 up (rows) and each fingerprint (columns)."""
        slices = zip(_split_into_slices(self.bits), self.shares)
        pmf, *slice_pmfs = (
            shares[:, extract_bits(fingerprints, bits)] for bits, shares in slices
        )
        for slice_pmf in slice_pmfs:
            pmf = np.array(
                [
                    (pmf[: distance + 1] * slice_pmf[distance::-1]).sum(axis=0)
                    for distance in range(len(slice_pmf))
                ]
            )
        probe_counts = np.array(
            [math.comb(len(self.bits), distance) for distance in range(len(pmf))]
        )
        cumulative_cost = np.cumsum(
            corpus_size * pmf + _PROBE_COST * probe_counts[:, None], axis=0
        )
        return np.vstack([np.zeros(len(fingerprints)), cumulative_cost])


def find_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    partition_count: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``max_distance``.

    Args:
        nodes: Distinct fingerprints in a ``node`` column. They are scanned several times.
        max_distance: The maximum Hamming distance between two matching fingerprints.
        partition_count: The number of bit partitions, at least 2. By default, chosen from the corpus size.
        tile_rows: See ``compare_in_tiles``.
    """
    nodes = nodes.select("node")
    corpus_size, correlation = _bit_correlation(nodes)
    groups = group_correlated_bits(
        correlation,
        partition_count or choose_partition_count(corpus_size, max_distance),
    )
    partitions = _compute_partition_stats(nodes, groups, max_distance)

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_index_entries(
                batch["node"].to_numpy(), partitions, corpus_size
            )

    def verify_candidates(
        batch: pa.RecordBatch, tiles: Iterator[Tile]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        for probe_rows, index_rows in tiles:
            left = fingerprints[probe_rows]
            right = fingerprints[index_rows]
            distances = np.bitwise_count(left[:, None] ^ right)
            rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
            if len(rows):
                yield contract_to_stars(
                    left[rows].view(np.int64), right[columns].view(np.int64)
                )

    entries = nodes.mapInArrow(
        index_and_probe, "cell long, node long, visitor boolean, resident boolean"
    )
    return compare_in_tiles(
        entries, ["cell"], verify_candidates, ["node", "other"], tile_rows
    )


def choose_partition_count(corpus_size: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniform fingerprints. Larger corpora need wider partitions.

    The count is capped at ``max_distance``. One more partition would leave every threshold at 0 and make
    the buckets so coarse that any clustering would overload them.
    """

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        budgets = [(max_distance + 1 + index) // count for index in range(count)]
        probe_count = sum(
            math.comb(width, distance)
            for budget in budgets
            for distance in range(budget)
        )
        return probe_count * (_PROBE_COST + corpus_size / 2**width)

    return min(
        range(2, max(min(max_distance, FINGERPRINT_BITS), 2) + 1), key=estimate_cost
    )


def group_correlated_bits(correlation: np.ndarray, count: int) -> list[np.ndarray]:
    """Split the bits into equal-width groups, greedily adding the unassigned bit most correlated with each.

    This concentrates skew in a few partitions, which the affected fingerprints can skip.
    """
    abs_correlation = np.abs(correlation - np.diag(np.diag(correlation)))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(np.arange(FINGERPRINT_BITS), count)):
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the cheapest thresholds (rows) that miss no match, for each fingerprint (columns).

    ``costs[p][u]`` is the cost of partition ``p`` at threshold ``u - 1``. The units ``u`` must sum to
    the distance plus one, and are allocated by dynamic programming, one partition at a time.
    """
    budget = costs[0].shape[0] - 1
    num_fingerprints = costs[0].shape[1]
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: spent + 1] + min_cost[spent::-1] for spent in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, budget)
    units = []
    for choice in reversed(choices):
        units.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - units[-1]
    return np.array([remaining, *reversed(units)]) - 1


def extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return ((fingerprints[:, None] >> bits) & 1) @ (1 << np.arange(len(bits)))


def _build_index_entries(
    fingerprints: np.ndarray, partitions: Sequence[BitPartition], corpus_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry (``resident``) per fingerprint and partition, and probes (``visitor``) within its thresholds."""
    allocation = allocate_thresholds(
        [partition.costs(fingerprints, corpus_size) for partition in partitions]
    )
    for partition_id, (partition, thresholds) in enumerate(zip(partitions, allocation)):
        index_cells = extract_bits(fingerprints, partition.bits) | (
            partition_id << FINGERPRINT_BITS // 2
        )
        is_indexed = np.ones(len(index_cells), bool)
        yield pa.record_batch(
            {
                "cell": index_cells,
                "node": fingerprints,
                "visitor": thresholds >= 0,
                "resident": is_indexed,
            }
        )
        for distance in range(1, thresholds.max() + 1):
            flip_masks = np.array(
                [
                    sum(bits)
                    for bits in combinations(
                        1 << np.arange(len(partition.bits)), distance
                    )
                ],
                np.int64,
            )
            probe_cells = (
                index_cells[thresholds >= distance, None] ^ flip_masks
            ).ravel()
            probe_nodes = np.repeat(
                fingerprints[thresholds >= distance], len(flip_masks)
            )
            is_probe = np.ones(len(probe_cells), bool)
            yield pa.record_batch(
                {
                    "cell": probe_cells,
                    "node": probe_nodes,
                    "visitor": is_probe,
                    "resident": ~is_probe,
                }
            )


def _bit_correlation(nodes: DataFrame) -> tuple[int, np.ndarray]:
    def count_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        bits = ((fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(
            float
        )
        return np.append((bits.T @ bits).astype(np.int64), len(bits))

    sums = _sum_counters(
        nodes, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    joint_prob = sums[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(
        sums[-1], 1
    )
    covariance = joint_prob - np.outer(np.diag(joint_prob), np.diag(joint_prob))
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return int(sums[-1]), covariance / np.outer(stddev, stddev)


def _compute_partition_stats(
    nodes: DataFrame, groups: Sequence[np.ndarray], max_distance: int
) -> list[BitPartition]:
    slices = [bits for group in groups for bits in _split_into_slices(group)]

    def build_histograms(fingerprints: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(
                    extract_bits(fingerprints, bits), minlength=1 << _SLICE_BITS
                )
                for bits in slices
            ]
        )

    histograms = _sum_counters(
        nodes, build_histograms, len(slices) << _SLICE_BITS
    ).reshape(len(slices), -1)
    shares = (
        _shares_by_distance(histogram, len(bits), max_distance)
        for histogram, bits in zip(histograms, slices)
    )
    return [
        BitPartition(group, [next(shares) for _ in _split_into_slices(group)])
        for group in groups
    ]


def _shares_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    shares = np.zeros((max_distance + 1, len(values)), np.float32)
    shares[0] = histogram[values] / max(histogram.sum(), 1)
    for bit in range(width):
        shares[1:] += shares[:-1, values ^ (1 << bit)]
    return shares


def _split_into_slices(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))


def _sum_counters(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], length: int
) -> np.ndarray:
    """Sum ``count_fn`` over all fingerprints. It maps an array of fingerprints to ``length`` counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = sum(
            (count_fn(batch["node"].to_numpy()) for batch in batches),
            np.zeros(length, np.int64),
        )
        indices = np.flatnonzero(counters)
        yield pa.record_batch({"place": indices, "count": counters[indices]})

    partial_counts = nodes.mapInArrow(count_partition, "place long, count long")
    summed = (
        partial_counts.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    )
    total = np.zeros(length, np.int64)
    total[summed["place"].to_numpy()] = summed["count"].to_numpy()
    return total
