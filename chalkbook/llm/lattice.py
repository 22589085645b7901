"""Multi-probe locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a vector to one or more eight-dimensional blocks, and decodes each to
its nearest lattice point (Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice
Quantizers and Codes", 1982). These points identify the vector's home cell. The closest adjacent cells
are also probed, since they are the most likely to hold a similar vector that falls outside the home cell.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a lattice point to the points of its adjacent cells.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Number of neighbouring cells probed per block.
_NEIGHBOUR_PROBES = 3
# Candidate projection scales, expressed as the distance per lattice coordinate of a pair at the threshold.
_SPREADS = (0.14, 0.18, 0.21, 0.25)
# With fewer tables, recall would be sensitive to a single poor projection.
_MIN_TABLES = 4
_MAX_BLOCKS = 6
# Shuffling one vector takes about as long as verifying this many candidates.
_ENTRY_COST = 200
_SIMULATION_PAIRS = 10_000


@dataclass(frozen=True)
class LatticeHash:
    """A set of independent hash tables, each with ``blocks`` random projections scaled by ``scale``."""

    tables: int
    blocks: int
    scale: float
    seed: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, group_size: int, seed: int
    ) -> "LatticeHash":
        """Return the cheapest configuration where a pair at cosine ``threshold`` collides with probability ``recall``.

        More blocks reduce collisions between unrelated vectors but need more tables, which pays off for larger groups.
        """
        distance = math.sqrt(max(2 - 2 * threshold, 1e-6))
        candidates = []
        for spread in _SPREADS:
            p_near = _collision_probabilities(spread)
            p_unrelated = _collision_probabilities(spread * math.sqrt(2) / distance)
            for blocks in range(1, _MAX_BLOCKS + 1):
                tables = max(
                    math.ceil(math.log(1 - recall) / math.log(1 - p_near[blocks])),
                    _MIN_TABLES,
                )
                cost = tables * (
                    (1 + blocks * _NEIGHBOUR_PROBES) * _ENTRY_COST
                    + group_size * p_unrelated[blocks]
                )
                candidates.append((cost, tables, blocks, spread / distance))
        return cls(*min(candidates)[1:], seed)

    @property
    def cells_per_table(self) -> int:
        """The number of cells that a vector probes in each table."""
        return 1 + self.blocks * _NEIGHBOUR_PROBES

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell ids indexed by vector, table and probe. The first probe in each table is the home cell."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        shifts = rng.uniform(0, 2, shape)
        # A cell id is a random linear hash of its lattice points, so a neighbour's id takes a single addition.
        coefficients = rng.integers(-(2**63), 2**63, shape)
        projection = rng.normal(
            0, self.scale, (unit_vectors.shape[1], math.prod(shape))
        )

        points = (unit_vectors @ projection).reshape(len(unit_vectors), *shape) + shifts
        lattice_points = nearest_lattice_points(points)
        home_cells = ((2 * lattice_points).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        )[..., None]
        deltas = (
            (2 * nearest_neighbour_roots(points - lattice_points)).astype(np.int64)
            * coefficients[:, :, None]
        ).sum(axis=-1)
        return np.concatenate(
            [
                home_cells,
                home_cells + deltas.reshape(len(unit_vectors), self.tables, -1),
            ],
            axis=-1,
        )


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. Coordinates are all integers or all half-integers, with an even sum."""
    integers = _nearest_even_sum_points(points)
    half_integers = _nearest_even_sum_points(points - 0.5) + 0.5
    squared_errors = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integers, half_integers)
    ]
    return np.where(squared_errors[0] <= squared_errors[1], integers, half_integers)


def nearest_neighbour_roots(residuals: np.ndarray) -> np.ndarray:
    """Return the roots pointing to the closest neighbouring cells for each offset from a lattice point."""
    dot_products = (residuals.reshape(-1, 8) @ ROOTS.T).reshape(
        *residuals.shape[:-1], len(ROOTS)
    )
    return ROOTS[
        np.argpartition(dot_products, -_NEIGHBOUR_PROBES, axis=-1)[
            ..., -_NEIGHBOUR_PROBES:
        ]
    ]


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    max_error_mask = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + max_error_mask * np.copysign(1, errors) * (
        rounded.sum(axis=-1, keepdims=True) % 2
    )


def _collision_probabilities(spread: float) -> dict[int, float]:
    """Estimate the per-table collision probability of points ``spread`` apart per coordinate, keyed by block count."""
    rng = np.random.default_rng(0)
    base_points = rng.uniform(0, 2, (_SIMULATION_PAIRS, 8))
    points = np.array(
        [base_points, base_points + rng.normal(0, spread, base_points.shape)]
    )
    lattice_points = nearest_lattice_points(points)
    probed_points = lattice_points[:, :, None] + nearest_neighbour_roots(
        points - lattice_points
    )
    p_same = max(
        (lattice_points[0] == lattice_points[1]).all(axis=-1).mean(),
        1 / _SIMULATION_PAIRS,
    )
    p_adjacent = (
        (probed_points == lattice_points[::-1, :, None])
        .all(axis=-1)
        .any(axis=(0, 2))
        .mean()
    )
    return {
        blocks: p_same ** (blocks - 1) * (p_same + blocks * p_adjacent)
        for blocks in range(1, _MAX_BLOCKS + 1)
    }
