"""Tests that lattice LSH finds the same near-duplicates as brute-force comparison, with no false positives."""

import itertools

import numpy as np
import pytest

from chalkbook.llm import queries
from chalkbook.llm.embedding_dedup import near_duplicate_vectors
from chalkbook.llm.lattice import ROOTS, LatticeHash, nearest_lattice_points
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    component_roots,
    with_conflicting_columns,
)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, num_pairs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(seed).normal(size=(2, num_pairs, 64))
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        orthogonal - (base * orthogonal).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors: np.ndarray, labels=itertools.repeat(0)):
    return spark.createDataFrame(
        list(zip(itertools.count(), vectors.tolist(), labels)), EMBEDDINGS_SCHEMA
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("group_size", [10**3, 10**6, 10**9])
def test_tuned_hash_has_high_recall_and_few_unrelated_collisions(group_size):
    lattice = LatticeHash.tuned(0.93, 0.995, group_size, seed=0)

    def collision_rate(cosine: float) -> float:
        left, right = map(lattice.cells, make_pairs_with_cosine(cosine, 1000, seed=1))
        return (
            ((left == right[:, :, :1]) | (right == left[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.93) > 0.98
    assert collision_rate(0.0) < min(0.05, 50_000 / group_size + 0.002)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.9301, 400, seed=2),
            *make_pairs_with_cosine(0.9299, 400, seed=3),
        ]
    )
    link_counts = [
        row.n_links
        for row in sorted(near_duplicate_vectors(table(spark, vectors)).collect())
    ]
    assert 0.97 < np.mean(link_counts[:800]) and max(link_counts[:800]) == 1
    assert not any(link_counts[800:])


def test_dense_cluster_and_transitive_chain_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(4)
    cluster = rng.normal(size=64) + rng.normal(0, 0.08, (150, 64))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = np.vstack(
        [
            rng.normal(size=(100, 64)),
            cluster,
            cluster[:1].repeat(60, axis=0),
            chain[::-1],
        ]
    )
    labels = [i % 2 for i in range(310)] + [0] * 12

    normalized = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = component_roots(range(len(labels)), np.argwhere(adjacency).tolist())
    expected = [(vec_id, adjacency[vec_id].sum(), roots[vec_id]) for vec_id in roots]
    assert_same_rows(
        near_duplicate_vectors(table(spark, vectors, labels), tile_rows=16), expected
    )

    table(spark, vectors, labels).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(
        queries.embedding_groups(spark, str(tmp_path)),
        [(*row, row[0] == row[2]) for row in expected],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
        (23, [1.0, 2.0], 1),
    ]
    duplicates = [
        (31, [1.0, 2.0], 0),
        (31, [1.0, 2.0], 0),
        (30, [1e-30, 2e-30], 0),
        (None, [1e30, 2e30], 0),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(singletons + duplicates, EMBEDDINGS_SCHEMA), "n_links"
    )
    expected = [(row[0], 0, row[0]) for row in singletons] + [
        (row[0], 3, 30) for row in duplicates
    ]
    assert_same_rows(near_duplicate_vectors(embeddings_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
