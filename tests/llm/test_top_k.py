"""Tests that top-k search by sorted-list aggregation exactly matches brute-force scoring."""

import numpy as np
import pytest

from chalkbook.llm import queries
from chalkbook.llm.top_k import iter_top_candidates, top_inner_products
from tests.compare import assert_matches_reference, assert_same_rows
from tests.llm.samples import EMBEDDINGS_SCHEMA, physical_plan, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    corpus: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(corpus[query_id], corpus[vec_id]))
            for vec_id in corpus
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize(
    ("size", "width", "spread"),
    [(1, 3, 5), (4, 1, 2), (301, 16, 100), (200, 6, 1), (50, 4, 0)],
)
def test_returns_top_candidates_with_ties_broken_by_row_order(size, width, spread):
    vectors = np.random.default_rng(size).integers(
        -spread, spread + 1, (size + 40, width)
    )
    candidates = vectors[:size]
    query_vectors = vectors[size:]
    actual = [
        pair
        for _, query_indices, top_indices in iter_top_candidates(
            candidates, query_vectors, 5
        )
        for pair in zip(query_indices, top_indices)
    ]
    expected = np.argsort(-(query_vectors @ candidates.T), axis=1, kind="stable")[:, :5]
    assert sorted(actual) == sorted(
        (query, row) for query, rows in enumerate(expected) for row in rows
    )


def test_scan_terminates_early_when_top_candidates_dominate():
    candidates = np.random.default_rng(0).integers(-5, 6, (1000, 8))
    candidates[[7, 70, 700]] += 100
    [(depth, _, top_indices)] = iter_top_candidates(
        candidates, np.ones((1, 8), np.int64), 3
    )
    assert depth < 0.2 and list(top_indices) == [7, 70, 700]


def test_handles_many_blocks_with_ties_and_scores_beyond_double_precision(spark):
    vectors = (
        np.random.default_rng(1).integers(-2, 3, (150, 4)).tolist()
        + [[2, 2, 2, 2]] * 60
    )
    vectors += [[2**30, 2**30, 1, last] for last in range(12)]
    corpus = dict(zip(range(len(vectors), -(10**6), -3), vectors))
    vectors_df = spark.createDataFrame(list(corpus.items()), VECTORS_SCHEMA)
    result = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, block_rows=40
    )
    assert_same_rows(
        result,
        brute_force_top_k(corpus, [vec_id for vec_id in corpus if vec_id % 2 == 0], 5),
    )
    assert "Join" not in physical_plan(result) and "Broadcast" not in physical_plan(
        result
    )


def test_handles_edge_case_vectors(spark):
    corpus = {1: [3, 1], 2: [2], 3: [], 4: [1, 1, 9], 7: [2**61, 0]}
    excluded_rows = [
        (None, [5, 5]),
        (5, None),
        (6, [1, None]),
        (1, [3, 1]),
        (1, [0, 0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*corpus.items(), *excluded_rows], VECTORS_SCHEMA),
        "query_id",
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5, block_rows=2),
        brute_force_top_k(corpus, list(corpus), 5),
    )
    self_match_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 7"), 1, skip_own_id=False
    )
    assert self_match_df.collect() == [(7, 1, 7, 2**63 - 1)]
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_rows = [
        (1000, None),
        (1050, [float("nan")] * 64),
        (1100, [0.0] * 64),
        (1001, [0.5] * 63 + [None]),
    ]
    edge_case_rows += [(1002, [float("inf")] * 64), (1150, [-0.001] * 64)]
    sample_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    embeddings_path = tmp_path / "embeddings.parquet"
    sample_df.union(
        spark.createDataFrame(
            [(*row, None) for row in edge_case_rows], EMBEDDINGS_SCHEMA
        )
    ).write.parquet(str(embeddings_path))
    assert_matches_reference(
        queries.nearest_vectors(spark, str(tmp_path)), "nearest_vectors", str(tmp_path)
    )
