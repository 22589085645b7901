"""Exact top-k inner product search, using no-random-access (NRA) aggregation of sorted lists.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", PODS 2001. Each corpus
block is indexed as one sorted list per dimension. The lists are only scanned sequentially, from both
ends, since query weights may be negative. Unread values lie between the two scan positions, which
gives a lower and an upper bound on every score. A query terminates once no other candidate's upper
bound reaches the lower bounds of its top k, and exact scores are computed only for those top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from chalkbook.llm.vectors import to_padded_matrix, is_finite
from chalkbook.operators.ordered import top_n_per_group
from chalkbook.scratch import materialize

# The fraction of each list that has been scanned at each check of the stopping condition.
_SCAN_DEPTHS = (1 / 8, 1 / 2, 7 / 8, 31 / 32, 1)
# Approximate number of (query, candidate) pairs whose bounds are held in memory at once.
_BOUNDS_PER_BATCH = 2**19

_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)`` as a long, or null if ``x`` is null or it does not fit."""

    def quantize_value(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_value)


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` best matches per query.

    Both tables have an integer ``vec_id`` and an ``embedding`` of integers. Ties go to the smaller id.
    Each pair of a query block and a corpus block is searched separately, so neither table is
    broadcast and memory is bounded by ``block_rows``.

    Rows with a null id, a null vector or a null component are skipped. Shorter vectors are
    zero-padded, and scores are clamped to the range of a long. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored, and the result is empty if either table is
    empty.
    """
    corpus, queries = materialize(_clean_vectors(corpus)), materialize(
        _clean_vectors(queries)
    )
    num_corpus_blocks, num_query_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (corpus, queries)
    )
    spark = corpus.sparkSession
    # By default Spark would size partitions by bytes, but the work is the product of two block sizes.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_corpus_blocks
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        block_ids = {
            block_col: pmod(xxhash64("vec_id"), num_blocks).cast("int"),
            other_block_col: explode(sequence(lit(0), lit(num_other_blocks - 1))),
        }
        partition_key = ["query_block", "corpus_block"]
        return (
            df.withColumns(block_ids)
            .repartition(num_partitions, *partition_key)
            .groupBy(*partition_key)
        )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        block_hits = list(
            _search_block(query_block, corpus_block.sort_by("vec_id"), k, skip_own_id)
        )
        return pa.table(
            list(np.hstack([np.empty((len(_HIT_COLUMNS), 0), np.int64), *block_hits])),
            names=_HIT_COLUMNS,
        )

    hits = (
        group_by_block_pair(
            queries, "query_block", num_query_blocks, "corpus_block", num_corpus_blocks
        )
        .cogroup(
            group_by_block_pair(
                corpus,
                "corpus_block",
                num_corpus_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search, ", ".join(f"{name} long" for name in _HIT_COLUMNS))
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def iter_top_candidates(
    candidates: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Yield ``(depth, query rows, candidate rows)`` as queries terminate; ``depth`` is the fraction scanned.

    Each query gets its top ``k`` candidates, with ties going to the earlier row. Extra candidates are
    returned only when scores are too large for floating-point bounds to separate them.
    """
    num_candidates, num_dims = candidates.shape
    k = min(k, num_candidates)
    sort_order = np.argsort(candidates, axis=0)
    sorted_lists = np.take_along_axis(candidates, sort_order, axis=0).astype(np.float64)
    weights = queries.astype(np.float64)
    rounding_error = (
        (np.abs(weights) @ np.abs(sorted_lists[[0, -1]]).max(axis=0) + 1)
        * (num_dims + 4)
        * 2.0**-50
    )
    # Always less than 1, so it only affects the order of equal scores.
    tie_breaker = np.arange(num_candidates) / num_candidates

    known_values = np.zeros((num_candidates, num_dims))
    unread = np.ones((num_candidates, num_dims), bool)
    active_queries = np.arange(len(queries))
    scan_start = 0
    for depth in _SCAN_DEPTHS:
        scan_end = math.ceil(depth * num_candidates / 2)
        for scan_range in (
            slice(scan_start, scan_end),
            slice(num_candidates - scan_end, num_candidates - scan_start),
        ):
            np.put_along_axis(
                known_values, sort_order[scan_range], sorted_lists[scan_range], axis=0
            )
            np.put_along_axis(unread, sort_order[scan_range], False, axis=0)
        scan_start = scan_end
        low = sorted_lists[scan_end - 1]
        high = sorted_lists[num_candidates - scan_end]
        midpoint = np.where(unread, (high + low) / 2, known_values)
        radius = unread * ((high - low) / 2)

        still_active = []
        for batch in np.array_split(
            active_queries,
            math.ceil(len(active_queries) * num_candidates / _BOUNDS_PER_BATCH),
        ):
            estimate = weights[batch] @ midpoint.T - tie_breaker
            error_bound = np.abs(weights[batch]) @ radius.T
            lower = estimate - error_bound
            upper = estimate + error_bound
            lower.partition(num_candidates - k, axis=1)
            qualifies = (
                upper >= (lower[:, num_candidates - k] - rounding_error[batch])[:, None]
            )
            is_done = (np.count_nonzero(qualifies, axis=1) <= k) | (depth == 1)
            done_indices, candidate_rows = np.nonzero(qualifies[is_done])
            yield depth, batch[is_done][done_indices], candidate_rows
            still_active.append(batch[~is_done])
        active_queries = np.concatenate(still_active)
        if not len(active_queries):
            return


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    if not len(queries) or not len(corpus):
        return
    query_ids = queries["vec_id"].to_numpy()
    corpus_ids = corpus["vec_id"].to_numpy()
    candidates = to_padded_matrix(corpus["embedding"], width=1)
    weights = to_padded_matrix(queries["embedding"], candidates.shape[1])[
        :, : candidates.shape[1]
    ]
    for _, query_rows, candidate_rows in iter_top_candidates(
        candidates, weights, k + skip_own_id
    ):
        done_queries, starts = np.unique(query_rows, return_index=True)
        for query, top_rows in zip(done_queries, np.split(candidate_rows, starts[1:])):
            rows = (
                top_rows[corpus_ids[top_rows] != query_ids[query]]
                if skip_own_id
                else top_rows
            )
            scores = _exact_scores(candidates[rows], weights[query])
            # Sort descending with bitwise NOT, because negation overflows on the minimum long.
            best = np.argsort(~scores, kind="stable")[:k]
            yield np.array(
                [
                    np.full(len(best), query_ids[query]),
                    corpus_ids[rows[best]],
                    scores[best],
                ]
            )


def _exact_scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if (np.abs(vectors.astype(float)) @ np.abs(weights.astype(float)) < 2.0**62).all():
        return vectors @ weights
    return np.clip(
        vectors.astype(object) @ weights.astype(object), -(2**63), 2**63 - 1
    ).astype(np.int64)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    return (
        df.filter(col("vec_id").isNotNull() & is_finite(vector.cast("array<double>")))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector.cast("array<long>")).alias("embedding"))
    )
