"""Near-duplicate embedding detection: lattice LSH generates candidate pairs, and cosine similarity verifies them."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from chalkbook.llm.lattice import LatticeHash
from chalkbook.llm.tiles import (
    TILE_ROWS,
    Tile,
    compare_in_tiles,
    contract_to_stars,
    with_component_ids,
)
from chalkbook.llm.vectors import to_padded_matrix, is_finite
from chalkbook.operators.relational import lookup_join
from chalkbook.scratch import materialize

# Approximate number of blocks decoded per batch. Each block is compared with every lattice root.
_BLOCKS_PER_BATCH = 8192

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CELL_KEY = ["label", "dimensions", "table_no", "cell"]


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for every row of ``embeddings``.

    Two rows are linked when the search finds that they have the same ``label``, the same dimensions and
    a double-precision cosine similarity of at least ``threshold``. Pairs below the threshold are never
    linked. A pair exactly at the threshold is found with probability ``recall``, and closer pairs with
    higher probability. Identical vectors are always linked and are deduplicated before the search.
    ``n_links`` counts the directly linked rows, and ``component_id`` is the minimum ``vec_id`` in the
    connected component.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate rows are preserved and linked to each other. Rows with a null id are
    linked like any other. Other columns are ignored, and empty input produces empty output.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite(vector)
        & exists(vector, lambda value: value != 0)
    )
    digests = {
        name: when(is_valid, xxhash64(lit(name), "label", vector))
        for name in _DIGEST_COLUMNS
    }
    hashed_df = embeddings.select("vec_id", "label", "embedding").withColumns(digests)
    nodes_df = materialize(
        hashed_df.filter(is_valid)
        .groupBy(*_DIGEST_COLUMNS, "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size(vector)}
        )
    )
    max_group_size = (
        nodes_df.groupBy("label", "dimensions").count().agg(F.max("count")).first()[0]
        or 0
    )
    lattice = LatticeHash.tuned(threshold, recall, max_group_size, seed)

    verify = partial(_verify_candidates, lattice=lattice, threshold=threshold)
    entries_df = _build_index_entries(nodes_df, lattice)
    edges_df = materialize(
        compare_in_tiles(
            entries_df, _CELL_KEY, verify, ["node", "other", "links"], tile_rows
        )
    )
    components_df = with_component_ids(
        nodes_df.select(*_DIGEST_COLUMNS, "node", "first_id", "copies"), edges_df
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats_df = lookup_join(
        components_df, link_counts_df, ["node"], "left", hot_keys=False
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    linked_df = materialize(
        node_stats_df.select(
            *_DIGEST_COLUMNS, n_links.alias("n_links"), "component_id"
        ).filter("n_links > 0")
    )
    return lookup_join(
        hashed_df.select("vec_id", *_DIGEST_COLUMNS), linked_df, _DIGEST_COLUMNS, "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _build_index_entries(nodes_df: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Explode each vector into one query (``visitor``) row per probed cell, indexing (``resident``) its home cells."""
    chunk_size = max(_BLOCKS_PER_BATCH // (lattice.tables * lattice.blocks), 1)

    @arrow_udf("array<long>")
    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                cells = lattice.cells(
                    _normalize_vectors(batch.slice(start, chunk_size))
                )
                yield pa.ListArray.from_arrays(
                    np.arange(0, cells.size + 1, cells[0].size, np.int32), cells.ravel()
                )

    passthrough_columns = ["label", "dimensions", "node", "copies", "embedding"]
    return nodes_df.select(
        *passthrough_columns,
        posexplode_outer(compute_cells("embedding")).alias("probe", "cell"),
    ).select(
        *passthrough_columns,
        "cell",
        expr(f"probe div {lattice.cells_per_table}").alias("table_no"),
        lit(True).alias("visitor"),
        (col("probe") % lattice.cells_per_table == 0).alias("resident"),
    )


def _verify_candidates(
    batch: pa.RecordBatch, tiles: Iterator[Tile], lattice: LatticeHash, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's linked nodes, with each node's minimum connected node and count of newly linked rows."""
    nodes, copies, tables = (
        batch[name].to_numpy() for name in ("node", "copies", "table_no")
    )
    unit_vectors = _normalize_vectors(batch["embedding"])
    for query_rows, index_rows in tiles:
        is_match = (
            unit_vectors[query_rows] @ unit_vectors[index_rows].T >= threshold
        ) & (query_rows[:, None] != index_rows)
        if not is_match.any():
            continue
        query_mask = is_match.any(axis=1)
        index_mask = is_match.any(axis=0)
        query_rows = query_rows[query_mask]
        index_rows = index_rows[index_mask]
        is_match = is_match[query_mask][:, index_mask]
        query_cells = lattice.cells(unit_vectors[query_rows])
        index_cells = lattice.cells(unit_vectors[index_rows])

        # A pair can collide in several tables and in either vector's home cell. Count only its first collision.
        table = tables[query_rows[0]]
        for earlier_table in range(table):
            is_match &= ~_probe_mask(query_cells, index_cells, earlier_table)
            is_match &= ~_probe_mask(index_cells, query_cells, earlier_table).T
        is_match &= (nodes[query_rows, None] < nodes[index_rows]) | ~_probe_mask(
            index_cells, query_cells, table
        ).T

        rows, columns = np.nonzero(is_match)
        left = query_rows[rows]
        right = index_rows[columns]
        linked_nodes, min_nodes = contract_to_stars(nodes[left], nodes[right])
        endpoints = np.concatenate([left, right])
        neighbours = np.concatenate([right, left])
        yield linked_nodes, min_nodes, np.bincount(
            np.searchsorted(linked_nodes, nodes[endpoints]), copies[neighbours]
        )


def _probe_mask(
    query_cells: np.ndarray, index_cells: np.ndarray, table: int
) -> np.ndarray:
    """Return whether each query vector (rows) probes the home cell of each indexed vector (columns) in a table."""
    return (query_cells[:, table].T[:, :, None] == index_cells[:, table, 0]).any(axis=0)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_padded_matrix(vectors).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
