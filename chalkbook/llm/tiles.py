"""Pairwise comparison of the items in each cell of an index, in tiles of bounded size.

An item is a ``resident`` (build side) of the cells that index it and a ``visitor`` (probe side) of the
cells it probes. Within a cell, each visitor is compared with each resident exactly once. To handle
skew, an oversized cell is split into a grid of tiles that are spread across tasks, so no cell is
truncated or has to fit in one task. Pairs exist only in a tile's comparison matrix and are never
materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from chalkbook.operators.components import connected_components
from chalkbook.operators.relational import lookup_join
from chalkbook.scratch import materialize

TILE_ROWS = 1024

Tile = tuple[np.ndarray, np.ndarray]
TileComparator = Callable[
    [pa.RecordBatch, Iterator[Tile]], Iterator[Sequence[np.ndarray]]
]


def compare_in_tiles(
    entries: DataFrame,
    cell_cols: Sequence[str],
    compare: TileComparator,
    output_cols: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply ``compare`` to every tile and return the combined results.

    Args:
        entries: One row per item and cell, with the item's ``node`` id, the ``visitor`` and
            ``resident`` flags, and any columns that ``compare`` needs.
        cell_cols: The columns that identify a cell. They must not contain nulls.
        compare: Takes a batch of entries and its tiles, each a pair of visitor and resident row
            indices, and yields integer arrays of equal length.
        output_cols: The column names for those arrays.
        tile_rows: The approximate maximum number of visitors, and of residents, per tile.
    """
    partition_key = [*cell_cols, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, group_starts in _rebatch_by_group(batches, partition_key):
            if results := list(compare(batch, _iter_tiles(batch, group_starts))):
                yield pa.record_batch(
                    [np.concatenate(parts).astype(np.int64) for parts in zip(*results)],
                    list(output_cols),
                )

    schema = StructType([StructField(name, LongType()) for name in output_cols])
    return (
        _assign_tiles(entries, cell_cols, tile_rows)
        .repartition(*partition_key)
        .sortWithinPartitions(*partition_key)
        .mapInArrow(compare_partition, schema)
    )


def contract_to_stars(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct endpoints of the edges, and the minimum node in each one's component.

    The resulting star graphs have the same connected components as the input, with one row per node.
    """
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    left = endpoints[: len(sources)]
    right = endpoints[len(sources) :]
    parents = np.arange(len(nodes))
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return nodes, nodes[parents]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``: the minimum ``node`` and ``first_id`` in each connected component.

    ``nodes`` has one row per ``node`` and is read several times. ``edges`` has columns ``(node, other)``.
    """
    components = connected_components(edges)
    members = components.unionByName(
        components.select(col("root").alias("node"), "root").distinct()
    )
    with_roots = materialize(
        lookup_join(nodes, members, ["node"], "left", hot_keys=False)
    )
    min_ids = (
        with_roots.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = lookup_join(
        with_roots.withColumn("root", coalesce("root", "node")),
        min_ids,
        ["root"],
        "left",
    )
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))


def _assign_tiles(
    entries: DataFrame, cell_cols: Sequence[str], tile_rows: int
) -> DataFrame:
    """Replicate each visitor across one row of its cell's tile grid, and each resident across one column."""
    grid_sizes = entries.groupBy(*cell_cols).agg(
        ceil(count_if("visitor") / tile_rows).alias("height"),
        ceil(count_if("resident") / tile_rows).alias("width"),
    )
    oversized_cells = materialize(grid_sizes.filter("height > 1 OR width > 1"))
    with_grid_size = (
        lookup_join(entries, oversized_cells, cell_cols, "left")
        .fillna(1, ["height", "width"])
        .filter("height > 0 AND width > 0")
    )

    width = col("width")
    height = col("height")
    tile = col("tile")
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    column_tiles = sequence(column, (height - 1) * width + column, width)
    tiles = (
        when(~col("resident"), row_tiles)
        .when(~col("visitor"), column_tiles)
        .otherwise(array_union(row_tiles, column_tiles))
    )
    roles = {
        "visitor": col("visitor") & (tile - tile % width == row * width),
        "resident": col("resident") & (tile % width == column),
    }
    return (
        with_grid_size.withColumn("tile", explode(tiles))
        .withColumns(roles)
        .drop("height", "width")
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no group spans two batches. Yield each batch with its group start offsets."""
    remainder = None
    for batch in batches:
        if remainder is not None:
            batch = pa.concat_batches([remainder, batch])
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
            for name in key
        ]
        group_starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        if len(group_starts) > 1:
            yield batch.slice(0, group_starts[-1]), group_starts[:-1]
        remainder = batch.slice(group_starts[-1])
    if remainder is not None:
        yield remainder, np.array([0])


def _iter_tiles(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[Tile]:
    is_visitor, is_resident = (
        batch[flag].to_numpy(zero_copy_only=False) for flag in ("visitor", "resident")
    )
    ends = np.append(starts[1:], len(batch))
    has_pairs = (
        (ends - starts > 1)
        & np.logical_or.reduceat(is_visitor, starts)
        & np.logical_or.reduceat(is_resident, starts)
    )
    for start, end in zip(starts[has_pairs], ends[has_pairs]):
        yield start + np.flatnonzero(is_visitor[start:end]), start + np.flatnonzero(
            is_resident[start:end]
        )
