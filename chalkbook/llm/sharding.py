"""Shuffle rows uniformly at random into shards of exact sizes.

See Gustedt, "Efficient Sampling of Random Permutations", 2008. The number of rows each block sends to
each target is first sampled from the hypergeometric distribution. Each block is then permuted and split
by those counts, the splits are exchanged, and each target is permuted again. A shard consists of several
targets, so it need not go through a single task. All row-level work uses built-in Spark functions.
"""

import json
import math
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from chalkbook.llm.hypergeometric import sample_communication_matrix
from chalkbook.llm.packing import content_hash, pack_row, unpack_row
from chalkbook.operators.ordered import SortOrder, number_rows


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    block_rows: int = 100_000,
    max_blocks: int = 2048,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and ``slot``, its gapless zero-based position in that shard.

    Shard sizes differ by at most one row, with the remainder going to the first shards. The result is
    deterministic for the same rows and seed, regardless of partitioning. Duplicate rows and null ids each
    get their own slot, text is ignored, and empty input gives empty output. Existing columns with either
    name are overwritten.

    Args:
        docs: Rows with a ``doc_id``, which is scanned twice more for counting. The rows are shuffled twice.
        num_shards: The number of shards.
        seed: Random seed for the permutation.
        block_rows: The approximate number of rows permuted together in one block.
        max_blocks: The maximum number of blocks, beyond which blocks grow instead. Limits the broadcast
            matrix to ``max_blocks * max(max_blocks, num_shards)`` counts.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    total_rows = docs.count()
    targets_per_shard = max(
        min(math.ceil(total_rows / num_shards / block_rows), max_blocks // num_shards),
        1,
    )
    num_blocks = min(num_shards * targets_per_shard, max_blocks)
    target_sizes = [
        _split_evenly(size, targets_per_shard)
        for size in _split_evenly(total_rows, num_shards)
    ]

    def seeded_hash(salt: str, *columns: str) -> Column:
        return xxhash64(lit(seed), lit(salt), *columns)

    rows = pack_row(
        docs,
        block=pmod(seeded_hash("block", "doc_id"), num_blocks).cast("int"),
        draw=seeded_hash("place", "doc_id"),
    )
    block_sizes = dict(rows.groupBy("block").count().collect())
    flat_target_sizes = [size for sizes in target_sizes for size in sizes]
    matrix = sample_communication_matrix(
        [block_sizes.get(block, 0) for block in range(num_blocks)],
        flat_target_sizes,
        seed,
    )

    skewed_blocks = [
        block
        for block, size in block_sizes.items()
        if size > 2 * max(block_rows, total_rows / num_blocks)
    ]
    permuted = _permute_within_blocks(rows, skewed_blocks).join(
        broadcast(_build_split_points(docs.sparkSession, matrix)), "block"
    )
    routed = permuted.select(
        "row",
        "block",
        "place",
        _search_split_points(len(flat_target_sizes)).alias("target"),
    )
    target_window = Window.partitionBy("target").orderBy(
        seeded_hash("slot", "block", "place"), "block", "place"
    )
    slot_offsets = _array_literal(
        [start for sizes in target_sizes for start in _start_offsets(sizes)],
        "array<long>",
    )
    shard_columns = {
        "shard": expr(f"int(target div {targets_per_shard})"),
        "slot": get(slot_offsets, col("target")) + row_number().over(target_window) - 1,
    }
    return unpack_row(routed.withColumns(shard_columns), *shard_columns)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``shuffle_into_shards`` to a new directory, as Parquet partitioned by ``shard``.

    Each file is sorted by slot, and no additional shuffle is needed.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _permute_within_blocks(rows: DataFrame, skewed_blocks: list[int]) -> DataFrame:
    """Add ``place``, each row's position in its block. Blocks skewed by duplicate ids are numbered across many tasks."""

    def number_with_window(
        df: DataFrame, partition_by: list[str], order_by: SortOrder
    ) -> DataFrame:
        return df.withColumn(
            "row_no",
            row_number()
            .over(Window.partitionBy(*partition_by).orderBy(*order_by))
            .cast("long"),
        )

    def permute(
        df: DataFrame, number_fn: Callable[[DataFrame, list[str], SortOrder], DataFrame]
    ) -> DataFrame:
        # Duplicates of a document share the same hash, so they would stay adjacent without unique serial numbers.
        with_serial = number_fn(
            df, ["block"], ["draw", content_hash(rows)]
        ).withColumnRenamed("row_no", "serial")
        return number_fn(with_serial, ["block"], [xxhash64("draw", "serial"), "serial"])

    numbered = permute(
        rows.filter(~col("block").isin(skewed_blocks)), number_with_window
    )
    if skewed_blocks:
        numbered = numbered.unionByName(
            permute(rows.filter(col("block").isin(skewed_blocks)), number_rows)
        )
    return numbered.withColumn("place", col("row_no") - 1)


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _start_offsets(sizes: list[int]) -> list[int]:
    return list(accumulate(sizes[:-1], initial=0))


def _build_split_points(spark: SparkSession, matrix: Iterable[list[int]]) -> DataFrame:
    """Return one row per ``block``, with the start offset of each target's split in ``cuts``."""
    split_points = _array_literal(
        [_start_offsets(row) for row in matrix], "array<array<long>>"
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(split_points).alias("block", "cuts")
    )


def _search_split_points(num_targets: int) -> Column:
    """Find each row's target by binary search for ``place`` in ``cuts``."""

    def advance(index: Column, step: Column) -> Column:
        return when(get("cuts", index + step) <= col("place"), index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << power for power in reversed(range(num_targets.bit_length()))]),
        lit(0),
        advance,
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build a large array as a single constant, since ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
