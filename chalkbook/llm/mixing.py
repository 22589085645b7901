"""Mix sources to target weights using systematic sampling.

Each document in a source gets a consecutive interval whose length is its expected number of copies, and
all intervals are shifted by one random offset. A document is sampled once per integer in its interval,
so the copy count of each document, and of the source as a whole, is the expected value rounded up or
down. Documents are sorted by size, which also keeps the sampled word count close to the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from chalkbook.llm.packing import content_hash, pack_row, unpack_row
from chalkbook.operators.crowding import find_skewed_groups
from chalkbook.operators.ordered import with_global_row_number, number_rows
from chalkbook.operators.relational import lookup_join
from chalkbook.scratch import materialize

BLOCK_ROWS = 4096

# Decimal sums are exact, so the result does not depend on the order in which tasks finish.
_COPIES_TYPE = "decimal(18,12)"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    cycle_index = ((col("row_no") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(value) for value in cycle]), cycle_index)
    return with_global_row_number(sources, [asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    ``share`` of the total size is allocated to the sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed among the other sources.

    A null source is treated as its own source. A source with no positive weight, or with size 0, gets
    target 0 and no copies. Null text has size 0. Duplicate rows and null ids are sampled like any other
    row, and empty input gives empty output. The result is deterministic for the same rows and seed,
    regardless of partitioning. Existing columns with any of the four names are overwritten.

    Args:
        docs: Rows with ``doc_id`` and ``source``. They are scanned twice and shuffled once; those two
            columns are scanned twice more for counting.
        weights: Rows of ``source`` and ``weight``. Multiple weights for one source are summed.
        size: The per-row size that targets are measured in. Defaults to the word count of ``text``.
        share: The size of the mix, as a multiple of the size of ``docs``.
        max_copies: The maximum number of copies of a document.
        seed: Random seed for the offsets and for breaking ties between documents of equal size.
        block_rows: Approximate rows per block. Each source is hashed by id into blocks, and each block
            is summed in one task.
    """
    sampled = _sample_copies(docs, weights, size, share, max_copies, seed, block_rows)
    return unpack_row(sampled, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once for every copy that ``plan_mix`` assigns to it."""
    sampled = _sample_copies(docs, weights, size, share, max_copies, seed, block_rows)
    return unpack_row(
        sampled.withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
    )


def _sample_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    share: float,
    max_copies: int,
    seed: int,
    block_rows: int,
) -> DataFrame:
    size = word_count(col("text")) if size is None else coalesce(size, lit(0))
    rows = pack_row(
        docs, source=col("source"), size=size, draw=xxhash64(lit(seed), "doc_id")
    )
    block_counts = materialize(
        docs.groupBy("source").agg(ceil(count("*") / block_rows).alias("blocks"))
    )
    rows = _with_blocks(lookup_join(rows, block_counts, ["source"]))
    blocks = materialize(
        rows.groupBy("source", "block").agg(
            count("*").alias("rows"), F.sum("size").alias("size")
        )
    )

    source_sizes = blocks.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(source_sizes, weights, share, max_copies)
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES_TYPE
    )
    blocks = lookup_join(
        blocks, sources.withColumn("expected", expected_copies), ["source"]
    )
    max_blocks = block_counts.agg(F.max("blocks")).first()[0] or 0
    blocks = _with_start_offsets(
        blocks.withColumn("length", col("expected") * col("rows")),
        max_blocks,
        block_rows,
    )
    blocks = materialize(
        blocks.select("source", "block", "source_size", "target", "expected", "start")
    )

    offset = (
        pmod(xxhash64(lit(seed), lit("offset"), "source"), 10**9) / 10**9
    ).cast(_COPIES_TYPE)
    block_window = Window.partitionBy("source", "block").orderBy(
        "size", "draw", content_hash(rows)
    )
    running_total = F.sum("expected").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = offset + col("start") + _narrow_decimal(running_total)
    copies = floor(end) - floor(end - col("expected"))
    return lookup_join(rows, blocks, ["source", "block"], hot_keys=False).withColumn(
        "copies", copies.cast("int")
    )


def _with_blocks(rows: DataFrame) -> DataFrame:
    """Add each row's ``block``, spreading blocks skewed by duplicate ids round-robin over the source's blocks."""
    rows = rows.withColumn("block", pmod("draw", "blocks"))
    skew = find_skewed_groups(rows, ["source", "block"])
    if skew is None:
        return rows
    numbered = number_rows(
        rows.filter(skew.test), ["source", "block"], ["draw", content_hash(rows)]
    )
    rebalanced = numbered.withColumn("block", pmod("row_no", "blocks")).drop("row_no")
    return rows.filter(~skew.test).unionByName(rebalanced)


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the target per unit of weight until no more sources hit their cap."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum(col("weight").cast("double")).alias("weight"))
    )
    sources = materialize(
        lookup_join(
            source_sizes,
            materialize(positive_weights),
            ["source"],
            "left",
            hot_keys=False,
        ).fillna(0, "weight")
    )
    weight = col("weight")
    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_size - capped_size) / uncapped_weight)
            <= level
        ):
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = next_level


def _with_start_offsets(blocks: DataFrame, max_blocks: int, fan_out: int) -> DataFrame:
    """Add ``start``, the total ``length`` of the source's preceding blocks. No window exceeds ``fan_out`` rows."""
    blocks = blocks.withColumns(
        {
            "parent": expr(f"block div {fan_out}"),
            "length": _narrow_decimal(col("length")),
        }
    )
    parent_window = Window.partitionBy("source", "parent").orderBy("block")
    blocks = blocks.withColumn(
        "start", _narrow_decimal(F.sum("length").over(parent_window)) - col("length")
    )
    if max_blocks <= fan_out:
        return blocks
    parents = blocks.groupBy("source", col("parent").alias("block")).agg(
        F.sum("length").alias("length")
    )
    parents = _with_start_offsets(parents, -(-max_blocks // fan_out), fan_out)
    parent_offsets = materialize(
        parents.selectExpr("source", "block AS parent", "start AS earlier")
    )
    joined = lookup_join(blocks, parent_offsets, ["source", "parent"], hot_keys=False)
    return joined.withColumn("start", _narrow_decimal(col("start") + col("earlier")))


def _narrow_decimal(copies: Column) -> Column:
    """Reduce the decimal precision so that two such sums can be added without rounding."""
    return copies.cast("decimal(28,12)")
