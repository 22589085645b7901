"""Skew-tolerant row numbering, trailing windows and top-N over ordered groups.

A window sorts each group in a single task. That works for an individual's log, but a shared account can
hold a third of a table. Normal groups therefore use a plain window, while skewed groups are
range-partitioned, with each range offset by the number of preceding rows. Both paths give the same result.

``order`` must break all ties between distinct rows in a group. Duplicate rows get consecutive numbers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from chalkbook.operators.crowding import SkewedGroups, find_skewed_groups
from chalkbook.scratch import materialize, temporary_snapshots
from chalkbook.settings import MAX_GROUP_ROWS

_ROWS_PER_TASK = 5_000_000
# A snapshot of the skewed rows costs one write and two reads. Above this fraction, rescanning the table is cheaper.
_MAX_OVERLAP_FRACTION = 0.2

SortOrder = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder, places: int
) -> DataFrame:
    """Return the first ``places`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= places)


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group. See ``with_lookback_columns``."""
    return with_lookback_columns(
        rows, group, order, places=0, columns=lambda window: {}, counts=counts
    )


def with_global_row_number(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``row_no``, the 1-based row number across all rows. See ``with_lookback_columns``."""
    return number_rows(rows.withColumn("_all", lit(0)), ["_all"], order).drop("_all")


def with_lookback_columns(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    places: int,
    columns: WindowColumns,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_no`` and window columns that depend on at most ``places`` preceding rows in their group.

    ``columns`` takes the ordered window and returns the new columns by name. Group sizes are
    counted first, so ``rows`` should be cheap to recompute: a plain scan or a materialized DataFrame.
    If ``counts`` is given, the sizes are taken from it instead; see ``find_skewed_groups``.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    window_columns = {
        "row_no": F.row_number().over(window).cast("long"),
        **columns(window),
    }
    skew = find_skewed_groups(rows, group, counts)
    if skew is None:
        return rows.withColumns(window_columns)
    # Size tasks by row count. Spark sizes them by bytes, which underestimates highly compressible duplicate rows.
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        skew.row_count // _ROWS_PER_TASK,
    )
    numbered = _row_number_by_range(rows, skew, group, order, num_partitions)
    skewed_result = _apply_window_in_blocks(
        numbered, group, places, columns, num_partitions
    )
    return (
        rows.filter(~skew.test).withColumns(window_columns).unionByName(skewed_result)
    )


def _row_number_by_range(
    rows: DataFrame,
    skew: SkewedGroups,
    group: Sequence[str],
    order: SortOrder,
    num_partitions: int,
) -> DataFrame:
    # Use the input partition ID as a tiebreaker so that long runs of duplicate rows are split too. Unlike
    # a random salt, it is stable across task retries. Range boundaries come from sampling, so the
    # sorted rows are materialized before offsets are computed from them.
    skewed_rows = rows.filter(skew.test).withColumn("_origin", spark_partition_id())
    with temporary_snapshots(rows.sparkSession) as snapshot:
        # Without a snapshot, sampling and the shuffle each scan the whole table, even if few rows are skewed.
        if skew.row_count <= _MAX_OVERLAP_FRACTION * skew.table_rows:
            skewed_rows = snapshot(skewed_rows)
        range_partitioned = materialize(
            skewed_rows.repartitionByRange(num_partitions, *group, *order, "_origin")
            .drop("_origin")
            .sortWithinPartitions(*group, *order)
            .withColumns(
                {
                    "_range": spark_partition_id(),
                    "_serial": monotonically_increasing_id(),
                }
            )
        ).withColumn("_piece", struct(*group, "_range"))

    preceding_ranges_window = (
        Window.partitionBy(*(f"_piece.{name}" for name in group))
        .orderBy("_piece._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_row_count = coalesce(F.sum("size").over(preceding_ranges_window), lit(0))
    offsets = (
        range_partitioned.groupBy("_piece")
        .agg(count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .select(
            "_piece", (preceding_row_count + 1 - col("first_serial")).alias("_offset")
        )
    )
    # Safe to broadcast: there are at most (ranges + skewed groups) offsets, and skewed groups are few by definition.
    return range_partitioned.join(broadcast(offsets), "_piece").select(
        *rows.columns, (col("_serial") + col("_offset")).alias("row_no")
    )


def _apply_window_in_blocks(
    numbered: DataFrame,
    group: Sequence[str],
    places: int,
    columns: WindowColumns,
    num_partitions: int,
) -> DataFrame:
    """Evaluate a window over blocks of rows, overlapping each block with the last ``places`` rows of the previous."""
    new_columns = columns(Window.partitionBy(*group, "_block").orderBy("row_no"))
    if not new_columns:
        return numbered
    block_size = max(MAX_GROUP_ROWS.of(numbered.sparkSession), places)
    primary_block = expr(f"row_no div {block_size}")
    last_overlap_block = expr(f"(row_no + {places}) div {block_size}")
    return (
        numbered.withColumn(
            "_block", explode(sequence(primary_block, last_overlap_block))
        )
        .repartition(num_partitions, *group, "_block")
        .withColumns(new_columns)
        .filter(col("_block") == primary_block)
        .drop("_block")
    )
