"""Null-safe and skew-aware joins, unions, and repartitioning of small scans.

The joins choose their own strategy. Spark estimates table size from file sizes, and the logs
compress so well that it would try to broadcast a table of a million sets.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from chalkbook.operators.crowding import find_skewed_groups
from chalkbook.settings import MAX_BROADCAST_BYTES

# Size of a row of two longs, as calculated by ``measure_size_bytes``.
_BITMAP_ROW_BYTES = 24


def sort_merge_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large DataFrames with a null-safe sort-merge join (inner, left, semi or anti).

    Each side gets its own shuffle, even directly after an aggregation on the same keys. Adaptive
    query execution needs this plan shape to split a skewed partition.
    """
    return _null_safe_join(left, right.hint("merge"), join_keys, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``df`` many-to-one to a flat ``lookup_df``, with the same semantics as ``sort_merge_join``.

    The lookup table is measured and broadcast if it fits within ``MAX_BROADCAST_BYTES``. Otherwise
    only its rows for skewed keys are broadcast, so that no hot key lands in a single task, and the
    remaining keys are shuffled. Both sides may be read more than once. Pass ``hot_keys=False`` to skip
    skew detection when no key can have many rows. A semi join prefilters rows that cannot match.
    """
    if measure_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES.of(lookup_df.sparkSession):
        return _null_safe_join(df, broadcast(lookup_df), join_keys, how)
    skew = find_skewed_groups(df, join_keys) if hot_keys else None
    if how == "semi":
        df = _prefilter_by_bitmap(df, lookup_df, join_keys)
    if skew is None:
        return sort_merge_join(df, lookup_df, join_keys, how)
    skewed_df = _null_safe_join(
        df.filter(skew.test), broadcast(lookup_df.filter(skew.test)), join_keys, how
    )
    return sort_merge_join(
        df.filter(~skew.test), lookup_df, join_keys, how
    ).unionByName(skewed_df)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    *,
    hot_keys: bool = False,
) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``. If there are few keys, ``df`` is not shuffled."""
    return lookup_join(
        df, keys_df.select(*join_keys).distinct(), join_keys, "semi", hot_keys=hot_keys
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame with a flat schema and return the in-memory size of its rows in bytes."""
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([str(8 + 8 * len(df.columns)), *string_sizes])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with too few partitions across all cores, ahead of expensive per-row work.

    A scan with enough partitions to keep the cluster busy is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _prefilter_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in ``lookup_df``, using a broadcast hash bitmap with no false negatives."""
    num_words = MAX_BROADCAST_BYTES.of(lookup_df.sparkSession) // _BITMAP_ROW_BYTES
    # Equal values of different types have different hashes.
    if (
        num_words < 1
        or df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes
    ):
        return df
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {num_words})")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_bit_set, "semi")


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
