"""Fuzzy string matching using equi-joins instead of all-pairs comparison.

Distances are Levenshtein distances: insertions, deletions and substitutions of single code points.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substr,
)

from chalkbook.operators.relational import lookup_join


def match_by_edit_distance(
    texts_df: DataFrame, standards_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the nearest ``standard`` and its ``distance`` for each ``text`` with a match within ``max_distance``.

    Ties are broken by code point order. Each standard is split into ``max_distance + 1`` segments,
    so a matching text must contain at least one segment unchanged. For some such segment, the shift
    in position is at most its 0-based index (Li et al., "Pass-Join", VLDB 2012).
    """
    num_segments = max_distance + 1

    def extract_segment(text_col: str, shift: Column) -> Column:
        start = expr(f"size * segment_no div {num_segments}")
        end = expr(f"size * (segment_no + 1) div {num_segments}")
        return substr(text_col, greatest(start + shift, lit(0)) + 1, end - start)

    index_df = (
        standards_df.withColumn("size", length("standard"))
        .withColumn("segment_no", _explode_range(0, max_distance))
        .withColumn("segment", extract_segment("standard", lit(0)))
    )
    probes_df = (
        texts_df.withColumn(
            "size",
            _explode_range(
                length("text") - max_distance, length("text") + max_distance
            ),
        )
        .withColumn("segment_no", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-col("segment_no"), col("segment_no")))
        .withColumn("segment", extract_segment("text", col("shift")))
    )
    return (
        lookup_join(
            probes_df, index_df, ["size", "segment_no", "segment"], hot_keys=False
        )
        .withColumn("distance", levenshtein("text", "standard"))
        .filter(col("distance") <= max_distance)
        .groupBy("text")
        .agg(F.min(struct("distance", "standard")).alias("nearest"))
        .select("text", "nearest.standard", "nearest.distance")
    )


def single_edit_edges(nodes_df: DataFrame) -> DataFrame:
    """Return edges ``(node, other)`` that connect all nodes whose ``text`` is at most one edit apart.

    Each text is expanded with a wildcard at every position, both replacing a character and inserted
    between characters. Texts that share a pattern are all within one edit of each other, so linking
    each to the group's minimum node gives the same connected components as linking every pair.
    Group size is bounded by the size of the alphabet.
    """
    blocking_key = overlay("text", lit(""), col("place") + 1, col("width"))
    return (
        nodes_df.withColumn("width", _explode_range(0, least(length("text"), lit(1))))
        .withColumn("place", _explode_range(0, length("text") - col("width")))
        .select(
            "node",
            F.min("node")
            .over(Window.partitionBy("place", blocking_key))
            .alias("other"),
        )
        .filter(col("node") != col("other"))
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))
