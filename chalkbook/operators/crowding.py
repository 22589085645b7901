"""Skew detection: find groups that are too large for a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, when

from chalkbook.settings import MAX_GROUP_ROWS

MAX_CROWDED_GROUPS = 10_000


class SkewedGroups(NamedTuple):
    """A predicate (``test``) matching the skewed groups, their combined row count and the table's row count."""

    test: Column
    row_count: int
    table_rows: int


def find_skewed_groups(
    rows: DataFrame, group: Sequence[str], counts: DataFrame | None = None
) -> SkewedGroups | None:
    """Count the rows per group and return the skewed groups, or None if there are none.

    A group is skewed if it has more than ``MAX_GROUP_ROWS`` rows and more than ``1 / MAX_CROWDED_GROUPS``
    of all rows. Fewer than ``MAX_CROWDED_GROUPS`` groups can qualify, so the list stays small without
    being truncated. Any other group is no larger than a typical task's share of a large table.

    Pass pre-aggregated ``counts`` to avoid scanning ``rows``. It must contain the group columns and a
    ``count`` column that sums to each group's size.
    """
    key_expr = _group_key_expr(rows, group)
    if counts is None:
        sizes = group_sizes(rows, group)
    else:
        sizes = counts.groupBy(expr(key_expr).alias("name")).agg(
            F.sum("count").alias("count")
        )
    # Compute the total and collect the large groups in one pass. There is at most one per MAX_GROUP_ROWS rows.
    large = collect_list(
        when(
            col("count") > MAX_GROUP_ROWS.of(rows.sparkSession), struct("name", "count")
        )
    )
    table_rows, skewed_groups = (
        sizes.agg(F.sum("count").alias("total"), large.alias("large"))
        .select(
            "total",
            F.filter(
                "large", lambda size: size["count"] * MAX_CROWDED_GROUPS > col("total")
            ),
        )
        .first()
    )
    if not skewed_groups:
        return None
    key_literals = ", ".join(
        f"{row.name}L" for row in skewed_groups if row.name is not None
    )
    predicate = (
        f"{key_expr} IS NOT NULL AND {key_expr} IN ({key_literals})"
        if key_literals
        else "false"
    )
    if any(row.name is None for row in skewed_groups):
        predicate += f" OR {key_expr} IS NULL"
    return SkewedGroups(
        expr(predicate), sum(row["count"] for row in skewed_groups), table_rows
    )


def group_sizes(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each group's key (``name``) and ``count``. While this is cached, ``find_skewed_groups`` needs no scan."""
    return rows.groupBy(expr(_group_key_expr(rows, group)).alias("name")).count()


def _group_key_expr(rows: DataFrame, group: Sequence[str]) -> str:
    # Use a single bigint column directly to allow predicate pushdown. Hash any other key.
    is_single_bigint = rows.select(*group).dtypes == [(group[0], "bigint")]
    return group[0] if is_single_bigint else f"xxhash64({', '.join(group)})"
