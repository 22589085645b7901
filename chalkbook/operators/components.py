"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of iterations
is logarithmic in the length of the longest path, and the number of edges never grows. A node's
neighbours are only aggregated and joined, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from chalkbook.operators.relational import sort_merge_join
from chalkbook.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges ``(node, other)``.

    Root nodes are omitted from the output. Node IDs can be of any orderable type.
    """
    oriented_edges = materialize(
        edges.select(
            greatest("node", "other").alias("high"), least("node", "other").alias("low")
        )
        .filter("high != low")
        .distinct()
    )
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return sort_merge_join(edges, parents, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = sort_merge_join(edges, _min_neighbours(edges), ["high"])
    return edges_with_min.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
