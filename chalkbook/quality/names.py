"""Fuzzy matching and clustering of exercise names.

Rules and personal records are keyed on the exact name, so a typo splits an exercise's history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from chalkbook.functions.display import display_name
from chalkbook.operators.components import connected_components
from chalkbook.operators.relational import sort_merge_join
from chalkbook.operators.spelling import match_by_edit_distance, single_edit_edges
from chalkbook.scratch import materialize


def match_exercise_names(
    sets: DataFrame, plan: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each logged name missing from the plan, with the closest plan name within ``max_distance``, if any.

    Underscores in logged names are treated as spaces.
    """
    name_counts = sets.groupBy("exercise").agg(
        count("*").alias("set_count"),
        count_distinct("athlete_id").alias("athlete_count"),
    )
    unmatched = materialize(
        sort_merge_join(name_counts, plan, ["exercise"], "anti").withColumn(
            "text", display_name("exercise")
        )
    )
    matches = match_by_edit_distance(
        unmatched.select("text"), plan.select("exercise").toDF("standard"), max_distance
    )
    return sort_merge_join(unmatched, matches, ["text"], "left").select(
        "exercise",
        "set_count",
        "athlete_count",
        col("standard").alias("suggested_exercise"),
        col("distance").alias("edit_distance"),
    )


def cluster_exercise_names(sets: DataFrame) -> DataFrame:
    """Cluster logged names into connected components, linking names that are one edit apart.

    Underscores are treated as spaces. Each cluster is labeled with its most frequent name.
    """
    # A component's root is its minimum node, so negate the count to sort the most frequent name first.
    node = struct((-col("set_count")).alias("rarity"), "exercise")
    names = materialize(
        sets.groupBy("exercise")
        .agg(count("*").alias("set_count"))
        .withColumn("node", node)
    )
    roots = connected_components(
        single_edit_edges(names.select("node", display_name("exercise").alias("text")))
    )
    clustered = sort_merge_join(names, roots, ["node"], "left").select(
        "exercise",
        "set_count",
        coalesce("root.exercise", "exercise").alias("group_name"),
    )
    cluster_sizes = clustered.groupBy("group_name").agg(count("*").alias("group_size"))
    return sort_merge_join(clustered, cluster_sizes, ["group_name"])
