"""Collaborative filtering recommendations for planned exercises.

Latent factors for athletes and exercises are fitted by alternating least squares on implicit feedback (Hu,
Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", ICDM 2008). Both factor
matrices stay distributed, so there is no limit on plan size.
"""

from datetime import date

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, inline, lit, log

from chalkbook.operators.ordered import with_global_row_number, top_n_per_group
from chalkbook.operators.relational import (
    sort_merge_join,
    lookup_join,
    filter_by_keys,
    union_all,
)
from chalkbook.scratch import materialize

_USER_ITEM_KEY = ["athlete_id", "exercise"]
_PAIRS_PER_BLOCK = 2_000_000


def exercise_recommendations(
    sets: DataFrame,
    plan: DataFrame,
    cutoff: date,
    top_n: int = 5,
    num_factors: int = 8,
    reg_param: float = 0.3,
) -> DataFrame:
    """Return each athlete's ``top_n`` planned exercises among those only other athletes had logged by ``cutoff``.

    ``tried_later`` indicates whether the athlete logged the exercise after the cutoff.
    """
    interactions = sets.groupBy(*_USER_ITEM_KEY).agg(
        (F.min("logged_date") <= cutoff).alias("tried")
    )
    interactions = materialize(
        filter_by_keys(interactions, plan, ["exercise"], hot_keys=True)
    )
    train_df = interactions.filter("tried")
    user_index, item_index = (
        _assign_indices(train_df, key_col, index_col)
        for key_col, index_col in zip(_USER_ITEM_KEY, ("user", "item"), strict=True)
    )
    ratings = lookup_join(
        lookup_join(train_df, user_index, ["athlete_id"]), item_index, ["exercise"]
    ).withColumn("rating", lit(1.0))

    scored = ratings.select("user", "item", "rating")
    if pair_count := train_df.count():
        num_blocks = 1 + pair_count // _PAIRS_PER_BLOCK
        als = ALS(
            rank=num_factors, regParam=reg_param, implicitPrefs=True, maxIter=8, seed=0
        ).setNumBlocks(num_blocks)
        scored = _top_candidates(als.fit(scored), scored, top_n)

    candidates = lookup_join(
        lookup_join(scored, user_index, ["user"], hot_keys=False), item_index, ["item"]
    )
    untried = sort_merge_join(candidates, interactions, _USER_ITEM_KEY, "left").filter(
        "tried IS NOT TRUE"
    )
    ranked = top_n_per_group(
        untried, ["athlete_id"], [desc("rating"), "exercise"], top_n
    )
    return ranked.select(
        *_USER_ITEM_KEY, "place", col("tried").isNotNull().alias("tried_later")
    )


def _assign_indices(df: DataFrame, key_col: str, index_col: str) -> DataFrame:
    numbered = with_global_row_number(
        materialize(df.select(key_col).distinct()), [key_col]
    )
    return materialize(
        numbered.select(key_col, col("row_no").cast("int").alias(index_col))
    )


def _top_candidates(model: ALSModel, ratings: DataFrame, top_n: int) -> DataFrame:
    """Return enough candidates per athlete to leave ``top_n`` after filtering out exercises already tried.

    Athletes are bucketed by candidate count, so one with a long history does not inflate the count for everyone.
    """
    candidate_count = F.pow(8, floor(log(8.0, count("*") + top_n)) + 1).cast("int")
    user_counts = materialize(
        ratings.groupBy("user").agg(candidate_count.alias("length"))
    )
    distinct_counts = [
        row.length for row in user_counts.select("length").distinct().collect()
    ]
    recommendations = union_all(
        model.recommendForUserSubset(
            user_counts.filter(col("length") == num_items), num_items
        )
        for num_items in distinct_counts
    )
    return recommendations.select("user", inline("recommendations"))
