"""Athlete similarity and frequent itemset mining over exercises."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, get, size, sort_array

from chalkbook.operators.neighbours import top_k_by_jaccard
from chalkbook.operators.relational import filter_by_keys
from chalkbook.schemas import DAY_KEY
from chalkbook.scratch import materialize


def similar_athletes(sets: DataFrame, k: int = 5) -> DataFrame:
    """Return each athlete's approximate ``k`` nearest neighbours by exercises logged.

    Uses Jaccard similarity: the number of exercises both have logged divided by the number either has.
    """
    neighbours = top_k_by_jaccard(
        sets.select("athlete_id", "exercise").toDF("id", "item"), k
    )
    return neighbours.withColumnsRenamed(
        {"id": "athlete_id", "other_id": "other_athlete_id"}
    )


def frequent_routines(
    sets: DataFrame, min_support: Fraction = Fraction(1, 100), max_size: int = 4
) -> DataFrame:
    """Find itemsets of two to ``max_size`` exercises that occur on at least ``min_support`` of training days.

    Infrequent exercises cannot be part of a frequent itemset, so they are pruned before building
    each day's transaction. This keeps transactions short even for shared accounts. They are mined
    as single-itemset sequences because PrefixSpan supports a maximum pattern length, whereas
    FP-growth would enumerate every subset of a long routine.
    """
    daily_exercises = materialize(sets.select(*DAY_KEY, "exercise").distinct())
    total_days = daily_exercises.select(*DAY_KEY).distinct().count()
    min_days = max(math.ceil(total_days * min_support), 1)
    frequent_exercises = (
        daily_exercises.groupBy("exercise").count().filter(col("count") >= min_days)
    )
    transactions = materialize(
        filter_by_keys(daily_exercises, frequent_exercises, ["exercise"], hot_keys=True)
        .groupBy(*DAY_KEY)
        .agg(array(collect_list("exercise")).alias("sequence"))
        .select("sequence")
    )
    # PrefixSpan rounds minSupport * count up, so subtract 0.5 to get a threshold of exactly min_days.
    prefix_span = PrefixSpan(
        minSupport=(min_days - 0.5) / max(transactions.count(), min_days),
        maxPatternLength=max_size,
    )
    itemset = sort_array(col("sequence")[0])
    return (
        prefix_span.findFrequentSequentialPatterns(transactions)
        .filter(size(itemset) > 1)
        .select(
            *(get(itemset, i).alias(f"exercise_{i + 1}") for i in range(max_size)),
            col("freq").alias("day_count"),
            (col("freq") / total_days).alias("day_share"),
        )
    )
