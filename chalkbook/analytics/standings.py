"""Athlete rankings and weight distributions per exercise. Sets may be heavily skewed by exercise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, unix_date, when

from chalkbook.functions.numbers import cents, pair_sort_key
from chalkbook.operators.ordered import top_n_per_group
from chalkbook.operators.relational import lookup_join
from chalkbook.scratch import materialize

# Divisor in the Epley formula: one-rep maximum = weight * (1 + reps / 30).
_EPLEY_REPS = 30


def exercise_leaderboard(sets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` athletes per exercise by heaviest completed lift, breaking ties by earliest date."""
    weight_date_key = pair_sort_key(cents("weight_lbs"), -unix_date("logged_date"))
    personal_bests = materialize(
        sets.filter("weight_lbs > 0 AND reps > 0")
        .groupBy("exercise", "athlete_id")
        .agg(
            F.max("weight_lbs").alias("best_weight_lbs"),
            max_by("logged_date", weight_date_key).alias("achieved_on"),
        )
    )
    top_athletes = top_n_per_group(
        personal_bests,
        ["exercise"],
        [desc("best_weight_lbs"), "achieved_on", "athlete_id"],
        top_n,
    )
    athlete_counts = personal_bests.groupBy("exercise").agg(
        count("*").alias("athlete_count")
    )
    return top_athletes.join(athlete_counts.hint("merge"), "exercise").select(
        "exercise",
        "place",
        "athlete_id",
        "best_weight_lbs",
        "achieved_on",
        "athlete_count",
    )


def strength_percentiles(sets: DataFrame, max_reps: int = 12) -> DataFrame:
    """Return each athlete's best estimated one-rep maximum per exercise, and the share of athletes below it.

    Estimates are scaled to integers so that ties compare exactly. Shares are computed from a
    histogram of distinct estimates, which stays small regardless of the number of athletes.
    """
    personal_bests = materialize(
        sets.filter((col("weight_lbs") > 0) & col("reps").between(1, max_reps))
        .groupBy("exercise", "athlete_id")
        .agg(F.max(cents("weight_lbs") * (col("reps") + _EPLEY_REPS)).alias("estimate"))
    )
    exercise_window = Window.partitionBy("exercise")
    cumulative_counts = (
        personal_bests.groupBy("exercise", "estimate")
        .count()
        .withColumn(
            "below",
            F.sum("count").over(exercise_window.orderBy("estimate")) - col("count"),
        )
        .withColumn("athlete_count", F.sum("count").over(exercise_window))
    )
    return lookup_join(
        personal_bests, cumulative_counts, ["exercise", "estimate"]
    ).select(
        "exercise",
        "athlete_id",
        (col("estimate") / (100 * _EPLEY_REPS)).alias("one_rep_max_lbs"),
        "athlete_count",
        (col("below") / col("athlete_count")).alias("share_below"),
    )


def lift_quantiles(
    sets: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute the nearest-rank ``percentiles`` of set weight for each exercise."""
    exercise_window = Window.partitionBy("exercise")
    cumulative_counts = _count_sets_by_load(sets).withColumns(
        {
            "sets_up_to": F.sum("sets").over(exercise_window.orderBy("weight_lbs")),
            "set_count": F.sum("sets").over(exercise_window),
        }
    )
    meets_percentile = {
        pct: col("sets_up_to") * 100 >= col("set_count") * pct for pct in percentiles
    }
    return cumulative_counts.groupBy("exercise", "set_count").agg(
        *(
            F.min(when(meets_percentile[pct], col("weight_lbs"))).alias(f"p{pct}_lbs")
            for pct in percentiles
        )
    )


def common_loads(sets: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the (exercise, weight) pairs that make up at least ``min_share`` of all weighted sets."""
    load_counts = _count_sets_by_load(sets)
    total_sets = load_counts.agg(F.sum("sets")).scalar()
    return load_counts.filter(col("sets") >= total_sets * min_share).withColumnRenamed(
        "sets", "estimated_sets"
    )


def _count_sets_by_load(sets: DataFrame) -> DataFrame:
    """Count weighted sets per exercise and weight.

    Weights come in plate increments, so this histogram is as small as a quantile or frequency sketch
    would be. It is also exact, and is merged in parallel rather than in a single task.
    """
    return (
        sets.filter("weight_lbs > 0")
        .groupBy("exercise", "weight_lbs")
        .agg(count("*").alias("sets"))
    )
