"""Athlete-level models: dropout prediction and segmentation."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lit,
    log1p,
    pmod,
)

from chalkbook.functions.dates import week_start
from chalkbook.learning.linear import fit_logistic_regression
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import DAY_KEY
from chalkbook.scratch import materialize


def dropout_risk(sets: DataFrame, cutoff: date, period_days: int = 28) -> DataFrame:
    """Predict the probability that each athlete active in the period ending on ``cutoff`` is inactive in the next.

    Dates are bucketed into periods counted back from the cutoff. Each earlier active period is a
    training example, because its label is known by the cutoff. ``dropped_out`` is the actual outcome.
    """
    period_window = Window.partitionBy("athlete_id").orderBy("period")

    def count_active_days(periods_earlier: int) -> Column:
        frame = period_window.rangeBetween(periods_earlier, periods_earlier)
        return coalesce(F.sum("recent_days").over(frame), lit(0))

    days_before_cutoff = datediff(lit(cutoff), "logged_date")
    periods = materialize(
        sets.select(*DAY_KEY)
        .distinct()
        .withColumns(
            {
                "period": floor(days_before_cutoff / period_days),
                "days_to_end": pmod(days_before_cutoff, period_days),
            }
        )
        .groupBy("athlete_id", "period")
        .agg(
            count("*").alias("recent_days"),
            F.min("days_to_end").alias("idle_days"),
            count_if(col("days_to_end") < period_days / 2).alias("late_days"),
            F.max(days_before_cutoff).alias("oldest"),
        )
        .withColumns(
            {
                "earlier_days": count_active_days(1),
                "dropped_out": count_active_days(-1) == 0,
                "tenure_days": F.max("oldest").over(Window.partitionBy("athlete_id"))
                - col("period") * period_days,
            }
        )
    )
    count_cols = (
        "idle_days",
        "recent_days",
        "late_days",
        "earlier_days",
        "tenure_days",
    )
    features = {
        **{f"log_{name}": log1p(name) for name in count_cols},
        "idle_days": col("idle_days"),
        "visits_missed": col("idle_days") * col("recent_days") / period_days,
    }
    risk = fit_logistic_regression(
        periods.filter("period > 0"), features, col("dropped_out")
    )
    return periods.filter("period = 0").select(
        "athlete_id", "recent_days", "idle_days", "dropped_out", risk.alias("risk")
    )


def athlete_segments(
    sets: DataFrame, num_segments: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute four workout features per athlete and assign a ``segment`` by k-means clustering on them."""
    set_count = F.sum("set_count")
    features = {
        "days_per_week": count("*") / count_distinct(week_start("logged_date")),
        "sets_per_day": set_count / count("*"),
        "in_range_share": F.sum("in_range") / set_count,
        "bodyweight_share": F.sum("bodyweight") / set_count,
    }
    athletes = materialize(
        sets.groupBy(*DAY_KEY)
        .agg(
            count("*").alias("set_count"),
            count_if(col("reps").between(rules.rep_low, rules.rep_high)).alias(
                "in_range"
            ),
            count_if(col("weight_lbs") == 0).alias("bodyweight"),
        )
        .groupBy("athlete_id")
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )
    # K-means fails if it finds fewer than k initial centers. Cap k at the number of distinct feature
    # vectors, and run enough initialization steps that a few outliers cannot exhaust them.
    num_clusters = len(athletes.select(*features).distinct().take(num_segments))
    if num_clusters < 2:
        return athletes.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, initSteps=2 * num_clusters, seed=1, predictionCol="segment"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(athletes)
        .transform(athletes)
        .select(*athletes.columns, "segment")
    )
