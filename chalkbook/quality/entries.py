"""Detect likely data entry errors in sets and body-weight readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from chalkbook.functions.dates import month_start
from chalkbook.functions.numbers import cents, total_volume
from chalkbook.operators.relational import lookup_join
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import SESSION_KEY
from chalkbook.scratch import materialize


def find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return set numbers logged more than once in a session.

    ``versions`` counts distinct (weight, reps) pairs: one means exact duplicates, more means conflicting
    entries. ``surplus_volume_lbs`` is the volume that dropping the exact duplicates would remove.
    """
    return (
        sets.groupBy(*SESSION_KEY, "set_number", "weight_lbs", "reps")
        .count()
        .withColumn("surplus", col("weight_lbs") * col("reps") * (col("count") - 1))
        .groupBy(*SESSION_KEY, "set_number")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            total_volume("surplus").alias("surplus_volume_lbs"),
        )
        .filter("copies > 1")
    )


def audit_side_rules(sets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count, per exercise, the sets and athletes whose logged side contradicts the unilateral flag."""
    has_side = coalesce(col("side").isin(*rules.sides), lit(False))
    return (
        sets.groupBy("exercise", "is_unilateral", "athlete_id")
        .agg(
            count("*").alias("set_count"),
            count_if(has_side).alias("sided_sets"),
            count_if(has_side != col("is_unilateral")).alias("disagreeing"),
        )
        .groupBy("exercise", "is_unilateral")
        .agg(
            F.sum("set_count").alias("set_count"),
            F.sum("sided_sets").alias("sided_sets"),
            F.sum("disagreeing").alias("disagreeing_sets"),
            count_if(col("disagreeing") > 0).alias("disagreeing_athletes"),
        )
    )


def find_weight_outliers(
    readings: DataFrame, min_readings: int = 5, tolerance_pct: int = 10
) -> DataFrame:
    """Return readings that deviate from the athlete's monthly median by more than ``tolerance_pct`` percent.

    Months with fewer than ``min_readings`` are skipped. ``median`` pre-aggregates to a count per
    distinct weight, which keeps its buffer small for large groups. Using hundredths of a pound
    keeps the result exact.
    """
    readings_with_month = readings.withColumns(
        {"month": month_start("logged_date"), "cents": cents("weight_lbs")}
    )
    monthly_stats = materialize(
        readings_with_month.groupBy("athlete_id", "month")
        .agg(count("*").alias("month_readings"), F.median("cents").alias("median"))
        .filter(col("month_readings") >= min_readings)
    )
    median = col("median")
    return (
        lookup_join(readings_with_month, monthly_stats, ["athlete_id", "month"])
        .filter(F.abs(col("cents") - median) * 100 > F.abs(median) * tolerance_pct)
        .select(
            *readings.columns,
            "month_readings",
            (median / 100).cast("decimal(6,3)").alias("month_median_lbs")
        )
    )
