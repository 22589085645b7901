"""Programme adherence, retention and active-athlete metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from chalkbook.functions.dates import (
    count_weekdays,
    from_month_index,
    to_month_index,
    month_start,
)
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import DAY_KEY

# 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def monthly_compliance(sessions: DataFrame) -> DataFrame:
    """Count sessions per athlete and month by set-count and rep-range compliance."""
    extra_sets = col("sets_completed") - col("expected_sets")
    is_complete = col("completed_all_sets")
    is_in_range = col("all_sets_in_rep_range")
    return sessions.groupBy(
        "athlete_id", month_start("logged_date").alias("month_start")
    ).agg(
        count("*").alias("session_count"),
        count_if(extra_sets < 0).alias("short_sessions"),
        count_if(is_complete).alias("complete_sessions"),
        count_if(extra_sets > 0).alias("extra_sessions"),
        count_if(is_in_range.isNull()).alias("unrated_sessions"),
        count_if(is_in_range).alias("in_range_sessions"),
        (count_if(is_complete & is_in_range) / count("*")).alias("on_target_share"),
    )


def split_adherence(sets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count planned, completed, missed and off-plan training days per athlete and day type.

    Planned days are counted from the athlete's first logged date to their last.
    """

    def build_adherence_struct(index: int, day_type: str) -> Column:
        counts = _schedule_adherence_aggs(
            col(f"trained_{index}"), rules.weekly_split[day_type]
        )
        return struct(lit(day_type).alias("day_type"), *counts)

    day_types = list(enumerate(rules.day_types))
    return (
        sets.groupBy(*DAY_KEY)
        .agg(
            *(
                bool_or(col("day_type") == name).alias(f"trained_{index}")
                for index, name in day_types
            )
        )
        .groupBy("athlete_id")
        .agg(
            array(
                *(build_adherence_struct(index, name) for index, name in day_types)
            ).alias("day_types")
        )
        .select("athlete_id", inline("day_types"))
    )


def calf_schedule(sets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the ``split_adherence`` counts for calf exercises, which have no day type of their own."""
    is_calf_exercise = lit(False)
    for keyword in rules.calf_words:
        is_calf_exercise |= col("exercise").contains(keyword)
    return (
        sets.groupBy(*DAY_KEY)
        .agg(bool_or(is_calf_exercise).alias("trained"))
        .groupBy("athlete_id")
        .agg(*_schedule_adherence_aggs(col("trained"), rules.calf_weekdays))
    )


def retention_cohorts(sets: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each athlete's first training month."""
    latest_month = sets.agg(to_month_index(F.max("logged_date"))).scalar()
    cohort_activity = (
        sets.select("athlete_id", to_month_index("logged_date").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("athlete_id")))
        .groupBy("cohort", "month")
        .count()
    )
    # Fill gaps by exploding each active month over the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    fill_end_month = coalesce(col("next_month") - 1, latest_month)
    active_count = when(col("covered") == col("month"), col("count")).otherwise(0)
    return (
        cohort_activity.withColumn("cohort_size", first("count").over(cohort_window))
        .withColumn("next_month", lead("month").over(cohort_window))
        .withColumn("covered", sequence("month", fill_end_month))
        .withColumn("covered", explode("covered"))
        .select(
            from_month_index(col("cohort")).alias("cohort_month"),
            (col("covered") - col("cohort")).alias("months_since"),
            "cohort_size",
            active_count.alias("active_athletes"),
            (active_count / col("cohort_size")).alias("retained_share"),
        )
    )


def active_athletes(
    sets: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct athletes per training date over trailing windows of ``window_sizes`` days.

    Builds one HyperLogLog sketch per date, then unions the sketches within each window.
    """
    daily_sketches = sets.groupBy("logged_date").agg(
        count("*").alias("set_count"),
        hll_sketch_agg("athlete_id", _SKETCH_PRECISION).alias("sketch"),
    )
    day_offset = col("age")
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < window_days, col("sketch")))
        ).alias(f"athletes_{window_days}d")
        for window_days in window_sizes
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
        )
        .groupBy(date_add("logged_date", day_offset).alias("logged_date"))
        .agg(
            F.max(when(day_offset == 0, col("set_count"))).alias("set_count"),
            *estimates,
        )
        .filter("set_count IS NOT NULL")
    )


def _schedule_adherence_aggs(trained: Column, weekdays: Sequence[int]) -> list[Column]:
    """Build aggregates that compare an athlete's ``trained`` dates with the scheduled ``weekdays``."""
    is_scheduled = F.weekday("logged_date").isin([int(weekday) for weekday in weekdays])
    planned_days = count_weekdays(F.min("logged_date"), F.max("logged_date"), weekdays)
    completed_days = count_if(trained & is_scheduled)
    return [
        planned_days.alias("planned_days"),
        completed_days.alias("kept_days"),
        (planned_days - completed_days).alias("missed_days"),
        count_if(trained & ~is_scheduled).alias("off_plan_days"),
    ]
