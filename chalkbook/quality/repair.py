"""Repair data entry errors that have an unambiguous correction."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    length,
    map_from_entries,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    trim,
    try_element_at,
    when,
)

from chalkbook.operators.crowding import find_skewed_groups
from chalkbook.operators.relational import lookup_join
from chalkbook.operators.spelling import match_by_edit_distance
from chalkbook.schemas import SESSION_KEY, WORKOUT_LOG
from chalkbook.scratch import materialize

# Minimum name length per edit, so that short names like "dip" are not corrected to "hip".
_CHARACTERS_PER_EDIT = 5
# Maximum ratio of days logged under a misspelling to days logged under the standard name.
_RARE_NAME_MAX_RATIO = 0.5
# A name is treated as intentional if an athlete logs it on at least this many days, unless that is
# at most this fraction of the days on which they log the standard name.
_ESTABLISHED_NAME_MIN_DAYS = 3
_ESTABLISHED_NAME_MIN_RATIO = 0.1

_DEDUP_KEY = (*SESSION_KEY, "set_number", "weight_lbs", "reps")


def repair_sets(sets: DataFrame, plan: DataFrame, max_distance: int = 2) -> DataFrame:
    """Normalize text columns and deduplicate the sets, returning them in the raw log format.

    Underscores and repeated whitespace collapse to one space, misspelled exercises get the plan's
    name, and abbreviated sides are expanded. Weights, reps and dates are never modified.
    ``logged_lines`` counts the source rows merged into each row, ``respelt`` flags whether any of them
    changed, and ``logged_as`` lists their original exercise names.
    """
    misspellings = _find_misspellings(_normalize_text(sets), plan, max_distance)
    is_null_or_skewed = col("athlete_id").isNull()
    if skewed_groups := find_skewed_groups(sets, ["athlete_id"]):
        is_null_or_skewed |= skewed_groups.test
    return (
        _repair_by_athlete(
            sets.filter(~is_null_or_skewed), misspellings.filter(~is_null_or_skewed)
        )
        .unionByName(
            _repair_by_line(
                sets.filter(is_null_or_skewed), misspellings.filter(is_null_or_skewed)
            )
        )
        .withColumnRenamed("logged_date", "date")
    )


def _repair_by_athlete(sets: DataFrame, misspellings: DataFrame) -> DataFrame:
    """Repair sets for non-skewed athletes, reusing one shuffle for both the join and the deduplication.

    Uses a window because nearly every row is unique: an aggregation would serialize a set of names
    per row while barely reducing the data.
    """
    correction_map = map_from_entries(
        collect_list(struct("exercise", "standard"))
    ).alias("slips")
    joined = sets.join(
        misspellings.groupBy("athlete_id").agg(correction_map).hint("shuffle_hash"),
        "athlete_id",
        "left",
    )
    dedup_window = Window.partitionBy(*_DEDUP_KEY).orderBy("athlete_id")
    full_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _apply_spelling_corrections(
            _normalize_text(joined), try_element_at("slips", "exercise")
        )
        .select(
            *_DEDUP_KEY,
            *_dedup_aggregates(lambda agg: agg.over(full_window)),
            row_number().over(dedup_window).alias("copy_no"),
        )
        .filter("copy_no = 1")
        .drop("copy_no")
    )


def _repair_by_line(sets: DataFrame, misspellings: DataFrame) -> DataFrame:
    """Repair sets with a skewed or null athlete ID. Partial aggregation merges duplicates before the shuffle."""
    joined = lookup_join(
        _normalize_text(sets), misspellings, ["athlete_id", "exercise"], "left"
    )
    return (
        _apply_spelling_corrections(joined, col("standard"))
        .groupBy(*_DEDUP_KEY)
        .agg(*_dedup_aggregates(lambda agg: agg))
    )


def _normalize_text(sets: DataFrame) -> DataFrame:
    return sets.withColumn("as_logged", struct(*WORKOUT_LOG.text_limits)).withColumns(
        {
            name: trim(regexp_replace(name, r"[_\h\v]+", " "))
            for name in WORKOUT_LOG.text_limits
        }
    )


def _apply_spelling_corrections(
    normalized: DataFrame, standard_name: Column
) -> DataFrame:
    side = col("side")
    expanded_side = (
        when(side == "l", "left")
        .when(side == "r", "right")
        .when(~side.isin("", "both"), side)
    )
    corrected = normalized.withColumns(
        {"exercise": coalesce(standard_name, "exercise"), "side": expanded_side}
    )
    return corrected.withColumn(
        "respelt", struct(*WORKOUT_LOG.text_limits) != col("as_logged")
    )


def _dedup_aggregates(wrap_agg: Callable[[Column], Column]) -> list[Column]:
    """Return the aggregates for a group of duplicates. ``wrap_agg`` adapts each to a window or a ``groupBy``."""
    return [
        wrap_agg(count("*")).alias("logged_lines"),
        wrap_agg(bool_or("respelt")).alias("respelt"),
        sort_array(wrap_agg(collect_set("as_logged.exercise"))).alias("logged_as"),
    ]


def _find_misspellings(
    sets: DataFrame, plan: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``standard`` name for each ``exercise`` that an athlete has misspelled.

    Edit distance alone gives false positives, such as "hack squat" for "back squat". A misspelling must
    also be rare relative to the standard name, not be in regular use by the athlete, and not substitute
    the first letter.
    """
    athlete_usage = materialize(
        sets.groupBy("athlete_id", "exercise").agg(
            count_distinct("logged_date").alias("days")
        )
    )
    total_usage = materialize(
        athlete_usage.groupBy("exercise").agg(F.sum("days").alias("days"))
    )
    logged_names = total_usage.selectExpr("exercise AS text")
    standard_names = plan.selectExpr("exercise AS standard")
    candidates = materialize(
        match_by_edit_distance(logged_names, standard_names, max_distance)
        .filter(col("distance").between(1, length("text") / _CHARACTERS_PER_EDIT))
        .filter(
            "contains(left(text, 2), left(standard, 1)) OR contains(left(standard, 2), left(text, 1))"
        )
        .selectExpr("text AS exercise", "standard")
    )
    rare_candidates = materialize(
        lookup_join(
            lookup_join(total_usage, candidates, ["exercise"]),
            total_usage.toDF("standard", "standard_days"),
            ["standard"],
        )
        .filter(col("days") <= _RARE_NAME_MAX_RATIO * col("standard_days"))
        .select("exercise", "standard")
    )
    standard_usage = athlete_usage.toDF("athlete_id", "standard", "standard_days")
    return materialize(
        lookup_join(
            lookup_join(athlete_usage, rare_candidates, ["exercise"]),
            standard_usage,
            ["athlete_id", "standard"],
            "left",
        )
        .filter(
            (col("days") < _ESTABLISHED_NAME_MIN_DAYS)
            | (col("days") <= _ESTABLISHED_NAME_MIN_RATIO * col("standard_days"))
        )
        .select("athlete_id", "exercise", "standard")
    )
