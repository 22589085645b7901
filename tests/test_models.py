"""Test the core models against hand-computed expected values."""

from chalkbook.models.progress import last_progress, session_progress
from chalkbook.models.records import personal_records
from chalkbook.models.sessions import planned_sessions, session_totals, workout_sessions
from chalkbook.models.staging import stage_sets
from chalkbook.models.weight import daily_weight
from chalkbook.rules import Rules
from chalkbook.schemas import EXERCISE_PLAN_SCHEMA, WORKOUT_LOG
from tests.compare import assert_same_rows
from tests.rows import (
    collect_column,
    day,
    make_df,
    lbs,
    lift,
    reading,
    make_readings_df,
    make_sets_df,
)


def build_sessions_with_weights(spark, *weights):
    return session_totals(
        make_sets_df(
            spark, [lift(offset, weight) for offset, weight in enumerate(weights)]
        )
    )


def test_staging_trims_only_spaces_and_matches_whole_names(spark):
    names = [
        " Calf Raise ",
        "calf raise\t",
        "single leg calf raise",
        "INCLINE CHEST PRESS",
        "  ",
    ]
    sets = make_sets_df(spark, [lift(exercise=name) for name in names])
    expected = [
        ("calf raise", True, 2),
        ("calf raise\t", False, 2),
        ("single leg calf raise", False, 2),
        ("incline chest press", False, 1),
        ("", False, 2),
    ]
    assert_same_rows(
        sets.select("exercise", "is_unilateral", "expected_sets"), expected
    )


def test_staging_drops_only_rows_with_null_date_exercise_or_set_number(spark):
    rows = [
        lift(None),
        lift(exercise=None),
        lift(number=None),
        lift(0, None, None, day_type=None),
        lift(),
        lift(),
    ]
    assert collect_column(make_sets_df(spark, rows), "set_volume_lbs") == [
        None,
        600,
        600,
    ]


def test_custom_rules_change_session_flags(spark):
    name = "farmer's \\ carry"
    rules = Rules(
        unilateral_exercises=(name,),
        sets_by_exercise={},
        default_sets=1,
        rep_low=10,
        rep_high=20,
    )
    sets = stage_sets(
        make_df(spark, WORKOUT_LOG.schema, [lift(reps=15, exercise=name)]), rules
    )
    (session,) = workout_sessions(sets, rules).collect()
    assert (
        session.is_unilateral
        and session.completed_all_sets
        and session.all_sets_in_rep_range
    )


def test_session_aggregates_ignore_nulls(spark):
    rows = [
        lift(0, 100, 6),
        lift(0, None, 7),
        lift(0, 50, None),
        lift(1, None, None),
        lift(1, None, None),
    ]
    sessions = (
        workout_sessions(make_sets_df(spark, rows)).orderBy("logged_date").collect()
    )
    assert [session[7:] for session in sessions] == [
        (3, 13, 100, 75, 600, True, False),
        (2, None, None, None, None, None, True),
    ]


def test_avg_weight_just_below_rounding_midpoint_rounds_down(spark):
    rows = [lift(weight="0.01")] * 5_000 + [lift(weight=0)] * 5_001
    assert collect_column(
        workout_sessions(make_sets_df(spark, rows)), "avg_weight_lbs"
    ) == [0]


def test_only_non_null_plan_values_override_default_rules(spark):
    plan = make_df(
        spark,
        EXERCISE_PLAN_SCHEMA,
        [("row", None, 1, None, 12), ("Calf Raise", True, 1, 1, 99)],
    )
    sets = make_sets_df(
        spark,
        [lift(0, reps=12), lift(1, reps=4), lift(2, reps=12, exercise="Calf Raise")],
    )
    sessions = planned_sessions(sets, plan).orderBy("logged_date").collect()
    assert [session[5:] for session in sessions] == [
        (True, False, 1, 1, True, True),
        (True, False, 1, 1, True, False),
        (False, False, 2, 1, False, False),
    ]


def test_weight_moving_average_window_counts_readings_not_days(spark):
    trend = daily_weight(
        make_readings_df(spark, [reading(10 * i, 101 + i) for i in range(8)])
    )
    assert collect_column(trend, "weight_7day_avg_lbs") == [
        101,
        101.5,
        102,
        102.5,
        103,
        103.5,
        104,
        105,
    ]


def test_same_day_readings_are_ordered_by_ascending_weight(spark):
    trend = daily_weight(
        make_readings_df(
            spark, [reading(0, "180.01"), reading(0, 180), reading(0, 99, athlete=2)]
        )
    )
    metrics = trend.select("athlete_id", "weight_7day_avg_lbs", "weight_change_lbs")
    assert_same_rows(
        metrics, [(1, 180, None), (1, lbs("180.01"), lbs("0.01")), (2, 99, None)]
    )


def test_records_compare_to_best_session_and_progress_to_previous_session(spark):
    sessions = build_sessions_with_weights(spark, 100, 110, 105, 110)
    records = personal_records(sessions).orderBy("logged_date").collect()
    assert [row.is_weight_pr for row in records] == [True, True, False, False]
    assert [row.weight_pr_increase_lbs for row in records] == [0, 10, -5, 0]
    assert [row.weight_rank for row in records] == [4, 1, 3, 2]
    assert collect_column(
        session_progress(sessions), "made_progress", "logged_date"
    ) == [True, True, False, True]


def test_null_weight_session_ranks_first_and_resets_progress(spark):
    sessions = build_sessions_with_weights(spark, 100, None, 90)
    records = personal_records(sessions).orderBy("logged_date").collect()
    assert [row.is_weight_pr for row in records] == [True, False, False]
    assert [row.weight_pr_increase_lbs for row in records] == [0, None, -10]
    assert [row.weight_rank for row in records] == [2, 1, 3]
    assert collect_column(
        session_progress(sessions), "made_progress", "logged_date"
    ) == [True, False, True]


def test_progress_is_compared_across_day_types_but_not_across_sides(spark):
    sets = make_sets_df(spark, [lift(0), lift(1, day_type="abs"), lift(2, side=" ")])
    result = last_progress(session_totals(sets)).select(
        "side", "day_type", "last_progress_date"
    )
    assert_same_rows(
        result, [(None, "pull", day(0)), (None, "abs", None), ("", "pull", day(2))]
    )
