"""Boundary tests for the analytics, using hand-computed expected results."""

from datetime import date

from chalkbook.analytics import (
    body_weight,
    coaching,
    habits,
    progress,
    queries,
    records,
    standings,
    workload,
)
from chalkbook.models.queries import stage_sets
from chalkbook.models.sessions import session_totals
from chalkbook.schemas import EXERCISE_PLAN_SCHEMA
from chalkbook.sources.inputs import read_exercise_plan
from tests.compare import assert_matches_reference, assert_same_rows
from tests.rows import (
    collect_column,
    day,
    make_df,
    lift,
    reading,
    make_readings_df,
    make_sets_df,
)


def test_training_blocks_split_on_gaps_over_fourteen_days(spark):
    blocks = workload.training_blocks(
        make_sets_df(spark, [lift(0), lift(14), lift(29, None)])
    )
    assert_same_rows(
        blocks,
        [
            (1, 1, day(0), day(14), 2, 2, 1200, None),
            (1, 2, day(29), day(29), 1, 1, 0, 15),
        ],
    )


def test_load_ratio_is_null_until_history_spans_four_weeks(spark):
    ratios = workload.workload_ratio(
        make_sets_df(spark, [lift(0, 200), lift(26), lift(27), lift(28, 0)])
    )
    assert collect_column(ratios, "load_ratio", "logged_date") == [None, None, 2.0, 4.0]


def test_plateau_requires_at_least_three_sessions(spark):
    weights = [100, 100, 100, 105, 105, 100, 100, 110, 110, 110, 110]
    sessions = session_totals(
        make_sets_df(
            spark, [lift(offset, weight) for offset, weight in enumerate(weights)]
        )
    )
    runs = progress.plateau_runs(sessions).select(
        "run_no", "first_date", "last_date", "ongoing"
    )
    assert_same_rows(runs, [(1, day(4), day(6), False), (2, day(8), day(10), True)])


def test_month_end_staleness_ignores_later_progress(spark):
    sessions = session_totals(make_sets_df(spark, [lift(20), lift(59, 105)]))
    history = progress.staleness_history(sessions, date(2025, 1, 1), date(2025, 5, 31))
    assert collect_column(history, "longest_days", "month_end") == [8, 38, 30]


def test_rep_max_frontier_excludes_lighter_weight_with_equal_reps(spark):
    pairs = [(100, 5), (100, 8), (90, 8), (80, 12), (80, 12), (120, 0)]
    frontier = records.rep_max_frontier(
        make_sets_df(spark, [lift(0, *pair) for pair in pairs])
    )
    assert_same_rows(
        frontier.select("weight_lbs", "reps", "set_count"), [(100, 8, 1), (80, 12, 2)]
    )


def test_strength_percentiles_tie_on_equal_estimates_from_different_sets(spark):
    lifts = [
        lift(0, "35.35", 10),
        lift(0, "40.4", 5, athlete=2),
        lift(0, 10, 1, athlete=3),
        lift(0, 9, 13, athlete=4),
    ]
    assert collect_column(
        standings.strength_percentiles(make_sets_df(spark, lifts)), "share_below"
    ) == [0, 1 / 3, 1 / 3]


def test_retention_cohorts_include_inactive_months(spark):
    cohorts = habits.retention_cohorts(
        make_sets_df(
            spark, [lift(0), lift(0, athlete=2), lift(61), lift(95, athlete=3)]
        )
    )
    assert collect_column(
        cohorts, "retained_share", "cohort_month", "months_since"
    ) == [1, 0, 0.5, 0, 1]


def test_advice_follows_double_progression(spark):
    add_weight_lifts = [lift(0, 100), lift(1, "102.5", 8), lift(1, "102.5", 9)]
    other_lifts = [
        lift(0, 100, 8, athlete=2),
        lift(0, 100, 6, athlete=3),
        lift(0, 3, 4, athlete=4),
    ]
    advice = coaching.next_load_advice(
        session_totals(make_sets_df(spark, add_weight_lifts + other_lifts))
    )
    assert_same_rows(
        advice.select("athlete_id", "advice", "target_weight_lbs", "target_reps"),
        [
            (1, "add_weight", 105, 5),
            (2, "add_set", 100, 8),
            (3, "add_reps", 100, 7),
            (4, "drop_weight", 0, 5),
        ],
    )


def test_advice_ignores_outlier_weights_and_follows_exercise_plan(spark):
    lifts_with_outlier = [lift(offset) for offset in range(6)] + [lift(6, 1000)]
    planned_lifts = [
        lift(0, 20, 10, exercise="curl"),
        lift(0, 20, 12, exercise="curl", athlete=2),
    ]
    plan = make_df(
        spark,
        EXERCISE_PLAN_SCHEMA,
        [("curl", None, 1, 10, 12), ("row", None, None, None, None)],
    )
    advice = coaching.next_load_advice(
        session_totals(make_sets_df(spark, lifts_with_outlier + planned_lifts)), plan
    )
    assert_same_rows(
        advice.select(
            "last_date", "advice", "target_weight_lbs", "target_reps", "target_sets"
        ),
        [
            (day(5), "add_reps", 100, 7, 1),
            (day(0), "add_reps", 20, 11, 1),
            (day(0), "add_weight", 25, 10, 1),
        ],
    )


def test_advice_matches_reference_query(spark, mixed_dir):
    totals = session_totals(stage_sets(spark, mixed_dir))
    plan = read_exercise_plan(spark, mixed_dir)
    assert_matches_reference(
        coaching.next_load_advice(totals, plan), "double_progression", mixed_dir
    )


def test_advice_on_sample_data_increases_reps_for_add_reps_and_ignores_outliers(
    spark, sample_dir
):
    advice = queries.next_load_advice(spark, sample_dir).collect()
    assert all(
        row.target_reps > row.last_fewest_reps
        for row in advice
        if row.advice == "add_reps"
    )
    assert max(row.target_weight_lbs for row in advice) < 1000


def test_sessions_are_assigned_to_weight_phases_by_date_range(spark):
    readings = [reading(offset, 180 + offset) for offset in range(15)] + [
        reading(offset, 230 - offset) for offset in range(20, 35)
    ]
    phases = body_weight.weight_phases(make_readings_df(spark, readings))
    lifts = [
        lift(0, 100),
        lift(7, 105),
        lift(14, 110),
        lift(17, 115),
        lift(20, 115),
        lift(34, 120),
        lift(35, 125),
    ]
    result = coaching.progress_by_weight_phase(
        session_totals(make_sets_df(spark, lifts)), phases
    )
    expected = [
        (1, 1, day(0), day(14), "gaining", 2, 2, 1.0),
        (1, 2, day(20), day(34), "losing", 2, 1, 0.5),
    ]
    assert_same_rows(result, expected)
