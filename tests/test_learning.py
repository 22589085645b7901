"""Test that the ML models beat their baselines on held-out data and do not leak future data."""

from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit, when

from chalkbook.learning import (
    athletes,
    body_weight,
    day_types,
    lifts,
    queries,
    recommendations,
    typos,
)
from chalkbook.models.queries import stage_sets, stage_weights
from chalkbook.models.sessions import session_totals
from chalkbook.periods import DROPOUT_CUTOFF, TRAINING_CUTOFF
from chalkbook.rules import DEFAULT_RULES
from chalkbook.schemas import EXERCISE_PLAN_SCHEMA
from tests.compare import assert_matches_reference, assert_same_rows
from tests.rows import collect_column, day, make_df, lbs, lift, make_sets_df

# Each case is (query, reference SQL statement for the rows to score, prediction column).
PREDICTION_CASES = [
    (queries.next_session_weight, "later_top_lifts", "predicted_lbs"),
    (queries.progress_chance, "later_progress", "probability"),
    (queries.body_weight_forecast, "later_day_weights", "forecast_lbs"),
    (queries.dropout_risk, "recent_athletes", "risk"),
    (queries.athlete_segments, "athlete_traits", "segment"),
]
TODAY = date(2025, 11, 17)


def override_columns_from_date(df, start_date, **overrides):
    on_or_after_start = col("logged_date") >= start_date
    return df.withColumns(
        {
            name: when(on_or_after_start, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize(("query", "statement", "learned"), PREDICTION_CASES)
def test_predictions_are_finite_for_edge_case_rows(
    spark, mixed_dir, query, statement, learned
):
    result = query(spark, mixed_dir)
    assert_matches_reference(result.drop(learned), statement, mixed_dir)
    assert np.isfinite(collect_column(result, learned)).all()


def test_next_session_weight_beats_last_value_baseline(spark, sample_dir):
    def loss(prediction_col):
        return avg(least((col(prediction_col) - col("actual_lbs")) ** 2, lit(400)))

    predictions = queries.next_session_weight(spark, sample_dir)
    model_loss, baseline_loss = predictions.agg(
        loss("predicted_lbs"), loss("previous_lbs")
    ).first()
    assert model_loss < 0.9 * baseline_loss


def test_progress_chance_beats_constant_baseline(spark, sample_dir):
    pdf = queries.progress_chance(spark, sample_dir).toPandas()
    assert pdf.probability.between(0, 1).all()
    assert (
        (pdf.probability - pdf.made_progress) ** 2
    ).mean() < 0.9 * pdf.made_progress.var()


def test_body_weight_forecast_beats_last_value_baseline(spark, sample_dir):
    pdf = queries.body_weight_forecast(spark, sample_dir).dropna().toPandas()
    model_error, baseline_error = (
        (forecast - pdf.actual_lbs).abs().median()
        for forecast in (pdf.forecast_lbs, pdf.day_weight_lbs)
    )
    assert model_error < 0.9 * baseline_error


def test_dropout_risk_ranks_dropouts_above_retained_athletes(spark, data_root):
    pdf = queries.dropout_risk(spark, str(data_root / "sf0.1")).toPandas()
    dropout_risks = pdf.risk[pdf.dropped_out].to_numpy()
    retained_risks = pdf.risk[~pdf.dropped_out].to_numpy()
    assert pdf.risk.between(0, 1).all()
    assert (dropout_risks[:, None] > retained_risks).mean() > 0.8


def test_five_segments_explain_much_of_the_variance(spark, sample_dir):
    pdf = queries.athlete_segments(spark, sample_dir).toPandas()
    features = pdf.drop(columns=["athlete_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    assert set(pdf.segment) == set(range(5))
    assert (
        (scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2
    ).to_numpy().mean() < 0.55


@pytest.mark.parametrize(("reps", "segments"), [((6, 6, 7), 1), ((6, 6, 20), 2)])
def test_athletes_with_identical_features_share_a_segment_in_small_datasets(
    spark, reps, segments
):
    sets = make_sets_df(
        spark, [lift(reps=count, athlete=athlete) for athlete, count in enumerate(reps)]
    )
    segment_ids = collect_column(
        athletes.athlete_segments(sets), "segment", "athlete_id"
    )
    assert segment_ids[0] == segment_ids[1] and len(set(segment_ids)) == segments


def test_day_type_predictions_are_accurate_on_held_out_sessions(spark, sample_dir):
    result = queries.day_type_fill(spark, sample_dir)
    assert_matches_reference(
        result.drop("predicted_day_type"), "sessions_to_label", sample_dir
    )
    pdf = result.where(col("day_type").isin(DEFAULT_RULES.day_types)).toPandas()
    assert (pdf.day_type == pdf.predicted_day_type).mean() > 0.98


def test_unseen_names_are_classified_by_substrings_with_majority_class_fallback(spark):
    train_rows = [lift(offset) for offset in range(3)] + [
        lift(0, exercise="back squat", day_type="legs")
    ]
    test_rows = [
        lift(9, exercise=name, day_type="abs") for name in ("", "bakc_squat", "row")
    ]
    predictions = day_types.day_type_fill(
        make_sets_df(spark, train_rows + test_rows), day(5)
    )
    assert collect_column(predictions, "predicted_day_type", "exercise") == [
        "pull",
        "legs",
        "pull",
    ]


def test_recommendations_beat_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    plan = spark.read.parquet(f"{data_dir}/exercise_plan.parquet")
    planned_sets = stage_sets(spark, data_dir).join(plan, "exercise")
    first_dates = planned_sets.groupBy("athlete_id", "exercise").agg(
        F.min("logged_date")
    )
    train_pairs, test_pairs = set(), set()
    for athlete, name, first_date in first_dates.collect():
        (train_pairs if first_date <= TRAINING_CUTOFF else test_pairs).add(
            (athlete, name)
        )
    popular_names = [
        name
        for name, _ in Counter(sorted(name for _, name in train_pairs)).most_common()
    ]
    baseline_pairs = [
        pair
        for athlete in {athlete for athlete, _ in train_pairs}
        for pair in [
            (athlete, name)
            for name in popular_names
            if (athlete, name) not in train_pairs
        ][:5]
    ]

    recommended = {
        row[:2]: row.tried_later
        for row in queries.exercise_recommendations(spark, data_dir).collect()
    }
    assert len(recommended) == len(baseline_pairs) and train_pairs.isdisjoint(
        recommended
    )
    assert all(
        tried_later == (pair in test_pairs) for pair, tried_later in recommended.items()
    )
    assert sum(recommended.values()) > 1.25 * len(
        test_pairs.intersection(baseline_pairs)
    )


def test_recommends_only_exercises_seen_in_training_data(spark):
    plan = make_df(
        spark,
        EXERCISE_PLAN_SCHEMA,
        [(name, None, None, None, None) for name in ("curl", "dip", "row")],
    )
    rows = [lift(), lift(exercise="curl"), lift(exercise="unplanned"), lift(athlete=2)]
    rows += [lift(9, exercise="curl", athlete=2), lift(9, exercise="dip", athlete=3)]
    recommended = recommendations.exercise_recommendations(
        make_sets_df(spark, rows), plan, day(5)
    )
    assert recommended.collect() == [(2, "curl", 1, True)]


def test_recommendations_support_large_exercise_plans(spark):
    names = [f"drill {i}" for i in range(5_000)]
    plan = make_df(
        spark, EXERCISE_PLAN_SCHEMA, [(name, None, None, None, None) for name in names]
    )
    rows = [lift(exercise=name) for name in names[3:]] + [
        lift(exercise=name, athlete=2) for name in names[:3]
    ]
    recommended = recommendations.exercise_recommendations(
        make_sets_df(spark, rows), plan, day(5)
    ).collect()
    assert (
        sorted(row.exercise for row in recommended if row.athlete_id == 1) == names[:3]
    )
    assert sorted(
        row.place
        for row in recommended
        if row.athlete_id == 2 and row.exercise in names[3:]
    ) == [1, 2, 3, 4, 5]


def test_lift_predictions_do_not_leak_same_day_or_future_data(spark, mixed_dir):
    def predict(sets):
        weights = lifts.next_session_weight(sets, TRAINING_CUTOFF).drop("actual_lbs")
        probabilities = lifts.progress_chance(
            session_totals(sets), TRAINING_CUTOFF
        ).drop("made_progress")
        return [
            df.where(col("logged_date") <= TODAY) for df in (weights, probabilities)
        ]

    sets = stage_sets(spark, mixed_dir).where(
        "weight_lbs IS NOT NULL AND day_type = 'pull'"
    )
    assert not sets.where(col("logged_date") == TODAY).isEmpty()
    for original, perturbed in zip(
        predict(sets),
        predict(override_columns_from_date(sets, TODAY, weight_lbs=7, reps=1)),
        strict=True,
    ):
        assert_same_rows(original, perturbed)


def test_weight_forecast_and_dropout_risk_do_not_leak_future_data(spark, mixed_dir):
    def forecast_weight(readings):
        forecasts = body_weight.body_weight_forecast(readings, TRAINING_CUTOFF)
        return forecasts.where(col("logged_date") < TODAY).drop("actual_lbs")

    def predict_risk(sets):
        return athletes.dropout_risk(sets, DROPOUT_CUTOFF).drop("dropped_out")

    readings = stage_weights(spark, mixed_dir)
    sets = stage_sets(spark, mixed_dir)
    assert_same_rows(
        forecast_weight(readings),
        forecast_weight(override_columns_from_date(readings, TODAY, weight_lbs=99)),
    )
    assert_same_rows(
        predict_risk(sets),
        predict_risk(sets.where(col("logged_date") <= DROPOUT_CUTOFF)),
    )


def test_flags_injected_typos_but_not_valid_sets(spark):
    # The typos are synthetic, and each is identified by its set number.
    rng = Random(8)
    normal_rows = [
        lift(
            offset,
            50 + 10 * athlete + 5 * (offset // 30),
            rng.randint(4, 9),
            athlete=athlete,
        )
        for athlete in range(8)
        for offset in range(0, 200, 3)
    ]
    edge_case_rows = [
        lift(250, 80),
        lift(3, 0, 20, exercise="push up"),
        lift(3, None, None),
        lift(3, 70, 0),
    ]
    typo_rows = [
        lift(30, 650, number=2),
        lift(33, "6.5", number=3),
        lift(36, 65, 66, number=4),
        lift(39, 65, -6, number=5),
        lift(90 + 365, 70, number=6),
        lift(0, 1200, athlete=99, number=7),
    ]
    scores = typos.mistyped_set_scores(
        make_sets_df(spark, normal_rows + edge_case_rows + typo_rows)
    ).collect()
    assert len(scores) == len(normal_rows + edge_case_rows + typo_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert sorted(
        (row.set_number, row.suspect, row.false_record)
        for row in scores
        if row.score > 0.5
    ) == [
        (2, "weight_lbs", True),
        (3, "weight_lbs", False),
        (4, "reps", False),
        (5, "reps", False),
        (6, "date", False),
        (7, "weight_lbs", True),
    ]


def test_tenfold_weight_is_a_false_record_that_masks_true_records(spark):
    weights = [100, 100, 105, 1050, 105, None, 110, 110]
    scored = typos.mistyped_set_scores(
        make_sets_df(
            spark, [lift(offset, weight) for offset, weight in enumerate(weights)]
        )
    )
    verdicts = typos.false_records(scored).select(
        "logged_date", "trusted_best_lbs", "verdict"
    )
    assert_same_rows(verdicts, [(day(3), 105, "false"), (day(6), 105, "hidden")])


def test_typo_score_is_monotonic_in_outlier_magnitude(spark):
    history_rows = [lift(offset, 50) for offset in range(30)]
    rising_weight_rows = [
        lift(31 + i, weight, number=2)
        for i, weight in enumerate([55, 500, 5000, "9999.99"])
    ]
    rising_reps_rows = [
        lift(40, 50, reps, number=3) for reps in (8, 66, 666, 2**31 - 1)
    ]
    cold_start_rows = [
        lift(0, "9999.99", exercise="new", number=4),
        lift(0, 50, 666, exercise="newer", number=4),
    ]
    scored = typos.mistyped_set_scores(
        make_sets_df(
            spark,
            history_rows + rising_weight_rows + rising_reps_rows + cold_start_rows,
        )
    )
    rows = sorted(scored.collect(), key=lambda row: (row.weight_lbs, row.reps))
    for set_number in (2, 3):
        scores = [row.score for row in rows if row.set_number == set_number]
        assert scores == sorted(scores) and scores[0] < 0.01 and scores[1] > 0.9
    assert [row.suspect for row in rows if row.set_number == 4] == [
        "reps",
        "weight_lbs",
    ]
    false_records = typos.false_records(scored).where("verdict = 'false'")
    assert collect_column(false_records, "logged_lbs") == [
        500,
        5000,
        lbs("9999.99"),
        lbs("9999.99"),
    ]


def test_athlete_profiles_avoid_partial_percentile_aggregation(spark, capsys):
    weights = [100, 100, 100, 200, 400, 0, None]
    profiles = typos._compute_athlete_profiles(
        make_sets_df(
            spark, [lift(offset, weight) for offset, weight in enumerate(weights)]
        )
    )
    assert_same_rows(profiles, [(1, "row", 5, 4.61, (5.3 - 4.61) / 1.35, 7, 1.79, 0.2)])
    profiles.explain()
    assert "partial_percentile" not in capsys.readouterr().out
