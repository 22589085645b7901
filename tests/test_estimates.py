"""Tests that approximate analytics stay within their error bounds."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from chalkbook.analytics import community, queries
from tests import brute_force
from tests.compare import query_reference_rows
from tests.rows import collect_column, lift, make_sets_df


def grouped(df, key="athlete_id"):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row[key]].append(row)
    return groups


def test_active_athlete_estimates_are_within_five_percent(spark, sample_dir):
    athletes_sql = "SELECT logged_date, list(athlete_id) FROM result GROUP BY ALL"
    athletes_by_date = dict(
        query_reference_rows("stage_sets", sample_dir, athletes_sql)
    )
    estimates = queries.approx_active_athletes(spark, sample_dir).collect()
    assert {row.logged_date: row.set_count for row in estimates} == {
        logged_date: len(ids) for logged_date, ids in athletes_by_date.items()
    }
    for row in estimates:
        for window_days in (1, 7, 28):
            exact_count = len(
                set().union(
                    *(
                        athletes_by_date.get(row.logged_date - timedelta(offset), ())
                        for offset in range(window_days)
                    )
                )
            )
            assert row[f"athletes_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_lift_quantiles_match_nearest_rank_percentiles(spark, mixed_dir):
    sorted_weights_sql = "SELECT exercise, list(weight_lbs ORDER BY weight_lbs) FROM result WHERE weight_lbs > 0 GROUP BY ALL"
    expected = {
        name: (
            len(weights),
            *(
                weights[(len(weights) * percent - 1) // 100]
                for percent in (10, 25, 50, 75, 90)
            ),
        )
        for name, weights in query_reference_rows(
            "stage_sets", mixed_dir, sorted_weights_sql
        )
    }
    assert {
        row.exercise: row[1:]
        for row in queries.approx_lift_quantiles(spark, mixed_dir).collect()
    } == expected


def test_common_loads_include_frequent_and_exclude_rare_loads(spark, mixed_dir):
    load_counts_sql = "SELECT exercise, weight_lbs, count(*) FROM result WHERE weight_lbs > 0 GROUP BY ALL"
    counts = query_reference_rows("stage_sets", mixed_dir, load_counts_sql)
    total = sum(count for *_, count in counts)
    required, allowed = (
        {row for row in counts if row[2] >= share * total} for share in (0.002, 0.001)
    )
    assert (
        required
        <= set(queries.approx_common_loads(spark, mixed_dir).collect())
        <= allowed
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_similar_athletes_have_exact_scores_and_are_near_optimal(
    spark, data_root, scale
):
    sample_dir = str(data_root / scale)
    exercise_lists = query_reference_rows(
        "stage_sets",
        sample_dir,
        "SELECT athlete_id, list(exercise) FROM result GROUP BY ALL",
    )
    exercises_by_athlete = {athlete: set(names) for athlete, names in exercise_lists}
    neighbours = grouped(queries.similar_athletes(spark, sample_dir).orderBy("place"))
    actual_total = optimal_total = 0
    for athlete, exercises in exercises_by_athlete.items():
        similarity = {
            other: brute_force.jaccard(exercises, names)
            for other, names in exercises_by_athlete.items()
            if other != athlete
        }
        ranked = sorted(
            (-similarity[row.other_athlete_id], row.other_athlete_id)
            for row in neighbours[athlete]
        )
        expected = [
            (athlete, other, rank, -score)
            for rank, (score, other) in enumerate(ranked[:5], start=1)
        ]
        assert neighbours[athlete] == expected
        actual_total += sum(row.similarity for row in neighbours[athlete])
        optimal_total += sum(sorted(similarity.values())[-5:])
    assert actual_total >= 0.95 * optimal_total


def test_weight_phases_cover_all_points_with_minimum_segmentation_cost(
    spark, mixed_dir
):
    medians_sql = "SELECT athlete_id, logged_date, median(weight_lbs::DOUBLE) FROM result GROUP BY ALL ORDER BY ALL"
    points_by_athlete = defaultdict(list)
    for athlete, logged_date, weight in query_reference_rows(
        "stage_weights", mixed_dir, medians_sql
    ):
        points_by_athlete[athlete].append((logged_date.toordinal(), weight))
    phases = grouped(queries.weight_phases(spark, mixed_dir).orderBy("phase_no"))
    assert phases.keys() == points_by_athlete.keys()

    for athlete, points in points_by_athlete.items():
        boundaries = np.cumsum([0, *(phase.point_count for phase in phases[athlete])])
        segments = [points[start:end] for start, end in pairwise(boundaries)]
        assert boundaries[-1] == len(points) and min(map(len, segments)) >= min(
            14, len(points)
        )
        cost = sum(
            brute_force.residual_sum_of_squares(segment) + 20 for segment in segments
        )
        assert cost == pytest.approx(brute_force.min_segmentation_cost(points, 14, 20))
        for phase, segment in zip(phases[athlete], segments, strict=True):
            days, weights = np.array(segment).T
            slope = (
                pytest.approx(7 * np.polyfit(days - days[0], weights, 1)[0], abs=1e-7)
                if len(segment) > 1
                else None
            )
            assert (phase.first_date.toordinal(), phase.last_date.toordinal()) == (
                days[0],
                days[-1],
            )
            assert phase.lbs_per_week == slope


@pytest.mark.parametrize(("other_days", "day_counts"), [(693, [7]), (694, [])])
def test_frequent_routines_one_percent_min_support_is_inclusive(
    spark, other_days, day_counts
):
    lifts = [
        lift(offset, exercise=name)
        for offset in range(7)
        for name in ("row", "curl", "curl")
    ]
    lifts += [
        lift(offset, exercise=f"drill {offset}", athlete=2)
        for offset in range(other_days)
    ]
    assert (
        collect_column(
            community.frequent_routines(make_sets_df(spark, lifts)), "day_count"
        )
        == day_counts
    )


def test_frequent_routines_limit_itemsets_to_four_exercises(spark):
    lifts = [
        lift(offset, exercise=f"drill {number}")
        for offset in range(3)
        for number in range(32)
    ]
    assert (
        community.frequent_routines(make_sets_df(spark, lifts)).count()
        == 496 + 4_960 + 35_960
    )
