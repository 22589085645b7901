"""Test the data quality checks and their quarantine tables, and compare name matching against brute force."""

from chalkbook.quality import entries, queries, repair
from chalkbook.schemas import EXERCISE_PLAN_SCHEMA
from chalkbook.settings import MAX_GROUP_ROWS
from chalkbook.sources.tables import TableSpec
from tests import brute_force
from tests.compare import assert_same_rows, query_reference_rows
from tests.rows import (
    collect_column,
    make_df,
    lbs,
    lift,
    read_tables,
    reading,
    make_readings_df,
    make_sets_df,
    write_tables,
)

EXERCISE_COUNTS_SQL = (
    "SELECT exercise, count(*), count(DISTINCT athlete_id) FROM result GROUP BY ALL"
)


def read_quarantine_table(warehouse, table_name, schema):
    return warehouse.table("quarantine", TableSpec(table_name, schema)).read()


def test_failing_rows_are_quarantined_per_failed_test(spark, warehouse, tmp_path):
    lifts = [lift(0, reps=5), lift(0, reps=0, day_type=None), lift(1, reps=7)]
    data_dir = write_tables(
        tmp_path / "data",
        workout_log=lifts,
        weight_log=[reading(), reading(), reading(1, 181)],
    )
    results = queries.model_tests(spark, data_dir, warehouse.root)
    assert collect_column(results.filter("passed"), "test_name") == [
        "set_number_planned",
        "side_listed",
        "weight_valid",
    ]
    failing_sets = read_quarantine_table(
        warehouse, "failing_sets", "test_name string, reps int"
    )
    assert_same_rows(failing_sets, [("day_type_listed", 0), ("reps_valid", 0)])
    assert_same_rows(
        read_quarantine_table(warehouse, "failing_sessions", "total_reps long"),
        [(0,), (5,)],
    )
    assert_same_rows(
        read_quarantine_table(warehouse, "failing_readings", "weight_lbs decimal(5,2)"),
        [(180,), (180,)],
    )


def test_dropped_rows_are_quarantined_with_first_matching_reason(
    spark, warehouse, tmp_path
):
    lifts = [
        lift(None, exercise=None),
        lift(exercise=None, number=None),
        lift(number=None),
        lift(weight=None),
    ]
    data_dir = write_tables(
        tmp_path / "data", workout_log=lifts, weight_log=[reading(0, None), reading()]
    )
    queries.staging_losses(spark, data_dir, warehouse.root)
    reasons = collect_column(
        read_quarantine_table(warehouse, "dropped_workout_log", "reason string"),
        "reason",
    )
    assert reasons == ["no_date", "no_exercise", "no_set_number"]
    assert collect_column(
        read_quarantine_table(warehouse, "dropped_weight_log", "reason string"),
        "reason",
    ) == ["no_weight"]


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    lifts = [lift(0)] * 3 + [
        lift(1, 100),
        lift(1, None),
        lift(2, number=1),
        lift(2, number=2),
    ]
    duplicates = entries.find_duplicate_sets(make_sets_df(spark, lifts)).select(
        "copies", "versions", "surplus_volume_lbs"
    )
    assert_same_rows(duplicates, [(3, 1, 1200), (2, 2, 0)])


def test_outliers_deviate_over_ten_percent_from_median_of_at_least_five_readings(spark):
    readings = [
        reading(0, weight)
        for weight in ("161.99", 162, "179.99", "180.01", 198, "198.01")
    ]
    sparse_readings = [reading(40, weight) for weight in (180, 180, 180, 18)]
    outliers = entries.find_weight_outliers(
        make_readings_df(spark, readings + sparse_readings)
    )
    assert collect_column(outliers, "weight_lbs") == [lbs("161.99"), lbs("198.01")]


def test_exercise_name_matches_equal_brute_force(spark, mixed_dir):
    plan_names = [row[0] for row in read_tables(mixed_dir)["exercise_plan"]]
    expected = []
    for name, *counts in query_reference_rows(
        "stage_sets", mixed_dir, EXERCISE_COUNTS_SQL
    ):
        distance, nearest = min(
            (brute_force.edit_distance(name.replace("_", " "), candidate), candidate)
            for candidate in plan_names
        )
        if name not in plan_names:
            expected.append(
                (
                    name,
                    *counts,
                    *((nearest, distance) if distance <= 2 else (None, None)),
                )
            )
    assert_same_rows(queries.exercise_name_matches(spark, mixed_dir), expected)


def test_exercise_name_clusters_equal_brute_force(spark, mixed_dir):
    counts = {
        name: count
        for name, count, _ in query_reference_rows(
            "stage_sets", mixed_dir, EXERCISE_COUNTS_SQL
        )
    }
    clusters = brute_force.groups(
        counts,
        lambda *pair: brute_force.edit_distance(
            *(name.replace("_", " ") for name in pair)
        )
        <= 1,
    )
    expected = [
        (name, counts[name], max(sorted(cluster), key=counts.get), len(cluster))
        for name, cluster in clusters.items()
    ]
    assert_same_rows(queries.exercise_name_groups(spark, mixed_dir), expected)


def test_repair_normalizes_text_and_deduplicates_but_preserves_ambiguous_rows(spark):
    # The misspellings are synthetic.
    plan = make_df(
        spark,
        EXERCISE_PLAN_SCHEMA,
        [(name, None, None, None, None) for name in ("bench press", "hip")],
    )
    name_variants = [
        lift(0, exercise=name)
        for name in ("bench press", "Bench_Press\t", "bnch  pres s")
    ]
    clean_row = lift(4, exercise="bench press")
    side_variants = [lift(1, side=side) for side in ("L", "both", " ")]
    ambiguous_rows = [
        lift(2, exercise="dip"),
        lift(2, 1000, exercise="dip"),
        lift(3, day_type=None, side="middle"),
    ]
    expected = [
        (
            *lift(0, exercise="bench press"),
            3,
            True,
            ["bench press", "bench_press\t", "bnch  pres s"],
        ),
        (*lift(1, side="left"), 1, True, ["row"]),
        (*lift(1), 2, True, ["row"]),
        *((*row, 1, False, [row[3]]) for row in [clean_row, *ambiguous_rows]),
    ]
    assert_same_rows(
        repair.repair_sets(
            make_sets_df(
                spark, [clean_row, *name_variants, *side_variants, *ambiguous_rows]
            ),
            plan,
        ),
        expected,
    )


def test_repair_distinguishes_typos_from_similar_exercises_by_usage(spark):
    plan_names = (
        "back squat",
        "incline chest press",
        "hip adduction",
        "lateral raise",
        "leg press",
    )
    plan = make_df(
        spark,
        EXERCISE_PLAN_SCHEMA,
        [(name, None, None, None, None) for name in plan_names],
    )
    rows = [
        lift(offset, exercise=name) for offset in range(20) for name in plan_names[:4]
    ]
    similar_names = ("hack squat", "decline chest press", "hip abduction")
    rows += [
        lift(offset, exercise=name, athlete=athlete)
        for offset in range(4)
        for name in similar_names
        for athlete in (1, 2)
    ]
    rows += [
        lift(30, exercise=name, athlete=3)
        for name in ("latera raise", "hack squat", "log press")
    ]
    repaired = repair.repair_sets(make_sets_df(spark, rows), plan)
    assert repaired.filter("respelt").select("exercise", "logged_as").collect() == [
        ("lateral raise", ["latera raise"])
    ]


def test_repair_avoids_post_join_shuffle_and_handles_skewed_and_null_athletes(
    spark, as_if_huge, set_conf, capsys
):
    set_conf(MAX_GROUP_ROWS.name, "10")
    plan = make_df(
        spark, EXERCISE_PLAN_SCHEMA, [("bench press", None, None, None, None)]
    )
    # The misspellings are synthetic.
    spellings = ["bench pres", "bench press", "bench_press"]
    days_by_athlete = {1: 4, 2: 20, None: 4}
    duplicate_rows = [
        lift(0, exercise=name, athlete=athlete)
        for name in spellings
        for athlete in days_by_athlete
    ]
    clean_rows = [
        lift(offset, exercise="bench press", athlete=athlete)
        for athlete in days_by_athlete
        for offset in range(1, days_by_athlete[athlete])
    ]
    repaired = repair.repair_sets(
        make_sets_df(spark, duplicate_rows + clean_rows), plan
    )
    repaired.explain()
    plan_above_join, join_node, _ = capsys.readouterr().out.partition(
        "ShuffledHashJoin"
    )
    assert join_node and "Exchange" not in plan_above_join
    merged_rows = [
        (*lift(0, exercise="bench press", athlete=athlete), 3, True, spellings)
        for athlete in days_by_athlete
    ]
    assert_same_rows(
        repaired,
        merged_rows + [(*row, 1, False, ["bench press"]) for row in clean_rows],
    )
