"""Regression tests for the physical plan properties that let the queries scale."""

import re

import pytest

from chalkbook.catalog import discover_queries
from chalkbook.models.marts import RECORD_MART, build_record_mart
from chalkbook.models.sessions import session_totals
from chalkbook.plans import export, load
from chalkbook.quality.files import diff_uploads
from chalkbook.schemas import WORKOUT_LOG
from tests.compare import assert_same_rows
from tests.rows import day, lift, reading, make_readings_df, make_sets_df

QUERIES = discover_queries()

EXPECTED_SHUFFLE_COUNTS = {
    "stage_sets": 0,
    "set_log_search": 0,
    "session_totals": 1,
    "weight_endpoints": 1,
    "planned_sessions": 1,
    "session_progress": 2,
    "metric_series": 2,
    "current_records": 2,
    "volume_records": 2,
    "rep_max_frontier": 2,
    "plateau_runs": 2,
    "calendar_weight_avg": 2,
    "smoothed_weight": 2,
    "workload_ratio": 2,
    "training_blocks": 2,
    "split_adherence": 2,
    "calf_schedule": 2,
    "approx_active_athletes": 2,
    "approx_lift_quantiles": 2,
    "staleness_history": 3,
    "weekly_digest": 3,
    "bodyweight_volume": 3,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_has_expected_shuffle_count_and_preaggregates_in_jvm(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count(" Exchange ") == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert shuffles == 0 or "HashAggregate" in plan.rpartition(" Exchange ")[2]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("approx_lift_quantiles")
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(weight_lbs,0", plan)
    assert (
        "ReadSchema: struct<date:date,exercise:string,set_number:int,weight_lbs:decimal(6,2)>"
        in plan
    )


def test_leaderboard_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("exercise_leaderboard")
    )


def test_csv_text_is_split_once_in_jvm(plan_of):
    plan = plan_of("csv_scan")
    assert plan.count("regexp_extract_all(workout_csv") == 1
    assert "Python" not in plan and "weight_csv" not in plan


def test_summary_scans_each_log_once(plan_of):
    plan = plan_of("summary_stats")
    assert (plan.count("workout_log.parquet"), plan.count("weight_log.parquet")) == (
        1,
        1,
    )


def test_record_mart_reuses_window_sort_for_storage_order(spark, capsys):
    records = build_record_mart(
        session_totals(make_sets_df(spark, [lift(0), lift(1, 105)]))
    )
    records.sortWithinPartitions(*RECORD_MART.order).explain()
    assert capsys.readouterr().out.count(" Sort [") == 2


def test_joins_do_not_shuffle_csv_text(spark, sample_dir, as_if_huge, capsys):
    uploads = spark.read.parquet(f"{sample_dir}/log_uploads.parquet")
    with load.parsed_uploads(uploads, [WORKOUT_LOG]) as parsed_lines:
        latest_files = load.latest_loaded_files(
            load.compute_file_outcomes(parsed_lines), WORKOUT_LOG
        )
        loaded_df = load.select_file_rows(
            parsed_lines[WORKOUT_LOG], latest_files, WORKOUT_LOG
        )
        for df in (loaded_df, diff_uploads(uploads, WORKOUT_LOG)):
            df.explain("formatted")
            plan = capsys.readouterr().out
            shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
            assert (
                "SortMergeJoin" in plan
                and shuffle_inputs
                and not any("_csv" in columns for columns in shuffle_inputs)
            )


def test_exported_reports_reuse_materialized_session_comparison(spark, capsys):
    sets = make_sets_df(
        spark, [lift(0), lift(1, 105), lift(2, 105, 3), lift(2, 105, 3, number=2)]
    )
    reports = export.build_reports_from_logs(
        sets, make_readings_df(spark, [reading()]), day(9)
    )
    assert_same_rows(
        reports["progress"].select("total_sessions", "days_since_progress"), [(3, 7)]
    )
    assert_same_rows(
        reports["stats"].select("total_sessions", "total_volume", "most_stale_days"),
        [(3, 1860, 8)],
    )
    for name in ("progress", "stats"):
        reports[name].explain()
        assert "lag(" not in capsys.readouterr().out
