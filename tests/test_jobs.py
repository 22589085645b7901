"""Tests for the warehouse jobs: stored output, failure recovery and rerun behaviour."""

import gzip
import json
import logging
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from chalkbook.models.marts import RECORD_MART, SESSION_MART, WEIGHT_MART
from chalkbook.operators import crowding
from chalkbook.plans import build, export, history, load, merge, queries, reconcile
from chalkbook.reports.listings import set_log
from chalkbook.schemas import LOGS, UPLOADS_SCHEMA, WEIGHT_LOG, WORKOUT_LOG
from chalkbook.sources.exports import latest_export_path
from chalkbook.sources.inputs import sql_relation
from chalkbook.sources.warehouse import Warehouse
from tests.compare import assert_matches_reference, assert_same_rows, sorted_rows
from tests.odd_rows import make_edge_case_tables
from tests.rows import (
    collect_column,
    day,
    make_entry,
    make_df,
    lift,
    make_timestamp,
    reading,
    make_readings_df,
    make_sets_df,
    make_upload,
    make_weight_csv,
    make_workout_csv,
    write_tables,
)
from tests.stops import Stopped, stopping_before_commit

MARTS = (WEIGHT_MART, SESSION_MART, RECORD_MART)


def contents(warehouse):
    tables = [*map(warehouse.raw, LOGS), *map(warehouse.mart, MARTS)]
    return {table.spec.name: sorted_rows(table.read()) for table in tables}


def test_load_keeps_latest_loadable_file_per_athlete(spark, warehouse, caplog):
    uploads = [
        make_upload(1, make_workout_csv(1), make_weight_csv(101)),
        make_upload(2, make_workout_csv(2, 2), make_weight_csv("heavy")),
        make_upload(3, make_workout_csv("many"), make_weight_csv(103)),
        make_upload(4, make_workout_csv(4), make_weight_csv(104), minutes=0),
        make_upload(5, make_workout_csv(5), make_weight_csv(105), athlete=2, minutes=9),
        make_upload(6, "", None, athlete=2, minutes=9),
    ]
    with caplog.at_level(logging.INFO, "chalkbook"):
        outcomes = load.load_uploads(warehouse, make_df(spark, UPLOADS_SCHEMA, uploads))
    not_loaded = outcomes.filter("status != 'loaded'").select(
        "upload_id", "table_name", "status"
    )
    assert sorted_rows(not_loaded) == [
        (2, "weight_log", "failed"),
        (3, "weight_log", "skipped"),
        (3, "workout_log", "failed"),
        (6, "weight_log", "failed"),
    ]
    assert collect_column(warehouse.raw(WORKOUT_LOG).read(), "reps") == [2, 2]
    assert collect_column(warehouse.raw(WEIGHT_LOG).read(), "weight_lbs") == [101, 105]
    assert "Loaded 2 rows into weight_log and rejected 2 files" in caplog.messages


def test_load_preserves_existing_rows_for_athletes_with_rejected_files(
    spark, warehouse
):
    for log, make_row in ((WORKOUT_LOG, lift), (WEIGHT_LOG, reading)):
        warehouse.raw(log).replace(
            make_df(
                spark, log.schema, [make_row(athlete=athlete) for athlete in (1, 2, 3)]
            )
        )
    uploads = [
        make_upload(1, make_workout_csv("many"), make_weight_csv(101)),
        make_upload(2, make_workout_csv(9), None, athlete=2),
    ]
    load.load_uploads(warehouse, make_df(spark, UPLOADS_SCHEMA, uploads))
    assert_same_rows(
        warehouse.raw(WORKOUT_LOG).read().select("athlete_id", "reps"), [(1, 6), (2, 9)]
    )
    assert_same_rows(
        warehouse.raw(WEIGHT_LOG).read().select("athlete_id", "weight_lbs"),
        [(1, 180), (2, 180)],
    )


def test_crashed_refresh_preserves_tables_and_completes_on_rerun(spark, warehouse):
    build.full_refresh(
        warehouse,
        make_df(
            spark,
            UPLOADS_SCHEMA,
            [make_upload(1, make_workout_csv(5), make_weight_csv(180))],
        ),
    )
    new_uploads = make_df(
        spark,
        UPLOADS_SCHEMA,
        [make_upload(2, make_workout_csv(6, 7), make_weight_csv(181))],
    )
    with stopping_before_commit("workout_log"), pytest.raises(Stopped):
        build.full_refresh(warehouse, new_uploads)
    assert collect_column(
        spark.table(f"{warehouse.name}_staging.stg_workout_log"), "reps"
    ) == [5]

    reopened = Warehouse(spark, warehouse.root, name="reopened")
    build.full_refresh(reopened, new_uploads)
    assert collect_column(spark.table("reopened_raw.weight_log"), "weight_lbs") == [181]
    assert collect_column(
        spark.table("reopened_marts.fct_pr_tracker"), "total_reps"
    ) == [13]


def test_failed_model_preserves_its_table_and_skips_only_downstream_models(
    spark, warehouse
):
    build.build_models(warehouse)
    load.append_rows(
        warehouse, make_df(spark, WORKOUT_LOG.schema, [lift()]), WORKOUT_LOG
    )
    load.append_rows(
        warehouse, make_df(spark, WEIGHT_LOG.schema, [reading()]), WEIGHT_LOG
    )
    with stopping_before_commit(SESSION_MART.name), pytest.raises(
        build.BuildError
    ) as exc_info:
        build.build_models(warehouse)

    assert {run.model: (run.status, run.row_count) for run in exc_info.value.runs} == {
        "stg_workout_log": ("built", 1),
        "fct_workout_session": ("failed", None),
        "fct_pr_tracker": ("skipped", None),
        "stg_weight_log": ("built", 1),
        "fct_daily_weight": ("built", 1),
    }
    assert collect_column(build.model_row_counts(warehouse), "row_count", "model") == [
        1,
        0,
        0,
        1,
        1,
    ]
    assert collect_column(
        warehouse.table("audit", build.MODEL_RUNS).read(), "status"
    ) == ["built"] * 8 + ["failed", "skipped"]


def test_build_reuses_cached_view_counts_for_skew_detection(
    spark, warehouse, monkeypatch
):
    load.append_rows(
        warehouse,
        make_df(spark, WORKOUT_LOG.schema, [lift(), lift(athlete=2), lift(None)]),
        WORKOUT_LOG,
    )
    load.append_rows(
        warehouse, make_df(spark, WEIGHT_LOG.schema, [reading()] * 3), WEIGHT_LOG
    )
    original_group_sizes = crowding.group_sizes
    calls = []

    def spy_group_sizes(df, group):
        sizes = original_group_sizes(df, group)
        calls.append((sizes, sizes.storageLevel.useMemory))
        return sizes

    monkeypatch.setattr(crowding, "group_sizes", spy_group_sizes)
    assert [run.row_count for run in build.build_models(warehouse)] == [2, 2, 2, 3, 3]
    assert [
        (was_cached, sizes.storageLevel.useMemory) for sizes, was_cached in calls
    ] == [(True, False)] * 2


def test_published_models_match_reference_and_mart_files_are_sorted(
    spark, warehouse, mixed_dir
):
    queries.build_models(spark, mixed_dir, warehouse.root)
    reference_by_relation = {
        "staging.stg_workout_log": "stage_sets",
        "staging.stg_weight_log": "stage_weights",
        "marts.fct_daily_weight": "daily_weight",
        "marts.fct_workout_session": "workout_sessions",
        "marts.fct_pr_tracker": "personal_records",
    }
    for relation, query_name in reference_by_relation.items():
        assert_matches_reference(
            spark.table(f"{warehouse.name}_{relation}"), query_name, mixed_dir
        )
    for spec in MARTS:
        for file in warehouse.mart(spec).read().inputFiles():
            sort_keys = pq.read_table(urlparse(file).path, columns=list(spec.order))
            assert sort_keys.equals(
                sort_keys.sort_by(
                    [(name, "ascending") for name in spec.order],
                    null_placement="at_start",
                )
            )


def test_file_backed_staging_view_includes_newly_added_rows(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", workout_log=[lift(reps=5)])
    build.publish_staging(
        warehouse, WORKOUT_LOG, source=sql_relation(spark, data_dir, WORKOUT_LOG)
    )
    write_tables(tmp_path / "data", workout_log=[lift(reps=6)])
    assert collect_column(
        spark.table(build.staging_view_name(warehouse, WORKOUT_LOG)), "reps"
    ) == [5, 6]


def test_append_does_not_deduplicate(spark, warehouse):
    df = make_df(spark, WORKOUT_LOG.schema, [lift(), lift(), lift(None)])
    assert [load.append_rows(warehouse, df, WORKOUT_LOG) for _ in range(2)] == [3, 3]
    assert warehouse.raw(WORKOUT_LOG).read().count() == 6


def test_reload_replaces_only_athletes_with_valid_uploads_and_is_idempotent(
    spark, warehouse
):
    raw_table = warehouse.raw(WORKOUT_LOG)
    raw_table.replace(
        make_df(
            spark,
            WORKOUT_LOG.schema,
            [lift(athlete=athlete) for athlete in (1, 1, 2, 3, 4)],
        )
    )
    uploads = [
        make_upload(1, make_workout_csv(9)),
        make_upload(2, "", athlete=2),
        make_upload(3, make_workout_csv("many"), athlete=3),
    ]
    for _ in range(2):
        load.reload_athletes(
            warehouse, make_df(spark, UPLOADS_SCHEMA, uploads), WORKOUT_LOG
        )
        assert_same_rows(
            spark.table(raw_table.catalog_name).select("athlete_id", "reps"),
            [(1, 9), (3, 6), (4, 6)],
        )


def test_merging_overlapping_feeds_after_crash_matches_full_rebuild(spark, warehouse):
    tables = make_edge_case_tables()
    for log in LOGS:
        warehouse.raw(log).replace(make_df(spark, log.schema, tables[log.name]))
    build.build_models(warehouse)

    def make_feed_dfs(row_slice):
        return [
            make_df(spark, log.feed_schema, tables[log.feed_name][row_slice])
            for log in LOGS
        ]

    with stopping_before_commit(RECORD_MART.name), pytest.raises(Stopped):
        merge.apply_feeds(warehouse, *make_feed_dfs(slice(0, None, 2)))
    merge.apply_feeds(warehouse, *make_feed_dfs(slice(None)))
    merged = contents(warehouse)
    for log in LOGS:
        assert len(merged[log.name]) == len(tables[log.name]) + len(
            set(tables[log.feed_name])
        )

    build.build_models(warehouse)
    assert contents(warehouse) == merged
    merge.apply_feeds(warehouse, *make_feed_dfs(slice(None)))
    assert contents(warehouse) == merged


def test_backdated_reading_rewrites_only_affected_days(spark, warehouse):
    mart = warehouse.mart(WEIGHT_MART)
    initial_readings = [
        reading(2 * step, 100, athlete=athlete)
        for step in range(40)
        for athlete in (1, 2)
    ]
    merge.insert_readings(mart, make_readings_df(spark, initial_readings), position=1)
    old_files = set(mart.read().inputFiles())
    merge.insert_readings(mart, make_readings_df(spark, [reading(21, 107)]), position=2)

    averages = collect_column(
        mart.read().filter("athlete_id = 1"), "weight_7day_avg_lbs", "logged_date"
    )
    assert averages == [100] * 11 + [101] * 7 + [100] * 23
    written_df = spark.read.schema(WEIGHT_MART.schema).parquet(
        *set(mart.read().inputFiles()) - old_files
    )
    assert written_df.filter("weight_lbs IS NOT NULL").count() == 7


def test_dashboard_export_preserves_nulls_text_and_decimals(spark, tmp_path):
    sets = make_sets_df(
        spark,
        [
            lift(0, "9999.99", 2**31 - 1, exercise='"é"\n\\'),
            lift(1, None, None, day_type=None),
        ],
    )
    reports = export.export_dashboard(
        export.build_reports_from_logs(
            sets, make_readings_df(spark, [reading()]), day(9)
        ),
        str(tmp_path),
    )
    assert_same_rows(reports["log"], set_log(sets))
    assert list(reports) == ["weight", "sessions", "progress", "stats", "log"]
    for name, report in reports.items():
        files = Path(
            urlparse(latest_export_path(spark, str(tmp_path))).path, name
        ).glob("*.json.gz")
        records = [
            json.loads(line)
            for path in files
            for line in gzip.decompress(path.read_bytes()).splitlines()
        ]
        assert records and all(list(record) == report.columns for record in records)


def test_dashboard_export_is_compressed_by_default(spark, tmp_path):
    reports = {
        "log": set_log(
            make_sets_df(
                spark, [lift(offset, 100 + offset % 7) for offset in range(500)]
            )
        )
    }
    compressed = export.export_dashboard(reports, str(tmp_path / "packed"))["log"]
    uncompressed = export.export_dashboard(
        reports, str(tmp_path / "plain"), compression="none"
    )["log"]
    assert_same_rows(compressed, uncompressed)
    sizes = [
        sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())
        for df in (compressed, uncompressed)
    ]
    assert 10 * sizes[0] < sizes[1]


def build_feeds(spark, *workout_entries):
    return {
        log: make_df(
            spark, log.feed_schema, workout_entries if log is WORKOUT_LOG else []
        )
        for log in LOGS
    }


def read_reps_by_athlete(table, reps_column="reps"):
    return sorted_rows(table.read().select("athlete_id", reps_column))


def test_refresh_preserves_merged_entries_not_superseded_by_upload(spark, warehouse):
    initial_uploads = [make_upload(1, make_workout_csv(1), minutes=10)]
    entries = [
        make_entry(1, 10, lift(reps=20)),
        make_entry(2, 11, lift(reps=300)),
        make_entry(3, 0, lift(reps=4, athlete=2)),
    ]
    feeds = build_feeds(spark, *entries).values()
    for _ in range(2):
        build.full_refresh(warehouse, make_df(spark, UPLOADS_SCHEMA, initial_uploads))
        merge.apply_feeds(warehouse, *feeds)
        assert read_reps_by_athlete(warehouse.raw(WORKOUT_LOG)) == [
            (1, 1),
            (1, 300),
            (2, 4),
        ]
        assert read_reps_by_athlete(warehouse.mart(RECORD_MART), "total_reps") == [
            (1, 301),
            (2, 4),
        ]

    load.load_uploads(
        warehouse,
        make_df(
            spark,
            UPLOADS_SCHEMA,
            [make_upload(2, make_workout_csv("many"), minutes=20)],
        ),
        [WORKOUT_LOG],
    )
    assert read_reps_by_athlete(warehouse.raw(WORKOUT_LOG)) == [
        (1, 1),
        (1, 300),
        (2, 4),
    ]
    load.load_uploads(
        warehouse,
        make_df(
            spark, UPLOADS_SCHEMA, [make_upload(3, make_workout_csv(5), minutes=30)]
        ),
        [WORKOUT_LOG],
    )
    assert read_reps_by_athlete(warehouse.raw(WORKOUT_LOG)) == [(1, 5), (2, 4)]


def test_reconcile_handles_out_of_order_input_and_crash(spark, warehouse):
    old_upload = make_upload(1, make_workout_csv(1), minutes=10)
    new_upload = make_upload(2, make_workout_csv(2), minutes=20)
    superseded = make_entry(1, 15, lift(reps=3))
    late_superseded = make_entry(2, 20, lift(reps=4))
    newer_entry = make_entry(3, 21, lift(reps=5))
    reconcile.reconcile(
        warehouse,
        make_df(spark, UPLOADS_SCHEMA, []),
        build_feeds(spark, superseded, newer_entry),
    )
    with stopping_before_commit("workout_log"), pytest.raises(Stopped):
        load.reload_athletes(
            warehouse, make_df(spark, UPLOADS_SCHEMA, [new_upload]), *LOGS
        )
    load.reload_athletes(warehouse, make_df(spark, UPLOADS_SCHEMA, [new_upload]), *LOGS)
    reconcile.reconcile(
        warehouse,
        make_df(spark, UPLOADS_SCHEMA, [old_upload]),
        build_feeds(spark, late_superseded, newer_entry),
    )
    assert reconcile.athlete_inventory(warehouse).collect() == [
        (1, 2, 2, 2, 0, 0, 1, 1, 700)
    ]


@pytest.mark.parametrize(
    ("query", "last_table", "expected"),
    [
        (
            queries.records_backfill,
            RECORD_MART.name,
            [(*lift(5)[:5], 100, 100, None, 120, True, False)],
        ),
        (
            queries.athlete_reload,
            "workout_log",
            [(1, "replaced", 1, 1, 2, 15), (2, "added", 2, 0, 1, 9)],
        ),
    ],
)
def test_merge_change_report_is_stable_after_crash_and_rerun(
    spark, tmp_path, query, last_table, expected
):
    uploads = [
        make_upload(1, make_workout_csv(7, 8)),
        make_upload(2, make_workout_csv(9), athlete=2),
    ]
    feed = [make_entry(1, 0, lift(0, 120))]
    data_dir = write_tables(
        tmp_path, workout_log=[lift(5)], workout_feed=feed, log_uploads=uploads
    )
    target = str(tmp_path / "target")
    with stopping_before_commit(last_table, version=2), pytest.raises(Stopped):
        query(spark, data_dir, target)
    for _ in range(2):
        assert_same_rows(query(spark, data_dir, target), expected)


def test_record_changes_across_merges_are_relative_to_last_build(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path, workout_log=[lift(5)], workout_feed=[make_entry(1, 0, lift(3, 120))]
    )
    queries.records_backfill(spark, data_dir, warehouse.root)
    write_tables(tmp_path, workout_feed=[make_entry(2, 0, lift(1, 130))])
    changes = queries.records_backfill(spark, data_dir, warehouse.root)
    assert changes.select("logged_date", "old_best", "new_best").collect() == [
        (day(5), None, 130)
    ]


def test_warehouse_reports_read_marts_and_only_log_report_reads_staging(
    spark, warehouse
):
    build.full_refresh(
        warehouse,
        make_df(
            spark,
            UPLOADS_SCHEMA,
            [make_upload(1, make_workout_csv(5), make_weight_csv(180))],
        ),
    )
    load.append_uploads(
        warehouse,
        make_df(
            spark,
            UPLOADS_SCHEMA,
            [make_upload(2, make_workout_csv(6), make_weight_csv(170), athlete=2)],
        ),
    )
    reports = export.build_warehouse_reports(warehouse, day(9))
    athletes_by_report = {
        name: collect_column(report, "athlete_id") for name, report in reports.items()
    }
    assert athletes_by_report == {
        "weight": [1],
        "sessions": [1],
        "progress": [1],
        "stats": [1],
        "log": [1, 2],
    }
    assert [
        name
        for name, report in reports.items()
        if "/raw/" in "".join(report.inputFiles())
    ] == ["log"]


def test_history_supports_point_in_time_queries(spark, warehouse):
    csv_texts = [
        make_workout_csv(5, 6),
        make_workout_csv(5, 5, 6),
        make_workout_csv("many"),
        make_workout_csv(),
        make_workout_csv(6),
    ]
    uploads = make_df(
        spark,
        UPLOADS_SCHEMA,
        [
            make_upload(upload_id, text)
            for upload_id, text in enumerate(csv_texts, start=1)
        ],
    )
    history_df = history.write_history(warehouse, uploads, WORKOUT_LOG)
    validity_ranges = history_df.select(
        "reps", "copies", "from_upload_id", "to_upload_id"
    )
    assert_same_rows(
        validity_ranges, [(5, 1, 1, 2), (5, 2, 2, 4), (6, 1, 1, 4), (6, 1, 5, None)]
    )
    snapshots = [
        collect_column(
            history.log_as_of(history_df, WORKOUT_LOG, make_timestamp(minutes)), "reps"
        )
        for minutes in range(6)
    ]
    assert snapshots == [[], [5, 6], [5, 5, 6], [5, 5, 6], [], [6]]
