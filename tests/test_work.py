"""Tests that jobs do not read or shuffle more rows than necessary. All logs are synthetic."""

import pytest
from pyspark.sql.functions import raise_error

from chalkbook.models.marts import RECORD_MART, build_record_mart
from chalkbook.models.queries import stage_sets
from chalkbook.models.sessions import session_totals
from chalkbook.operators.crowding import find_skewed_groups
from chalkbook.operators.ordered import number_rows
from chalkbook.plans import build, export, queries
from chalkbook.schemas import WORKOUT_LOG
from chalkbook.settings import MAX_GROUP_ROWS
from chalkbook.sources.tables import StoredTable, TableSpec
from tests.compare import assert_same_rows
from tests.odd_rows import make_edge_case_tables
from tests.rows import (
    collect_column,
    make_entry,
    make_df,
    lift,
    reading,
    make_readings_df,
    make_sets_df,
    write_tables,
)
from tests.test_operators import get_largest_partition_fraction
from tests.work import work_done


@pytest.fixture
def shared_account_dir(tmp_path, set_conf):
    """Write tables with edge cases, typical athletes and one skewed account, and return their directory.

    The skewed account contains nulls and duplicates and makes up a small fraction of all rows.
    """
    set_conf(MAX_GROUP_ROWS.name, "60")
    tables = make_edge_case_tables()
    athlete_days = [
        (athlete_id, day) for athlete_id in range(100, 160) for day in range(30)
    ]
    tables["workout_log"] += [
        lift(day, 100 + day % 7, athlete=athlete_id) for athlete_id, day in athlete_days
    ]
    tables["weight_log"] += [
        reading(day, 180 + day % 3, athlete=athlete_id)
        for athlete_id, day in athlete_days
    ]
    skewed_rows = [
        lift(day, day % 5 or None, athlete=99, day_type=day_type)
        for day in range(35)
        for day_type in ("pull", None)
    ]
    tables["workout_log"] += skewed_rows * 2
    tables["weight_log"] += [
        reading(day, 170 + day % 4, athlete=99) for day in range(35)
    ] * 2
    tables["workout_feed"] += [
        make_entry(9_000 + day, day, lift(day, 3, athlete=99, day_type=None))
        for day in (-1, 5)
    ] * 2
    return write_tables(tmp_path, **tables)


def test_small_skewed_subset_is_extracted_in_one_scan(spark, tmp_path, as_if_huge):
    rows = (
        [(None, 0)] * 20
        + [(-1, value // 2) for value in range(20)]
        + [(owner, None) for owner in range(960)]
    )
    make_df(spark, "owner int, value int", rows).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    with work_done(spark) as metrics:
        numbered_rows = number_rows(df, ["owner"], ["value"]).collect()
    assert_same_rows(
        numbered_rows,
        df.selectExpr("*", "row_number() OVER (PARTITION BY owner ORDER BY value)"),
    )
    assert metrics["rows_read"] < 3.5 * len(rows)


@pytest.mark.parametrize("kind", ["int", "long"])
def test_find_skewed_groups_uses_precomputed_counts_without_scanning_input(
    spark, as_if_huge, kind
):
    unreadable_df = spark.range(1).select(raise_error("read").cast(kind).alias("owner"))
    counts_df = make_df(
        spark, f"owner {kind}, count long", [(1, 5), (1, 5), (2, 8), (None, 9)]
    )
    skewed_groups = find_skewed_groups(unreadable_df, ["owner"], counts_df)
    assert (
        skewed_groups.row_count,
        skewed_groups.table_rows,
        collect_column(counts_df.filter(skewed_groups.test), "owner"),
    ) == (19, 27, [None, 1, 1])
    assert find_skewed_groups(unreadable_df, ["owner"], counts_df.limit(0)) is None


def test_build_warehouse_reports_scans_sessions_and_sets_once(spark, warehouse):
    warehouse.raw(WORKOUT_LOG).replace(
        make_df(spark, WORKOUT_LOG.schema, [lift(day) for day in range(100)])
    )
    build.build_models(warehouse)
    with work_done(spark) as metrics:
        export.build_warehouse_reports(warehouse)
    assert 200 <= metrics["rows_read"] < 250


def test_partitioned_table_count_avoids_scan_until_merge_supersedes_rows(
    spark, tmp_path
):
    spec = TableSpec(
        "things", "id bigint", key=("id",), layout=("id",), arrives_laid_out=True
    )
    table = StoredTable(spark, str(tmp_path), spec)
    assert table.count() == 0
    table.replace(spark.range(50).repartition(3, "id"))
    table.append(spark.range(30).repartition(3, "id"))
    with work_done(spark) as metrics:
        assert table.count() == 80
    assert metrics["rows_read"] == 0
    table.merge(spark.range(20).repartition(3, "id"))
    assert table.count() == 60
    table.replace(spark.range(5).coalesce(1))
    assert table.count() == 5


def test_build_reports_from_logs_scans_log_and_sessions_once(spark, tmp_path):
    rows = [
        lift(day, number=set_number) for day in range(50) for set_number in range(4)
    ]
    sets_df = stage_sets(spark, write_tables(tmp_path, workout_log=rows))
    with work_done(spark) as metrics:
        export.build_reports_from_logs(sets_df, make_readings_df(spark, []))
    assert 250 <= metrics["rows_read"] < 300


def test_exported_log_splits_skewed_single_session_account_across_partitions(
    spark, as_if_huge
):
    sets_df = make_sets_df(
        spark,
        [
            lift(day_type=None, weight=None, number=set_number)
            for set_number in range(200)
        ]
        * 2,
    )
    log_df = export.build_reports_from_logs(sets_df, make_readings_df(spark, []))["log"]
    assert collect_column(log_df, "row_no") == list(range(1, 401))
    assert get_largest_partition_fraction(log_df) <= 0.5
