"""Tests for stored tables, exports, databases and the shared scratch directory."""

import json
import re
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from chalkbook import scratch
from chalkbook.models import queries
from chalkbook.models.marts import RECORD_MART, SESSION_MART, WEIGHT_MART
from chalkbook.operators.relational import filter_by_keys
from chalkbook.schemas import SERIES_KEY, SESSION_KEY, WEIGHT_LOG, WORKOUT_LOG
from chalkbook.settings import MAX_BROADCAST_BYTES
from chalkbook.sources import exports, tables
from chalkbook.sources.tables import StoredTable, TableSpec
from chalkbook.sources.versions import ConcurrentWriteError, VersionedFolder
from tests.compare import assert_same_rows
from tests.rows import make_df, lift

PAIRS_SPEC = TableSpec("pairs", "owner string, value int", key=("owner",))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a folder"), PAIRS_SPEC)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, PAIRS_SPEC.schema, rows)


@pytest.fixture
def breaking_rows(spark):
    """Return a DataFrame that raises an error in its last partition only."""
    return spark.range(0, 40, 1, 4).selectExpr(
        "'a' AS owner", "if(id < 39, id, raise_error('broke')) AS value"
    )


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("owner", "string"), ("value", "int")]
    assert (table.read().count(), table.position) == (0, 0)


@pytest.mark.parametrize(
    "write", [StoredTable.replace, StoredTable.append, StoredTable.merge]
)
def test_failed_write_leaves_table_unchanged(table, pairs, breaking_rows, write):
    table.replace(pairs(("a", 1)), position=3)
    with pytest.raises(Exception, match="broke"):
        write(table, breaking_rows, position=4)
    assert (table.read().collect(), table.position) == ([("a", 1)], 3)


def test_reader_keeps_snapshot_when_table_is_replaced(table, pairs):
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(pairs(("b", 2)))
    assert (snapshot_df.collect(), table.read().collect()) == ([("a", 1)], [("b", 2)])
    assert len(table.unused_folders()) == 1


def test_random_appends_and_merges_match_in_memory_reference(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    rng, owners = Random(2), [None, *"abcdefghij"]
    expected = [(rng.choice(owners), value) for value in range(16)]
    table.replace(pairs(*expected))
    for step in range(14):
        rows = [(rng.choice(owners), 100 + step) for _ in range(rng.randrange(5))]
        removed_rows = [[], rows, [(rng.choice(owners), 0)]][step % 3]
        if step % 3 == 0:
            table.append(pairs(*rows))
        else:
            table.merge(
                pairs(*rows),
                remove=None if removed_rows is rows else pairs(*removed_rows),
            )
        expected = [row for row in expected if row[0] not in dict(removed_rows)] + rows
        assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1


def test_small_merges_do_not_rewrite_base_files(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    base_files = set(
        table.replace(
            pairs(*((str(value), value) for value in range(500)))
        ).inputFiles()
    )
    for value in range(6):
        table.merge(pairs((str(value), -1)))
    assert base_files <= set(table.read().inputFiles())
    assert table.read().filter("value < 6").select("value").collect() == [(-1,)] * 6


def test_superseded_keys_are_broadcast_only_below_size_threshold(
    table, pairs, set_conf, capsys
):
    set_conf(MAX_BROADCAST_BYTES.name, "100")
    table.replace(pairs(("a", 0)))
    for owner, join_strategy in (
        ("a", "BroadcastHashJoin"),
        ("b" * 100, "SortMergeJoin"),
    ):
        table.merge(pairs((owner, 1)))
        table.read().explain()
        assert join_strategy in capsys.readouterr().out


def test_superseded_ids_use_single_long_join_key_and_distinguish_null_from_zero(
    spark, tmp_path, set_conf, capsys
):
    spec = TableSpec("ids", "owner bigint, value int", key=("owner",))
    rows = [(None, 1), (0, 2), (7, 3), (8, 4)]
    for superseded_id in (None, 0):
        table = StoredTable(spark, str(tmp_path / str(superseded_id)), spec)
        table.replace(make_df(spark, spec.schema, rows))
        table.merge(make_df(spark, spec.schema, [(superseded_id, 5), (7, 6)]))
        expected = [
            (superseded_id, 5),
            (7, 6),
            *(row for row in rows if row[0] not in (superseded_id, 7)),
        ]
        for broadcast_threshold, join_strategy in (
            ("1000", "BroadcastHashJoin"),
            ("0", "SortMergeJoin"),
        ):
            set_conf(MAX_BROADCAST_BYTES.name, broadcast_threshold)
            assert_same_rows(table.read(), expected)
            assert_same_rows(
                table.read_matching(make_df(spark, spec.schema, rows), ["owner"]),
                expected,
            )
            table.read().explain()
            assert re.search(
                rf"{join_strategy} \[coalesce\(owner#\d+L, 0\)\],",
                capsys.readouterr().out,
            )


def test_versioned_folder_returns_latest_version_and_rejects_concurrent_write(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    for version_number in range(1, 10):
        version = folder.current()
        folder.publish({"step": version_number}, after=version)
        assert folder.current() == (version_number, {"step": version_number})
    with pytest.raises(ConcurrentWriteError):
        folder.publish({"step": "stale"}, after=version)


def test_table_remains_usable_after_oldest_version_files_are_deleted(
    table, pairs, tmp_path
):
    for value in range(3):
        table.append(pairs(("a", value)))
    for version_file in sorted(tmp_path.rglob("versions/0*.json"))[:2]:
        version_file.unlink()
    table.append(pairs(("a", 3)))
    assert_same_rows(table.read(), [("a", value) for value in range(4)])


@pytest.fixture
def many_files(set_conf):
    """Configure shuffle partitioning so that a small table is written as many files, like a large one."""
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_read_matching_prunes_files_after_merge_and_compaction(
    spark, tmp_path, pairs, many_files, set_conf
):
    table = StoredTable(
        spark,
        str(tmp_path),
        TableSpec("pairs", PAIRS_SPEC.schema, key=("owner",), layout=("owner",)),
    )
    table.replace(pairs((None, 0), *((str(value), value) for value in range(200))))
    set_conf("spark.sql.shuffle.partitions", "5")
    updates = [("7", -7), ("8", -8), ("30", -30)]
    table.merge(pairs(*updates), remove=pairs(*updates, ("9", 0)))
    for _ in range(2):
        matching_df = table.read_matching(
            pairs((None, 0), ("7", 0), ("9", 0)), ["owner"]
        )
        assert_same_rows(matching_df, [(None, 0), ("7", -7)])
        assert len(matching_df.inputFiles()) < 0.7 * len(table.read().inputFiles())
        table.compact()
    assert table.read_matching(pairs(), ["owner"]).collect() == []


@pytest.mark.parametrize(
    ("query", "spec", "key"),
    [
        (queries.workout_sessions, SESSION_MART, SESSION_KEY),
        (queries.personal_records, RECORD_MART, SERIES_KEY),
        (queries.daily_weight, WEIGHT_MART, ["athlete_id"]),
    ],
)
def test_read_matching_prunes_most_mart_files_for_small_batch(
    spark, warehouse, mixed_dir, many_files, query, spec, key
):
    query(spark, mixed_dir, warehouse.root)
    mart = warehouse.mart(spec)
    mart_df = mart.read(internal=True)
    batch_df = make_df(spark, mart_df.schema, mart_df.take(2))
    matching_df = mart.read_matching(batch_df, key)
    assert_same_rows(matching_df, filter_by_keys(mart_df, batch_df, key))
    assert len(matching_df.inputFiles()) <= 2 and len(mart_df.inputFiles()) >= 8


def test_read_matching_finds_rows_written_with_different_layout(
    spark, tmp_path, pairs, many_files
):
    old_spec, new_spec = (
        TableSpec("pairs", PAIRS_SPEC.schema, layout=(name,))
        for name in ("value", "owner")
    )
    rows = [(str(value), value) for value in range(200)]
    StoredTable(spark, str(tmp_path), old_spec).replace(pairs(*rows))
    assert_same_rows(
        StoredTable(spark, str(tmp_path), new_spec).read_matching(
            pairs(*rows[:4]), ["owner"]
        ),
        rows[:4],
    )


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        " a ",
        "  ",
        "\t",
        "null",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "#a",
        "﻿a",
        "a\0b",
    ]
    rows = [lift(exercise=text, day_type=text, side=text) for text in texts] + [
        lift(None, None, None, number=None)
    ]
    exports.write_csv(make_df(spark, WORKOUT_LOG.schema, rows), str(tmp_path / "csv"))
    assert_same_rows(
        exports.read_csv(spark, str(tmp_path / "csv"), WORKOUT_LOG.schema), rows
    )


@pytest.mark.parametrize(
    "text",
    [
        "athlete_id,date,weight_lbs\n1,2025,180\n",
        'athlete_id,date,weight_lbs\n1,2025-03-03,"18,5"\n',
        "athlete_id,date,weight_lbs\n1,2025-03-03,1000\n",
        "weight_lbs,date,athlete_id\n180,2025-03-03,1\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Exception, match="must be|FAILED_READ_FILE"):
        exports.read_csv(spark, str(tmp_path), WEIGHT_LOG.schema).collect()


def test_only_successful_export_replaces_previous_export(
    spark, tmp_path, pairs, breaking_rows
):
    export_root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        exports.latest_export_path(spark, export_root)
    for row in (("a", 1), (None, 2)):
        with exports.new_export(spark, export_root) as export_dir:
            exports.write_json(pairs(row), export_dir)
    with pytest.raises(Exception, match="broke"), exports.new_export(
        spark, export_root
    ) as export_dir:
        exports.write_json(breaking_rows, export_dir)
    files = Path(urlparse(exports.latest_export_path(spark, export_root)).path).glob(
        "*.json"
    )
    assert json.loads("".join(path.read_text() for path in files)) == {
        "owner": None,
        "value": 2,
    }


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_snapshots_are_deleted_on_context_exit(spark, pairs):
    with scratch.temporary_snapshots(spark) as create_snapshot:
        files = [
            Path(urlparse(name).path)
            for name in create_snapshot(pairs(("a", 1))).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
