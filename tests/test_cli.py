"""End-to-end CLI tests, from the two input CSV files to the dashboard JSON export."""

import os
from pathlib import Path

import pytest

from chalkbook.catalog import discover_queries
from chalkbook.cli import main
from tests.rows import (
    make_entry,
    lift,
    make_timestamp,
    reading,
    make_weight_csv,
    make_workout_csv,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("chalkbook.cli.build_session", lambda cores: spark)


def test_refresh_merge_and_export_for_single_athlete(spark, tmp_path, capsys):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "workout_log.csv").write_text(make_workout_csv(5, 6))
    (tmp_path / "logs" / "weight_log.csv").write_text(make_weight_csv(180))
    for file in (tmp_path / "logs").iterdir():
        os.utime(file, (0, make_timestamp(-2000).timestamp()))
    new_set = make_entry(1, 0, lift(2, 110, 10))
    new_reading = make_entry(1, 0, reading(2, 179))
    feeds_dir = write_tables(
        tmp_path / "feeds", workout_feed=[new_set], weight_feed=[new_reading]
    )
    target = str(tmp_path / "warehouse")

    main(["refresh", "--files", str(tmp_path / "logs"), "--target", target])
    main(["merge", "--data", feeds_dir, "--target", target])
    main(["export", "--target", target, "--as-of", "2025-03-08"])

    stats = spark.read.json(f"{capsys.readouterr().out.strip()}/stats").first()
    assert (
        stats.total_volume,
        stats.weight_change,
        stats.most_stale,
        stats.most_stale_days,
    ) == (2200, -1, "row", 3)


def test_append_and_build(spark, warehouse, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "workout_log.csv").write_text(make_workout_csv(5, 6))
    (tmp_path / "logs" / "weight_log.csv").write_text(make_weight_csv())
    for _ in range(2):
        main(["append", "--files", str(tmp_path / "logs"), "--target", warehouse.root])
    main(["build", "--target", warehouse.root])
    assert (
        spark.table(f"{warehouse.name}_marts.fct_workout_session").first().total_reps
        == 22
    )


def test_refresh_prints_malformed_value_from_rejected_file(tmp_path, capsys):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "workout_log.csv").write_text(make_workout_csv(5, "many"))
    main(
        [
            "refresh",
            "--files",
            str(tmp_path / "logs"),
            "--target",
            str(tmp_path / "warehouse"),
        ]
    )
    assert "|1|workout_log|2|reps|many|malformed|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_run_writes_query_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", workout_log=[lift()])
    main(
        [
            "run",
            "most_stale_exercise",
            "--data",
            data_dir,
            "--as-of",
            "2025-03-10",
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(1, "row", 7)]


def test_run_rejects_unsupported_query_option():
    with pytest.raises(SystemExit, match="takes no cutoff"):
        main(["run", "stage_sets", "--data", "anywhere", "--cutoff", "2025-03-10"])


def test_all_queries_are_listed_and_documented_in_readme(capsys):
    main(["list"])
    listed_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert listed_names == list(discover_queries())
    assert [name for name in listed_names if f"`{name}`" not in readme] == []
