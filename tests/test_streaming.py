"""Tests that streaming results are independent of arrival order, batching and restarts."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from chalkbook.catalog import discover_queries
from chalkbook.schemas import WEIGHT_LOG, WORKOUT_LOG
from chalkbook.sources.inputs import stream_feed
from chalkbook.streaming import histories, queries
from chalkbook.streaming.runner import StreamRunner
from tests.compare import assert_same_rows
from tests.rows import (
    collect_column,
    make_entry,
    lift,
    make_timestamp,
    make_upload,
    make_weight_csv,
    make_workout_csv,
    write_tables,
)
from tests.stops import Stopped, stopping_before_commit

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


def fail_before_checkpoint_commit():
    """Patch ``foreachBatch`` to fail after writing a micro-batch but before committing it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, write_then_fail)

    return patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def test_late_entry_merges_two_visits_in_running_stream(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        workout_feed=[make_entry(1, 0, lift()), make_entry(2, 60, lift())],
    )
    stream = histories.start_gym_visits_stream(
        StreamRunner(warehouse, "100 milliseconds"),
        stream_feed(spark, data_dir, WORKOUT_LOG),
    )
    try:
        stream.query.processAllAvailable()
        assert collect_column(stream.read(), "started_at") == [
            make_timestamp(0),
            make_timestamp(60),
        ]
        write_tables(
            tmp_path / "data",
            workout_feed=[make_entry(3, 30, lift()), make_entry(1, 0, lift())],
        )
        stream.query.processAllAvailable()
        assert stream.read().collect() == [
            (1, make_timestamp(0), make_timestamp(60), 3, 1800)
        ]
        assert (
            "rocksdbPutCount"
            in stream.query.lastProgress.stateOperators[0].customMetrics
        )
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
    finally:
        stream.query.stop()


def test_late_entry_retracts_one_alert_and_updates_another(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(*entries):
        data_dir = write_tables(
            tmp_path / "data", workout_feed=entries, workout_log=[lift(weight=100)]
        )
        return queries.stream_record_alerts(spark, data_dir, warehouse.root).select(
            "entry_id", "increase_lbs"
        )

    initial_alerts_df = ingest_and_get_alerts(
        make_entry(1, 0, lift(weight=100)),
        make_entry(3, 20, lift(weight=105)),
        make_entry(4, 30, lift(weight=120)),
    )
    assert_same_rows(initial_alerts_df, [(3, 5), (4, 15)])
    assert_same_rows(
        ingest_and_get_alerts(make_entry(2, 10, lift(weight=110))), [(2, 10), (4, 10)]
    )


def test_late_and_invalid_uploads_do_not_overwrite_data_across_restart(
    spark, warehouse, tmp_path
):
    first_batch = [
        make_upload(5, make_workout_csv(5), make_weight_csv(105)),
        make_upload(6, make_workout_csv(6), make_weight_csv(106), athlete=2),
    ]
    data_dir = write_tables(tmp_path / "data", log_uploads=first_batch)
    queries.stream_upload_loads(spark, data_dir, warehouse.root)
    second_batch = [
        make_upload(1, make_workout_csv(1), make_weight_csv(101)),
        make_upload(7, make_workout_csv("many"), make_weight_csv(107)),
        make_upload(8, make_workout_csv(8, 8), "", athlete=2),
    ]
    write_tables(tmp_path / "data", log_uploads=second_batch)
    with stopping_before_commit("weight_log"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        queries.stream_upload_loads(spark, data_dir, warehouse.root)

    loads_df = queries.stream_upload_loads(spark, data_dir, warehouse.root)
    assert_same_rows(loads_df, [(1, 3, 5, 1, 5, 1), (2, 2, 8, 2, 8, 0)])
    assert collect_column(warehouse.raw(WORKOUT_LOG).read(), "reps") == [5, 8, 8]
    assert collect_column(warehouse.raw(WEIGHT_LOG).read(), "weight_lbs") == [105]
