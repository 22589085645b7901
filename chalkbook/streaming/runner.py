"""Shared streaming infrastructure: state storage, checkpoints, query startup and batch commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chalkbook.scratch import cached, is_local
from chalkbook.sources.tables import StoredTable, TableSpec
from chalkbook.sources.warehouse import Warehouse

# State grows unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that store their tables and checkpoints in a warehouse's ``live`` layer.

    Restarting a job on the same warehouse resumes it from its checkpoint.

    Attributes:
        warehouse: The warehouse that stores the tables and checkpoints.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query
            processes all available input and then stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec`` in the live layer."""
        return self.warehouse.table("live", spec)

    def start(self, writer: DataStreamWriter, checkpoint_name: str) -> StreamingQuery:
        """Start a streaming query using the named checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = (
            f"{self.warehouse.folder('live')}/checkpoints/{checkpoint_name}"
        )
        with _state_store_defaults(self.warehouse.spark):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def on_changes(
        self,
        stream_df: DataFrame,
        checkpoint_name: str,
        batch_fn: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Call ``batch_fn`` with the new or updated rows of each micro-batch.

        A batch can be replayed after a restart, so ``batch_fn`` must be idempotent.
        """
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: batch_fn(batch_df)
        )
        return self.start(writer, checkpoint_name)

    def once_per_batch(
        self,
        stream_df: DataFrame,
        table: StoredTable,
        batch_fn: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each non-empty batch not yet committed to ``table``, and its commit position."""

        def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Even a skipped batch must be fully consumed so that Spark commits its state.
                if batch_df.count() and batch_id >= table.position:
                    batch_fn(batch_df, batch_id + 1)

        return self.start(
            stream_df.writeStream.foreachBatch(process_if_new), table.spec.name
        )


def deduplicate_entries(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``entry_id``, no matter how late the duplicates arrive."""
    return feed_df.dropDuplicates(["entry_id"])


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a starting query copies the session conf."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    # Each partition opens a state store in every batch, so use one partition per core in local mode. On a cluster,
    # keep Spark's default: it may not have scaled up yet, and the checkpoint permanently fixes the partition count.
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
