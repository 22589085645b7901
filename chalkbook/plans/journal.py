"""Journal of feed entries, which makes merges idempotent.

Entries are first deduplicated by ``entry_id`` and recorded under a load number. Each downstream
table commits the last load number it has processed together with its rows. If a job stops at any
step, rerunning it applies only the loads that each table is still missing.

An uploaded file is a full snapshot of an athlete's log, so it supersedes all their entries up to
the upload time. Only later entries are applied on top, regardless of which arrived first.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chalkbook.operators.relational import sort_merge_join, lookup_join, filter_by_keys
from chalkbook.schemas import LogSpec
from chalkbook.sources.tables import StoredTable, TableSpec
from chalkbook.sources.warehouse import Warehouse


class PendingBatch(NamedTuple):
    """Raw rows not yet applied to a table, and the journal position to commit with them."""

    rows: DataFrame
    position: int


class Journal:
    """The entries ingested into a warehouse from one log's feed."""

    def __init__(self, warehouse: Warehouse, log: LogSpec):
        self._log = log
        self._files = warehouse.standing_files(log)
        # A redelivered entry keeps its original timestamp, so deduplication only scans the batch's dates.
        spec = TableSpec(
            log.feed_name,
            log.feed_schema.add("load_no", "long"),
            layout=("date(entered_at)",),
        )
        self._table = warehouse.table("journal", spec)

    def record(self, feed_df: DataFrame) -> None:
        """Append the entries of ``feed_df`` that are not already in the journal."""
        load_no = self._table.position + 1
        existing_df = self._table.read_matching(feed_df, ["entry_id"])
        new_df = sort_merge_join(feed_df.distinct(), existing_df, ["entry_id"], "anti")
        self._table.append(new_df.withColumn("load_no", lit(load_no)), position=load_no)

    def backlog(self, table: StoredTable) -> PendingBatch | None:
        """Return the entries not yet applied to ``table``, or None if it is up to date."""
        table_position = table.position
        latest_position = self._table.position
        if table_position >= latest_position:
            return None
        entries_df = self._table.read().filter(
            col("load_no").between(table_position + 1, latest_position)
        )
        return PendingBatch(
            self._newer_than(
                self._files.read_matching(entries_df, ["athlete_id"]), entries_df
            ),
            latest_position,
        )

    def replay(
        self, table: StoredTable, files_df: DataFrame, *, only_owners: bool = False
    ) -> DataFrame | None:
        """Return the entries already applied to ``table`` that ``files_df`` does not supersede.

        Includes entries of athletes without a file unless ``only_owners`` is set. Returns None if
        no loads have been applied to the table.
        """
        if not (table_position := table.position):
            return None
        entries_df = self._table.read().filter(col("load_no") <= table_position)
        if only_owners:
            # The earliest upload time is pushed down to the scan, which then skips earlier dates.
            recent_df = entries_df.filter(
                col("entered_at") > files_df.agg(F.min("uploaded_at")).scalar()
            )
            entries_df = filter_by_keys(
                recent_df, files_df, ["athlete_id"], hot_keys=True
            )
        return self._newer_than(files_df, entries_df)

    def _newer_than(self, files_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            entries_df,
            files_df.select("athlete_id", "uploaded_at"),
            ["athlete_id"],
            "left",
        )
        return joined_df.filter(
            "uploaded_at IS NULL OR entered_at > uploaded_at"
        ).select(*self._log.schema.names)
