"""Warehouse layers for ingested and derived data."""

import hashlib

from pyspark.sql import SparkSession

from chalkbook.schemas import LOGS, LogSpec
from chalkbook.scratch import new_scratch_path
from chalkbook.settings import limit_task_sizes
from chalkbook.sources.tables import StoredTable, TableSpec
from chalkbook.sources.versions import qualify_path

# Layers registered in the catalog for SQL access. Audit, quarantine and journal tables are read by path.
CATALOG_LAYERS = ("raw", "staging", "marts")


class Warehouse:
    """A directory of stored tables, exposed as the databases ``<name>_raw``, ``_staging`` and ``_marts``.

    All state lives in the directory, so a new session can reopen it with or without a metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        """Open the warehouse at ``root``, or a new one in the shared scratch directory.

        ``name`` is the database name prefix. The default is unique to the root path.
        """
        limit_task_sizes(spark)
        self.spark = spark
        self.root = qualify_path(spark, root or new_scratch_path(spark))
        self.name = (
            name or f"chalkbook_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )

    def create(self) -> None:
        """Create the layer databases and both raw tables if they do not exist."""
        for layer in CATALOG_LAYERS:
            self.database(layer)
        for log_spec in LOGS:
            self.raw(log_spec).create_if_absent()

    def database(self, layer: str) -> str:
        """Return a layer's database name, creating the database if it does not exist."""
        database = f"{self.name}_{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
            {"path": self.folder(layer)},
        )
        return database

    def folder(self, layer: str) -> str:
        """Return a layer's directory path."""
        return f"{self.root}/{layer}"

    def table(self, layer: str, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec`` in the given layer."""
        database = self.database(layer) if layer in CATALOG_LAYERS else None
        return StoredTable(self.spark, self.folder(layer), spec, database)

    def raw(self, log_spec: LogSpec) -> StoredTable:
        """Return a log's raw table. A merge replaces all rows of each affected athlete."""
        return self.table(
            "raw", TableSpec(log_spec.name, log_spec.schema, key=("athlete_id",))
        )

    def standing_files(self, log_spec: LogSpec) -> StoredTable:
        """Return the audit table of each athlete's current source file and, after a reload, the replaced row count."""
        schema = "athlete_id bigint, uploaded_at timestamp_ntz, upload_id bigint, rows_before bigint"
        return self.table(
            "audit",
            TableSpec(
                f"{log_spec.name}_files",
                schema,
                key=("athlete_id",),
                layout=("athlete_id",),
            ),
        )

    def mart(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec`` in the mart layer."""
        return self.table("marts", spec)
