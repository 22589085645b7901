"""Merge-on-read Parquet tables with atomic overwrite, append and merge.

A table is a short list of Parquet directories, called parts. A merge writes only the changed rows
and their delete keys, and a read filters out superseded rows with an anti join. Write cost therefore
scales with the size of the change rather than the table. So does the cost of looking up the rows to
update: rows are hash-bucketed, and only files containing the matching buckets are scanned.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, sort_array
from pyspark.sql.types import LongType, StructField, StructType

from chalkbook.operators.relational import measure_size_bytes, filter_by_keys, union_all
from chalkbook.settings import MAX_BROADCAST_BYTES
from chalkbook.sources.versions import Version, VersionedFolder

MAX_PARTS = 8


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table.

    Attributes:
        name: Name of the table within its layer or directory.
        schema: Table schema, as a ``StructType`` or DDL string.
        key: Merge key columns, compared with null-safe equality.
        order: Columns by which each file is sorted, nulls first.
        internal: Columns used only for merges and hidden from readers.
        layout: SQL expressions used to hash-bucket rows, enabling file pruning in ``read_matching``.
        arrives_laid_out: Whether incoming rows are already partitioned by ``layout``, which avoids
            a shuffle. If set incorrectly, reads prune fewer files but remain correct.
    """

    name: str
    schema: StructType | str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    internal: tuple[str, ...] = ()
    layout: tuple[str, ...] = ()
    arrives_laid_out: bool = False


class _Part(NamedTuple):
    """Metadata for one write: its data subfolder, and the subfolder and size of its delete keys.

    Delete keys (``hidden_keys``) apply only to earlier parts. Rows are hashed by ``layout`` into
    ``buckets`` buckets. For bucketed parts with multiple files, ``files`` maps each file to its min
    and max bucket, and ``row_count`` is collected in the same scan.
    """

    rows: str
    hidden_keys: str | None = None
    hidden_bytes: int = 0
    buckets: int = 0
    files: dict[str, list[int]] | None = None
    layout: Sequence[str] = ()
    row_count: int | None = None

    def searched_by(self, layout: Sequence[str]) -> "_Part":
        """Return this part, with file pruning disabled if it was written with a different ``layout``."""
        return (
            self if tuple(self.layout) == tuple(layout) else self._replace(files=None)
        )

    def paths_with(self, bucket_ids: Sequence[int]) -> list[str]:
        """Return the paths that may contain any of ``bucket_ids``, which must be sorted ascending."""
        if not self.files:
            return [self.rows]
        return [
            f"{self.rows}/{name}"
            for name, (min_bucket, max_bucket) in self.files.items()
            if bisect_left(bucket_ids, min_bucket)
            < bisect_right(bucket_ids, max_bucket)
        ]


class StoredTable:
    """A table stored in its own directory, supporting a single writer and concurrent readers.

    Each write returns the rows it stored, including internal columns. It can also record a
    ``position``, the input offset processed so far. The position is committed atomically with the
    rows, so a job can check it to make its writes idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        spec: TableSpec,
        database: str | None = None,
    ):
        """Open the table under ``parent``. If ``database`` is set, writes also register it as a SQL view."""
        self.spark = spark
        self.spec = spec
        self.catalog_name = database and f"{database}.{spec.name}"
        self._schema = (
            StructType.fromDDL(spec.schema)
            if isinstance(spec.schema, str)
            else spec.schema
        )
        self._folder = VersionedFolder(spark, f"{parent}/{spec.name}")

    @property
    def position(self) -> int:
        """The last committed input offset, or 0 if there is none."""
        return self._folder.current().contents.get("position", 0)

    @property
    def is_blank(self) -> bool:
        """Whether no data has ever been written to the table."""
        return not self._parts(self._folder.current())

    def count(self) -> int:
        """Return the current row count, using part metadata where possible to avoid a scan."""
        parts = self._parts(self._folder.current())
        if any(part.hidden_keys or part.row_count is None for part in parts):
            return self._resolve(parts).count()
        return sum(part.row_count for part in parts)

    def read(self, internal: bool = False) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        df = self._resolve(self._parts(self._folder.current()))
        return df if internal else df.drop(*self.spec.internal)

    def read_matching(
        self, keys_df: DataFrame, key: Sequence[str], *, hot_keys: bool = False
    ) -> DataFrame:
        """Return the current rows whose ``key`` appears in ``keys_df``, including internal columns.

        Rows with equal keys must have equal layout values, and ``keys_df`` must contain the columns
        used by the layout expressions.
        """
        parts = [
            part.searched_by(self.spec.layout)
            for part in self._parts(self._folder.current())
        ]
        bucket_ids_by_count = self._touched_buckets(
            keys_df, sorted({part.buckets for part in parts if part.files})
        )
        scans = [
            self._scan(paths).withColumn("part_no", lit(part_no))
            for part_no, part in enumerate(parts)
            if (paths := part.paths_with(bucket_ids_by_count.get(part.buckets, [])))
        ]
        if not scans:
            return self._resolve([])
        matched_df = filter_by_keys(
            union_all(scans), keys_df, key, hot_keys=hot_keys
        ).alias("stored")
        if delete_keys_sql := self._stacked(
            self.spec.key, [part.hidden_keys for part in parts]
        ):
            delete_keys_df = (
                self.spark.sql(delete_keys_sql)
                .alias("hidden")
                .hint(self._hiding_strategy(parts))
            )
            matched_df = matched_df.join(
                delete_keys_df, F.expr(self._is_hidden()), "anti"
            )
        return matched_df.drop("part_no")

    def create_if_absent(
        self, load_initial_rows: Callable[[], DataFrame] | None = None
    ) -> "StoredTable":
        """Create the table if needed and register it. ``load_initial_rows`` is called only for a new table."""
        version = self._folder.current()
        if version.number:
            self._register(self._parts(version))
        else:
            self._publish(
                [self._write_rows(load_initial_rows())] if load_initial_rows else [],
                version,
            )
        return self

    def replace(self, df: DataFrame, position: int | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        version = self._folder.current()
        return self._finish([self._write_rows(df)], version, position)

    def append(self, df: DataFrame, position: int | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        version = self._folder.current()
        return self._finish(
            [*self._parts(version), self._write_rows(df)], version, position
        )

    def merge(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        position: int | None = None,
    ) -> DataFrame:
        """Delete the existing rows whose key is in ``remove``, and insert ``df``.

        If ``remove`` is omitted, upsert ``df`` on the merge key.
        """
        version = self._folder.current()
        existing_parts = self._parts(version)
        new_part = self._write_rows(df)
        if not existing_parts:
            return self._finish([new_part], version, position)
        part_with_deletes = self._hiding(
            new_part, new_part.rows if remove is None else self._write_keys(remove)
        )
        return self._finish([*existing_parts, part_with_deletes], version, position)

    def compact(self) -> None:
        """Rewrite the table as a single part, so that reads need no anti join."""
        version = self._folder.current()
        self._publish(self._fold(self._parts(version), start=0), version)

    def unused_folders(self) -> list[str]:
        """List data directories the current version does not reference. Delete them only when no job is running."""
        referenced = {
            subfolder
            for part in self._parts(self._folder.current())
            for subfolder in part[:2]
        }
        return [
            self._folder.path(name)
            for name in self._folder.subfolders()
            if name not in referenced
        ]

    @staticmethod
    def _parts(version: Version) -> list[_Part]:
        return [_Part(*part) for part in version.contents.get("parts", [])]

    def _write(self, df: DataFrame) -> str:
        subfolder = self._folder.new_subfolder()
        df.write.parquet(self._folder.path(subfolder))
        return subfolder

    def _write_rows(self, df: DataFrame, laid_out: bool = True) -> _Part:
        spec = self.spec
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.selectExpr(
            *(_cast_to_field_sql(field.name, field) for field in self._schema)
        )
        if spec.layout:
            # Buckets correspond to Spark's shuffle partitions. AQE coalesces small adjacent partitions
            # and splits large ones, so each file covers a narrow bucket range.
            if not (laid_out and spec.arrives_laid_out):
                layout_columns = {
                    f"layout_{index}": F.expr(expr)
                    for index, expr in enumerate(spec.layout)
                }
                df = (
                    df.withColumns(layout_columns)
                    .hint("rebalance", *layout_columns)
                    .drop(*layout_columns)
                )
            df = df.withColumn("bucket", self._bucket(buckets))
        subfolder = self._write(
            df.sortWithinPartitions(*spec.order) if spec.order else df
        )
        bucket_ranges, row_count = (
            self._bucket_ranges(subfolder) if spec.layout else (None, None)
        )
        return _Part(
            subfolder,
            buckets=buckets,
            files=bucket_ranges,
            layout=spec.layout,
            row_count=row_count,
        )

    def _bucket(self, buckets: int) -> Column:
        return F.expr(f"pmod(hash({', '.join(self.spec.layout)}), {buckets})")

    def _bucket_ranges(
        self, subfolder: str
    ) -> tuple[dict[str, list[int]] | None, int | None]:
        """Return each file's min and max bucket and the total row count. Single-file parts are not scanned."""
        buckets_df = self.spark.read.schema("bucket int").parquet(
            self._folder.path(subfolder)
        )
        if len(buckets_df.inputFiles()) < 2:
            return None, None
        file_stats = (
            buckets_df.groupBy("_metadata.file_name")
            .agg(F.min("bucket"), F.max("bucket"), F.count("*"))
            .collect()
        )
        return {name: [low, high] for name, low, high, _ in file_stats}, sum(
            count for *_, count in file_stats
        )

    def _touched_buckets(
        self, keys_df: DataFrame, bucket_counts: list[int]
    ) -> dict[int, list[int]]:
        if not bucket_counts:
            return {}
        typed_df = keys_df.selectExpr(
            *(
                _cast_to_field_sql(field.name, field)
                for field in self._schema
                if field.name in keys_df.columns
            )
        )
        bucket_ids_df = typed_df.agg(
            *(sort_array(collect_set(self._bucket(count))) for count in bucket_counts)
        )
        return dict(zip(bucket_counts, bucket_ids_df.first(), strict=True))

    def _write_keys(self, df: DataFrame) -> str:
        return self._write(df.select(*self.spec.key).distinct())

    def _hiding(self, part: _Part, keys_folder: str) -> _Part:
        return part._replace(
            hidden_keys=keys_folder,
            hidden_bytes=measure_size_bytes(
                self._scan([keys_folder]).select(*self.spec.key)
            ),
        )

    def _finish(
        self, parts: list[_Part], version: Version, position: int | None
    ) -> DataFrame:
        written_df = self._scan([parts[-1].rows])
        if len(parts) > MAX_PARTS:
            parts = self._fold(parts, start=self._first_outgrown(parts))
        self._publish(parts, version, position)
        return written_df

    def _first_outgrown(self, parts: list[_Part]) -> int:
        """Return the compaction start index, skipping leading parts larger than all later parts combined."""
        row_counts = [self._scan([part.rows]).count() for part in parts]
        max_start = MAX_PARTS // 2
        return next(
            (
                index
                for index in range(max_start)
                if row_counts[index] <= sum(row_counts[index + 1 :])
            ),
            max_start,
        )

    def _fold(self, parts: list[_Part], start: int) -> list[_Part]:
        """Compact ``parts[start:]`` into a single part and return the updated part list."""
        retained_parts = parts[:start]
        parts_to_compact = parts[start:]
        key_folders = [
            part.hidden_keys for part in parts_to_compact if part.hidden_keys
        ]
        compacted_part = self._write_rows(
            self._resolve(parts_to_compact), laid_out=False
        )
        if retained_parts and key_folders:
            return [
                *retained_parts,
                self._hiding(compacted_part, self._write_keys(self._scan(key_folders))),
            ]
        return [*retained_parts, compacted_part]

    def _publish(
        self, parts: list[_Part], version: Version, position: int | None = None
    ) -> None:
        manifest = {**version.contents, "parts": parts}
        if position is not None:
            manifest["position"] = position
        self._folder.publish(manifest, after=version)
        self._register(parts)

    def _register(self, parts: list[_Part]) -> None:
        if self.catalog_name:
            public_columns = ", ".join(
                name for name in self._schema.names if name not in self.spec.internal
            )
            publish_view(
                self.spark,
                self.catalog_name,
                f"SELECT {public_columns} FROM ({self._query(parts)})",
            )

    def _scan(self, subfolders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *map(self._folder.path, subfolders)
        )

    def _resolve(self, parts: list[_Part]) -> DataFrame:
        if parts and not any(part.hidden_keys for part in parts):
            return self._scan([part.rows for part in parts])
        return self.spark.sql(self._query(parts))

    def _query(self, parts: list[_Part]) -> str:
        """Build the SQL query that unions ``parts`` and applies their delete keys."""
        if not parts:
            return f"SELECT {', '.join(_cast_to_field_sql('NULL', field) for field in self._schema)} WHERE false"
        data_sql = self._stacked(self._schema.names, [part.rows for part in parts])
        select_body = f"{', '.join(self._schema.names)} FROM ({data_sql}) stored"
        delete_keys_sql = self._stacked(
            self.spec.key, [part.hidden_keys for part in parts]
        )
        if not delete_keys_sql:
            return f"SELECT {select_body}"
        hint = f"/*+ {self._hiding_strategy(parts)}(hidden) */"
        return f"SELECT {hint} {select_body} ANTI JOIN ({delete_keys_sql}) hidden ON {self._is_hidden()}"

    def _stacked(self, columns: Sequence[str], subfolders: Sequence[str | None]) -> str:
        return " UNION ALL ".join(
            f"SELECT {', '.join(columns)}, {part_no} AS part_no FROM parquet.`{self._folder.path(subfolder)}`"
            for part_no, subfolder in enumerate(subfolders)
            if subfolder
        )

    def _hiding_strategy(self, parts: list[_Part]) -> str:
        can_broadcast = sum(
            part.hidden_bytes for part in parts
        ) <= MAX_BROADCAST_BYTES.of(self.spark)
        return "BROADCAST" if can_broadcast else "MERGE"

    def _is_hidden(self) -> str:
        if [self._schema[name].dataType for name in self.spec.key] == [LongType()]:
            # Spark rewrites ``<=>`` as a two-column join key, which is much slower to look up than a single long.
            delete_key, stored_key = (
                f"{alias}.{self.spec.key[0]}" for alias in ("hidden", "stored")
            )
            null_safe_equal = f"coalesce({delete_key} = {stored_key}, {delete_key} IS NULL AND {stored_key} IS NULL)"
            key_condition = f"coalesce({delete_key}, 0) = coalesce({stored_key}, 0) AND {null_safe_equal}"
        else:
            key_condition = " AND ".join(
                f"hidden.{name} <=> stored.{name}" for name in self.spec.key
            )
        return f"{key_condition} AND hidden.part_no > stored.part_no"


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. Avoids ``CREATE OR REPLACE``, which briefly drops the existing view."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _cast_to_field_sql(value: str, field: StructField) -> str:
    return f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"
