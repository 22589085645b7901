"""CSV and JSON exports for downstream consumers. Each export atomically replaces the previous one."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from chalkbook.functions.coercion import cast_or_fail
from chalkbook.sources.versions import VersionedFolder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so limit each file to about 100 MB.
_CSV_ROWS_PER_FILE = 2_000_000


@contextmanager
def new_export(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield an output directory that is committed as the current export only if the block succeeds."""
    folder = VersionedFolder(spark, target)
    version = folder.current()
    subfolder = folder.new_subfolder()
    yield folder.path(subfolder)
    folder.publish({"export": subfolder}, after=version)


def latest_export_path(spark: SparkSession, target: str) -> str:
    """Return the path of the latest committed export under ``target``."""
    folder = VersionedFolder(spark, target)
    manifest = folder.current().contents
    if not manifest:
        raise FileNotFoundError(f"Nothing has been exported to {target}.")
    return folder.path(manifest["export"])


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header row. Nulls and empty strings are written as empty fields."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header row, failing on a header mismatch, wrong field count or invalid cast."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    typed_columns = (cast_or_fail(field).alias(field.name) for field in schema)
    return reader.csv(path, schema=string_schema).select(*typed_columns)


def write_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write JSON Lines files, including null fields.

    Every line repeats all field names, so the files are many times larger when ``compression`` is ``"none"``.
    """
    df.write.json(path, ignoreNullFields=False, compression=compression)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files, failing on any record that does not match the schema."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
