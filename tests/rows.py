"""Helpers for building small test inputs."""

import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkbook.models.staging import stage_sets, stage_weights
from chalkbook.schemas import (
    EXERCISE_PLAN_SCHEMA,
    LOGS,
    UPLOADS_SCHEMA,
    WEIGHT_LOG,
    WORKOUT_LOG,
)

SCHEMAS = {
    **{log.name: log.schema for log in LOGS},
    **{log.feed_name: log.feed_schema for log in LOGS},
    "log_uploads": UPLOADS_SCHEMA,
    "exercise_plan": EXERCISE_PLAN_SCHEMA,
}

WORKOUT_HEADER = ",".join(WORKOUT_LOG.columns)
WEIGHT_HEADER = ",".join(WEIGHT_LOG.columns)


def day(number: int | None) -> date | None:
    """Return the date ``number`` days after Monday, 3 March 2025."""
    return None if number is None else date(2025, 3, 3) + timedelta(number)


def make_timestamp(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight on 8 March 2026, the day DST starts in New York."""
    return datetime(2026, 3, 8) + timedelta(minutes=minutes)


def lbs(weight: float | str | None) -> Decimal | None:
    return None if weight is None else Decimal(str(weight))


def lift(
    on=0,
    weight=100,
    reps=6,
    *,
    athlete=1,
    day_type="pull",
    exercise="row",
    side=None,
    number=1,
) -> tuple:
    """Build a workout log row."""
    return athlete, day(on), day_type, exercise, side, number, lbs(weight), reps


def reading(on=0, weight=180, *, athlete=1) -> tuple:
    """Build a weight log row."""
    return athlete, day(on), lbs(weight)


def make_entry(entry_id: int, minutes: float, log_row: tuple) -> tuple:
    """Build a feed entry from a log row."""
    return entry_id, log_row[0], make_timestamp(minutes), *log_row[1:]


def make_upload(
    upload_id: int,
    workout=WORKOUT_HEADER,
    weight=WEIGHT_HEADER,
    *,
    athlete=1,
    minutes=None,
) -> tuple:
    """Build an upload row. By default, its timestamp increases with ``upload_id``."""
    return (
        upload_id,
        athlete,
        make_timestamp(upload_id if minutes is None else minutes),
        workout,
        weight,
    )


def make_workout_csv(*reps: object) -> str:
    """Build workout CSV text with one row per value in ``reps``."""
    return "\n".join(
        [WORKOUT_HEADER, *(f"2025-03-03,pull,row,,1,100,{count}" for count in reps)]
    )


def make_weight_csv(*weights: object) -> str:
    """Build weight CSV text with one row per value in ``weights``."""
    return "\n".join([WEIGHT_HEADER, *(f"2025-03-03,{weight}" for weight in weights)])


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_sets_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return stage_sets(make_df(spark, WORKOUT_LOG.schema, rows))


def make_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return stage_weights(make_df(spark, WEIGHT_LOG.schema, rows))


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[column] for row in df.orderBy(*order_by or [column]).collect()]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(SCHEMAS[name], rows),
            data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir: Path | str) -> dict[str, list[tuple]]:
    """Read all input tables in ``data_dir`` and return their rows keyed by table name."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet", columns=schema.names)
        for name, schema in SCHEMAS.items()
    }
    return {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in tables.items()
    }


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))
