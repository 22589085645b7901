"""Input schemas and grouping keys for training data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Null is a valid key value for both side and day type. A null side means the set is bilateral.
DAY_KEY = ("athlete_id", "logged_date")
SERIES_KEY = ("athlete_id", "exercise", "side")
SESSION_KEY = ("athlete_id", "logged_date", "day_type", "exercise", "side")

_ATHLETE_ID_FIELD = StructField("athlete_id", LongType())


@dataclass(frozen=True, eq=False)
class LogSpec:
    """Schema and source definitions for an athlete's workout or weight log.

    Attributes:
        name: Name of the raw table.
        feed_name: Name of the feed that delivers new records.
        upload_column: Upload column that holds the full log as CSV text.
        fields: Fields of a log record.
        required: Columns that must be non-null for a record to be usable.
        text_limits: Maximum length of each string column when loading a file, in characters.
    """

    name: str
    feed_name: str
    upload_column: str
    fields: tuple[StructField, ...]
    required: tuple[str, ...]
    text_limits: Mapping[str, int]

    @property
    def columns(self) -> list[str]:
        """Column names of a log record."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """Schema of the raw table."""
        return StructType([_ATHLETE_ID_FIELD, *self.fields])

    @property
    def feed_schema(self) -> StructType:
        """Schema of the feed. Rows with the same ``entry_id`` are redeliveries of one entry."""
        entry_id = StructField("entry_id", LongType())
        entered_at = StructField("entered_at", TimestampNTZType())
        return StructType([entry_id, _ATHLETE_ID_FIELD, entered_at, *self.fields])


WORKOUT_LOG = LogSpec(
    name="workout_log",
    feed_name="workout_feed",
    upload_column="workout_csv",
    fields=(
        StructField("date", DateType()),
        StructField("day_type", StringType()),
        StructField("exercise", StringType()),
        StructField("side", StringType()),
        StructField("set_number", IntegerType()),
        StructField("weight_lbs", DecimalType(6, 2)),
        StructField("reps", IntegerType()),
    ),
    required=("date", "exercise", "set_number"),
    text_limits={"day_type": 20, "exercise": 100, "side": 10},
)

WEIGHT_LOG = LogSpec(
    name="weight_log",
    feed_name="weight_feed",
    upload_column="weight_csv",
    fields=(
        StructField("date", DateType()),
        StructField("weight_lbs", DecimalType(5, 2)),
    ),
    required=("date", "weight_lbs"),
    text_limits={},
)

# Listed in upload load order.
LOGS = (WORKOUT_LOG, WEIGHT_LOG)

UPLOADS_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        _ATHLETE_ID_FIELD,
        StructField("uploaded_at", TimestampNTZType()),
        *(StructField(log.upload_column, StringType()) for log in LOGS),
    ]
)

EXERCISE_PLAN_SCHEMA = StructType(
    [
        StructField("exercise", StringType()),
        StructField("per_side", BooleanType()),
        StructField("planned_sets", IntegerType()),
        StructField("rep_low", IntegerType()),
        StructField("rep_high", IntegerType()),
    ]
)
