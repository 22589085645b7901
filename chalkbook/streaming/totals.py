"""Streaming jobs backed by Spark's state store. The cost of a batch depends on its size, not on the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from chalkbook.functions.dates import floor_to_interval
from chalkbook.functions.numbers import total_volume
from chalkbook.models.sessions import workout_sessions
from chalkbook.models.staging import is_valid_row, stage_sets, stage_weights
from chalkbook.operators.relational import union_all
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import DAY_KEY, SESSION_KEY, WORKOUT_LOG
from chalkbook.sources.tables import TableSpec
from chalkbook.streaming.runner import LiveTable, StreamRunner, deduplicate_entries

SESSIONS = TableSpec(
    "sessions",
    """athlete_id bigint, logged_date date, day_type string, exercise string, side string,
    sets_completed bigint, total_reps bigint, max_weight_lbs decimal(6,2), avg_weight_lbs decimal(7,2),
    total_volume_lbs decimal(27,2), all_sets_in_rep_range boolean, completed_all_sets boolean""",
    key=SESSION_KEY,
)

HOURLY_ENTRIES = TableSpec(
    "hourly_entries",
    """hour_start timestamp_ntz, delivery_count bigint, entry_count bigint, athlete_count bigint,
    backdated_count bigint, unusable_count bigint""",
    key=("hour_start",),
)

TRAINING_WEIGH_INS = TableSpec(
    "training_weigh_ins",
    """athlete_id bigint, logged_date date, set_count bigint, volume_lbs decimal(27,2),
    body_weight_lbs decimal(5,2), weighed_at timestamp_ntz""",
    key=DAY_KEY,
)


def start_staged_sets_stream(
    runner: StreamRunner, feed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> LiveTable:
    """Clean and deduplicate valid entries and append them to a Parquet table."""
    sets_df = deduplicate_entries(stage_sets(feed_df, rules))
    output_path = f"{runner.warehouse.folder('live')}/staged_sets"
    query = runner.start(
        sets_df.writeStream.format("parquet").option("path", output_path), "staged_sets"
    )
    return LiveTable(
        query,
        lambda: feed_df.sparkSession.read.schema(sets_df.schema).parquet(output_path),
    )


def start_sessions_stream(
    runner: StreamRunner, feed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> LiveTable:
    """Maintain session totals. A backdated set updates the session it belongs to."""
    table = runner.table(SESSIONS)
    sessions_df = workout_sessions(
        deduplicate_entries(stage_sets(feed_df, rules)), rules
    )
    return LiveTable(
        runner.on_changes(sessions_df, SESSIONS.name, table.merge), table.read
    )


def start_hourly_entries_stream(runner: StreamRunner, feed_df: DataFrame) -> LiveTable:
    """Maintain hourly counts of deliveries, entries, athletes, and backdated and invalid entries."""
    deliveries_df = feed_df.withColumn(
        "hour_start", floor_to_interval("entered_at", minutes=60)
    )
    entries_df = deduplicate_entries(deliveries_df).select(
        "hour_start",
        (col("date") < col("entered_at").cast("date")).alias("backdated"),
        is_valid_row(WORKOUT_LOG).alias("usable"),
    )
    # Streaming does not support exact distinct counts, so deduplicate by hour and athlete before counting.
    athletes_df = deliveries_df.select("hour_start", "athlete_id").dropDuplicates()
    hourly_df = (
        union_all(
            [
                deliveries_df.select("hour_start", lit(True).alias("delivered")),
                entries_df,
                athletes_df,
            ]
        )
        .groupBy("hour_start")
        .agg(
            count("delivered").alias("delivery_count"),
            count("usable").alias("entry_count"),
            count("athlete_id").alias("athlete_count"),
            count_if("backdated").alias("backdated_count"),
            count_if(~col("usable")).alias("unusable_count"),
        )
    )
    table = runner.table(HOURLY_ENTRIES)
    return LiveTable(
        runner.on_changes(hourly_df, HOURLY_ENTRIES.name, table.merge), table.read
    )


def start_training_weigh_ins_stream(
    runner: StreamRunner, workout_df: DataFrame, weight_df: DataFrame
) -> LiveTable:
    """Maintain each training day's totals along with the first weigh-in entered for that date.

    Both feeds are unioned into a single aggregation. Unlike a stream-stream outer join, this needs no
    watermark and keeps one state row per athlete and day. A duplicate reading cannot change which was first.
    """
    sets_df = deduplicate_entries(stage_sets(workout_df)).select(
        *DAY_KEY, "set_number", "set_volume_lbs"
    )
    reading = struct("entered_at", "entry_id", "weight_lbs").alias("reading")
    daily_df = (
        union_all([sets_df, stage_weights(weight_df).select(*DAY_KEY, reading)])
        .groupBy(*DAY_KEY)
        .agg(
            count("set_number").alias("set_count"),
            total_volume().alias("volume_lbs"),
            F.min("reading")["weight_lbs"].alias("body_weight_lbs"),
            F.min("reading")["entered_at"].alias("weighed_at"),
        )
        .filter("set_count > 0")
    )
    table = runner.table(TRAINING_WEIGH_INS)
    return LiveTable(
        runner.on_changes(daily_df, TRAINING_WEIGH_INS.name, table.merge), table.read
    )
