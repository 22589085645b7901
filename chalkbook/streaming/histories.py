"""Streaming jobs in which a late-arriving entry changes adjacent rows.

Each micro-batch reads the stored rows it can affect, recomputes them and merges them back.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    lit,
    make_dt_interval,
    struct,
)

from chalkbook.functions.dates import floor_to_interval
from chalkbook.functions.display import days_since
from chalkbook.functions.numbers import total_volume
from chalkbook.models.progress import last_progress
from chalkbook.models.records import is_new_record, delta_from_best
from chalkbook.models.sessions import session_totals
from chalkbook.models.staging import stage_sets, stage_weights
from chalkbook.operators.relational import lookup_join, union_all
from chalkbook.plans.merge import insert_readings
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import DAY_KEY, SERIES_KEY, SESSION_KEY
from chalkbook.scratch import cached
from chalkbook.sources.tables import TableSpec
from chalkbook.streaming.runner import LiveTable, StreamRunner, deduplicate_entries

WEIGHT_TREND = TableSpec(
    "weight_trend",
    """entry_id bigint, athlete_id bigint, logged_date date, weight_lbs decimal(5,2),
    weight_7day_avg_lbs decimal(6,2), weight_change_lbs decimal(6,2)""",
    key=DAY_KEY,
    layout=("athlete_id",),
    arrives_laid_out=True,
)

PROGRESS_SESSIONS = TableSpec(
    "progress_sessions",
    """athlete_id bigint, logged_date date, day_type string, exercise string, side string,
    sets_completed bigint, total_reps bigint, max_weight_lbs decimal(6,2)""",
    key=SESSION_KEY,
    layout=SERIES_KEY,
)

PROGRESS = TableSpec(
    "progress",
    """athlete_id bigint, exercise string, side string, day_type string,
    total_sessions bigint, last_progress_date date""",
    key=(*SERIES_KEY, "day_type"),
)

RECORD_ALERTS = TableSpec(
    "record_alerts",
    """entry_id bigint, athlete_id bigint, entered_at timestamp_ntz, logged_date date, exercise string,
    side string, weight_lbs decimal(6,2), prev_best_weight_lbs decimal(6,2), increase_lbs decimal(7,2)""",
    key=SERIES_KEY,
    layout=SERIES_KEY,
    arrives_laid_out=True,
)

HISTORICAL_BESTS = TableSpec(
    "old_bests",
    "athlete_id bigint, exercise string, side string, weight_lbs decimal(6,2)",
    layout=SERIES_KEY,
    arrives_laid_out=True,
)

GYM_VISITS = TableSpec(
    "gym_visits",
    """athlete_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
    entry_count bigint, volume_lbs decimal(27,2)""",
    key=("athlete_id", "started_at"),
)


def start_weight_trend_stream(
    runner: StreamRunner, feed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> LiveTable:
    """Maintain each reading's rolling average and change, recomputing rows that follow a backdated reading."""
    trend_table = runner.table(WEIGHT_TREND)

    def process_batch(batch_df: DataFrame, position: int) -> None:
        insert_readings(trend_table, batch_df, position, rules)

    readings_df = deduplicate_entries(stage_weights(feed_df.drop("entered_at")))
    return LiveTable(
        runner.once_per_batch(readings_df, trend_table, process_batch), trend_table.read
    )


def start_progress_stream(
    runner: StreamRunner, feed_df: DataFrame, as_of: date | None = None
) -> LiveTable:
    """Maintain the last progress date per series. ``days_since_progress`` is computed at read time."""
    sessions_table = runner.table(PROGRESS_SESSIONS)
    progress_table = runner.table(PROGRESS)

    def process_batch(batch_df: DataFrame) -> None:
        changed_df = sessions_table.merge(batch_df)
        progress_table.merge(
            last_progress(sessions_table.read_matching(changed_df, SERIES_KEY))
        )

    def read_progress() -> DataFrame:
        return progress_table.read().withColumn(
            "days_since_progress", days_since("last_progress_date", as_of)
        )

    totals_df = session_totals(deduplicate_entries(stage_sets(feed_df)))
    updates_df = totals_df.select(
        *SESSION_KEY, "sets_completed", "total_reps", "max_weight_lbs"
    )
    return LiveTable(
        runner.on_changes(updates_df, PROGRESS.name, process_batch), read_progress
    )


def start_record_alerts_stream(
    runner: StreamRunner, feed_df: DataFrame, history_df: DataFrame
) -> LiveTable:
    """Maintain alerts for entries whose weight exceeds all earlier entries and all sets in ``history_df``.

    New entries can only increase the running maximum, so a non-alert never becomes an alert and only
    alerts need to be stored. A redelivered entry cannot exceed its own weight, so no deduplication
    state is needed. ``history_df`` is read only the first time the stream starts.
    """
    alerts_table = runner.table(RECORD_ALERTS)
    max_weight = F.max("weight_lbs").alias("weight_lbs")
    bests_table = runner.table(HISTORICAL_BESTS).create_if_absent(
        lambda: history_df.groupBy(*SERIES_KEY).agg(max_weight)
    )
    # Historical bests have a null entered_at, so they sort before all entries.
    preceding_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(asc_nulls_first("entered_at"), "entry_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def process_batch(batch_df: DataFrame) -> None:
        # Only the first entry at each weight can be an alert, which bounds the row count for hot keys.
        candidates_df = (
            batch_df.groupBy(*SERIES_KEY, "weight_lbs")
            .agg(F.min(struct("entered_at", "entry_id", "logged_date")).alias("first"))
            .select(*SERIES_KEY, "weight_lbs", "first.*")
        )
        with cached(candidates_df):
            existing_dfs = [
                table.read_matching(candidates_df, SERIES_KEY)
                for table in (alerts_table, bests_table)
            ]
            records_df = (
                union_all([*existing_dfs, candidates_df])
                .withColumn(
                    "prev_best_weight_lbs", F.max("weight_lbs").over(preceding_window)
                )
                .filter(
                    col("entry_id").isNotNull()
                    & is_new_record("weight_lbs", "prev_best_weight_lbs")
                )
                .withColumn(
                    "increase_lbs",
                    delta_from_best("weight_lbs", "prev_best_weight_lbs"),
                )
            )
            alerts_table.merge(records_df, remove=candidates_df)

    weighted_sets_df = stage_sets(feed_df).filter("weight_lbs IS NOT NULL")
    return LiveTable(
        runner.on_changes(weighted_sets_df, RECORD_ALERTS.name, process_batch),
        alerts_table.read,
    )


def start_gym_visits_stream(
    runner: StreamRunner, feed_df: DataFrame, gap_minutes: int = 30
) -> LiveTable:
    """Sessionize each athlete's entries into visits, with at most ``gap_minutes`` between consecutive entries.

    Open visits are also stored, and a late entry that bridges two visits merges them.
    """
    visits_table = runner.table(GYM_VISITS)
    max_gap = make_dt_interval(mins=lit(gap_minutes))
    visit_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("entry_count").alias("entry_count"),
        total_volume("volume_lbs").alias("volume_lbs"),
    ]
    athlete_window = Window.partitionBy("athlete_id").orderBy("started_at")
    prev_end = F.max("ended_at").over(
        athlete_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def process_batch(batch_df: DataFrame, position: int) -> None:
        # Entries in the same time bucket are less than max_gap apart, so they can be pre-aggregated
        # before the shuffle. This leaves a few rows per day, even for a very active account.
        buckets_df = batch_df.groupBy(
            "athlete_id", floor_to_interval("started_at", gap_minutes)
        ).agg(*visit_aggs)
        cutoffs_df = batch_df.groupBy("athlete_id").agg(
            (F.min("started_at") - max_gap).alias("reopens_from")
        )
        # The batch-wide lower bound is pushed down to the scan, which skips the files of older visits.
        recent_df = visits_table.read().filter(
            col("ended_at") >= cutoffs_df.agg(F.min("reopens_from")).scalar()
        )
        reopened_df = lookup_join(
            recent_df, cutoffs_df, ["athlete_id"], hot_keys=False
        ).filter("ended_at >= reopens_from")
        visits_df = (
            union_all(df.select(*batch_df.columns) for df in (reopened_df, buckets_df))
            .withColumn("follows_pause", col("started_at") > prev_end + max_gap)
            .withColumn("visit_no", count_if("follows_pause").over(athlete_window))
            .groupBy("athlete_id", "visit_no")
            .agg(*visit_aggs)
        )
        visits_table.merge(visits_df, remove=reopened_df, position=position)

    single_entry_visits_df = deduplicate_entries(feed_df).select(
        "athlete_id",
        col("entered_at").alias("started_at"),
        col("entered_at").alias("ended_at"),
        lit(1).alias("entry_count"),
        (col("weight_lbs") * col("reps")).alias("volume_lbs"),
    )
    return LiveTable(
        runner.once_per_batch(single_entry_visits_df, visits_table, process_batch),
        visits_table.read,
    )
