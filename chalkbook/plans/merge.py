"""Incrementally merge new and back-dated entries into stored tables, with the same result as a full rebuild.

Only the stored rows that the entries can affect are read, recomputed and written.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr, lit, when

from chalkbook.models.marts import (
    RECORD_MART,
    SESSION_MART,
    BASELINE_RECORD_COLUMNS,
    WEIGHT_MART,
)
from chalkbook.models.records import RECORD_METRICS, personal_records
from chalkbook.models.sessions import (
    combine_totals,
    deal_for_windows,
    evaluate_sessions,
    session_totals,
)
from chalkbook.models.staging import stage_sets, stage_weights
from chalkbook.models.weight import daily_weight, trend_lookback_rows
from chalkbook.operators.relational import lookup_join, union_all
from chalkbook.plans.journal import Journal
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import (
    DAY_KEY,
    SERIES_KEY,
    SESSION_KEY,
    WEIGHT_LOG,
    WORKOUT_LOG,
    LogSpec,
)
from chalkbook.scratch import cached
from chalkbook.sources.tables import StoredTable
from chalkbook.sources.warehouse import Warehouse


def apply_feeds(
    warehouse: Warehouse,
    workout_feed_df: DataFrame,
    weight_feed_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Update both raw tables and all three marts of a built warehouse from the feeds.

    An entry that is no newer than the athlete's loaded file is already in that file and is skipped.
    """
    for log, feed_df in ((WORKOUT_LOG, workout_feed_df), (WEIGHT_LOG, weight_feed_df)):
        ingest_feed(warehouse, feed_df, log)
    merge_sessions(warehouse, rules)
    merge_records(warehouse)
    merge_weights(warehouse, rules)


def ingest_feed(warehouse: Warehouse, feed_df: DataFrame, log: LogSpec) -> None:
    """Record a feed in the journal and append its new entries to the raw table."""
    journal = Journal(warehouse, log)
    table = warehouse.raw(log)
    journal.record(feed_df)
    if backlog := journal.backlog(table):
        table.append(backlog.rows, backlog.position)


def merge_sessions(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Merge the journal's new sets into the stored session totals."""
    table = warehouse.mart(SESSION_MART)
    if backlog := Journal(warehouse, WORKOUT_LOG).backlog(table):
        new_df = session_totals(stage_sets(backlog.rows)).withColumn(
            "merged_sets", col("sets_completed")
        )
        with cached(new_df):
            existing_df = table.read_matching(new_df, SESSION_KEY).select(
                *new_df.columns
            )
            totals_df = combine_totals(
                existing_df.unionByName(new_df).repartition(*SESSION_MART.layout)
            )
            table.merge(evaluate_sessions(totals_df, rules), position=backlog.position)


def merge_records(warehouse: Warehouse) -> None:
    """Recompute the personal record history of every series that has new sets in the journal.

    A single heavy back-dated set can change the rank or previous best of any session in its series.
    """
    table = warehouse.mart(RECORD_MART)
    if backlog := Journal(warehouse, WORKOUT_LOG).backlog(table):
        baseline_cols = [
            expr(f"if(redone, {baseline}, {current}) AS {baseline}")
            for baseline, current in BASELINE_RECORD_COLUMNS.items()
        ]
        with cached(
            session_totals(stage_sets(backlog.rows)).select(
                *SESSION_KEY, *RECORD_METRICS
            )
        ) as new_df:
            existing_df = table.read_matching(new_df, SERIES_KEY).select(
                *new_df.columns, *baseline_cols
            )
            sessions_df = combine_totals(
                deal_for_windows(union_all([existing_df, new_df])),
                carried=BASELINE_RECORD_COLUMNS,
            )
            recomputed_df = personal_records(
                sessions_df, carried=BASELINE_RECORD_COLUMNS
            ).withColumn("redone", lit(True))
            table.merge(recomputed_df, remove=new_df, position=backlog.position)


def merge_weights(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Merge the journal's new readings into the weight mart."""
    table = warehouse.mart(WEIGHT_MART)
    if backlog := Journal(warehouse, WEIGHT_LOG).backlog(table):
        insert_readings(table, stage_weights(backlog.rows), backlog.position, rules)


def insert_readings(
    trend_table: StoredTable,
    new_df: DataFrame,
    position: int,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Insert readings into a stored trend and recompute the subsequent rolling averages and changes.

    Every logged date has at least one reading, so the rolling window size bounds how many later
    logged dates a new reading can affect. Those dates are rewritten, and the same number of earlier
    dates are read as lookback.
    """
    existing_df = trend_table.read_matching(
        new_df, ["athlete_id"], hot_keys=True
    ).select(*new_df.columns)
    readings_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    date_window = Window.partitionBy("athlete_id").orderBy("logged_date")
    lookback = trend_lookback_rows(rules)
    nearby_days_df = (
        readings_df.groupBy(*DAY_KEY)
        .agg(bool_or("is_new").alias("has_new"))
        .select(
            *DAY_KEY,
            bool_or("has_new")
            .over(date_window.rowsBetween(-lookback, 0))
            .alias("affected"),
            bool_or("has_new")
            .over(date_window.rowsBetween(-lookback, lookback))
            .alias("needed"),
        )
        .filter("needed")
    )
    with cached(nearby_days_df), cached(
        lookup_join(readings_df, nearby_days_df, DAY_KEY)
    ) as nearby_readings_df:
        recomputed_df = daily_weight(nearby_readings_df, rules).filter("affected")
        trend_table.merge(
            recomputed_df, remove=nearby_days_df.filter("affected"), position=position
        )


def session_merge_outcomes(mart_df: DataFrame) -> DataFrame:
    """Label each stored session as ``inserted``, ``updated`` or ``unchanged`` since the last full build."""
    merged_sets = col("merged_sets")
    outcome = (
        when(merged_sets == 0, "unchanged")
        .when(merged_sets < col("sets_completed"), "updated")
        .otherwise("inserted")
    )
    return mart_df.select(
        *SESSION_KEY,
        outcome.alias("outcome"),
        "sets_completed",
        "total_reps",
        "max_weight_lbs",
        "avg_weight_lbs",
        "total_volume_lbs",
        "all_sets_in_rep_range",
    )


def changed_personal_records(mart_df: DataFrame) -> DataFrame:
    """Return the sessions from the last full build whose weight or previous best was changed by later merges."""
    column_renames = {
        "max_weight_lbs": "new_weight",
        "prev_best_weight_lbs": "new_best",
        "is_weight_pr": "is_record",
    }
    return (
        mart_df.withColumnsRenamed(column_renames)
        .filter(
            "was_record IS NOT NULL AND NOT (old_weight <=> new_weight AND old_best <=> new_best)"
        )
        .select(
            *SESSION_KEY,
            "old_weight",
            "new_weight",
            "old_best",
            "new_best",
            "was_record",
            "is_record",
        )
    )
