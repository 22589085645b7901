"""Reconcile a warehouse with both file uploads and incremental feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from chalkbook.concurrency import run_concurrently
from chalkbook.functions.numbers import total_volume
from chalkbook.models.marts import RECORD_MART, SESSION_MART, WEIGHT_MART
from chalkbook.operators.relational import union_all
from chalkbook.plans.build import build_models
from chalkbook.plans.load import LOAD_OUTCOMES, reload_athletes
from chalkbook.plans.merge import ingest_feed
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import LOGS, WEIGHT_LOG, WORKOUT_LOG, LogSpec
from chalkbook.sources.warehouse import Warehouse


def reconcile(
    warehouse: Warehouse,
    uploads: DataFrame,
    feeds: Mapping[LogSpec, DataFrame],
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Load each athlete's latest valid files and all later feed entries, then rebuild the models.

    Athletes without a file keep their existing rows, and all their feed entries are ingested. The
    operation is idempotent and does not depend on the arrival order of uploads and entries.
    """
    warehouse.create()
    reload_athletes(warehouse, uploads, *LOGS)
    run_concurrently(
        warehouse.spark, lambda log: ingest_feed(warehouse, feeds[log], log), feeds
    )
    build_models(warehouse, rules)


def athlete_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the current upload IDs, row counts and totals for every athlete known to the warehouse."""
    row_count = count("*")
    table_aggs: list[tuple[DataFrame, dict[str, Column]]] = [
        (
            warehouse.standing_files(WORKOUT_LOG).read(),
            {"workout_upload_id": F.max("upload_id")},
        ),
        (
            warehouse.standing_files(WEIGHT_LOG).read(),
            {"weight_upload_id": F.max("upload_id")},
        ),
        (warehouse.raw(WORKOUT_LOG).read(), {"workout_rows": row_count}),
        (warehouse.raw(WEIGHT_LOG).read(), {"weight_rows": row_count}),
        (warehouse.mart(WEIGHT_MART).read(), {"reading_count": row_count}),
        (warehouse.mart(SESSION_MART).read(), {"session_count": row_count}),
        (
            warehouse.mart(RECORD_MART).read(),
            {
                "record_count": count_if("is_weight_pr"),
                "total_volume_lbs": total_volume("total_volume_lbs"),
            },
        ),
    ]
    uploaders = warehouse.table("audit", LOAD_OUTCOMES).read().select("athlete_id")
    stats = [
        df.groupBy("athlete_id").agg(*(agg.alias(name) for name, agg in aggs.items()))
        for df, aggs in table_aggs
    ]
    metric_names = [name for _, aggs in table_aggs for name in aggs]
    return (
        union_all([uploaders, *stats])
        .groupBy("athlete_id")
        .agg(*(F.max(name).alias(name) for name in metric_names))
        .fillna(0, [name for name in metric_names if not name.endswith("upload_id")])
    )
