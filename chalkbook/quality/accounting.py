"""Row count reconciliation between the raw tables, staging views and marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from chalkbook.models.staging import is_valid_row
from chalkbook.schemas import LogSpec
from chalkbook.sources.tables import TableSpec
from chalkbook.sources.warehouse import Warehouse

# Drop reason for each required column. A row's first null required column determines its reason.
DROP_REASONS = {
    "date": "no_date",
    "exercise": "no_exercise",
    "set_number": "no_set_number",
    "weight_lbs": "no_weight",
}


def audit_dropped_rows(warehouse: Warehouse, raw: DataFrame, log: LogSpec) -> DataFrame:
    """Count each athlete's raw rows by staging outcome and quarantine the dropped rows."""
    drop_reason = coalesce(
        *(when(col(name).isNull(), DROP_REASONS[name]) for name in log.required)
    )
    classified = raw.withColumn("reason", drop_reason)
    quarantine = warehouse.table(
        "quarantine", TableSpec(f"dropped_{log.name}", classified.schema)
    )
    quarantine.replace(classified.filter(~is_valid_row(log)))
    return classified.groupBy("athlete_id").agg(
        lit(log.name).alias("table_name"),
        count("*").alias("raw_rows"),
        *(
            count_if(col("reason") == name).alias(name)
            for name in DROP_REASONS.values()
        ),
        count_if(col("reason").isNull()).alias("staged_rows"),
    )


def compare_freshness(sets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare each athlete's set count and latest date between the staging view and the mart."""
    view_stats = sets.groupBy("athlete_id").agg(
        count("*").alias("view_sets"), F.max("logged_date").alias("view_last_date")
    )
    mart_stats = sessions.groupBy("athlete_id").agg(
        F.sum("sets_completed").alias("mart_sets"),
        F.max("logged_date").alias("mart_last_date"),
    )
    return (
        view_stats.join(mart_stats.hint("merge"), "athlete_id", "left")
        .fillna({"mart_sets": 0})
        .withColumn("is_behind", col("view_sets") != col("mart_sets"))
    )
