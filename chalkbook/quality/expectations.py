"""Validate the models against their documented value ranges and grains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from chalkbook.concurrency import run_concurrently
from chalkbook.operators.relational import lookup_join, union_all
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import DAY_KEY, SERIES_KEY
from chalkbook.sources.tables import TableSpec
from chalkbook.sources.warehouse import Warehouse


def run_model_tests(
    warehouse: Warehouse,
    sets: DataFrame,
    readings: DataFrame,
    sessions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the model tests and return one row per test with tested and failing row counts and pass status.

    Each model's failing rows are written to a quarantine table, once per failed test.
    Failures are reported rather than raised, and the models are never modified.
    """
    duplicate_days = (
        readings.groupBy(*DAY_KEY)
        .agg(count("*").alias("same_day"))
        .filter("same_day > 1")
    )
    series_day_window = Window.partitionBy(*SERIES_KEY, "logged_date")
    suites = [
        ("failing_sets", sets, _set_expectations(rules)),
        (
            "failing_readings",
            lookup_join(readings, duplicate_days, DAY_KEY, "left"),
            {"one_reading_per_day": col("same_day").isNull()},
        ),
        (
            "failing_sessions",
            sessions.withColumn("same_day", count("*").over(series_day_window)),
            {"one_session_per_day": col("same_day") == 1},
        ),
    ]
    return union_all(
        run_concurrently(
            warehouse.spark, lambda suite: _run_expectations(warehouse, *suite), suites
        )
    )


def _set_expectations(rules: Rules) -> dict[str, Column]:
    return {
        "day_type_listed": col("day_type").isin(rules.day_types),
        "side_listed": col("side").isNull() | col("side").isin(*rules.sides),
        "set_number_planned": col("set_number").between(1, col("expected_sets")),
        "weight_valid": col("weight_lbs") >= 0,
        "reps_valid": col("reps") >= 1,
    }


def _run_expectations(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    expectations: dict[str, Column],
) -> DataFrame:
    """Evaluate all expectations in a single pass. A false or null result counts as a failure."""
    failed_tests = array(
        *(
            when(~condition.eqNullSafe(True), name)
            for name, condition in expectations.items()
        )
    )
    failing_rows = df.select(explode(failed_tests).alias("test_name"), "*").filter(
        "test_name IS NOT NULL"
    )
    quarantined = warehouse.table(
        "quarantine", TableSpec(table_name, failing_rows.schema)
    ).replace(failing_rows)

    totals = df.agg(count("*").alias("rows_tested")).withColumn(
        "test_name", explode(lit(list(expectations)))
    )
    return (
        union_all([totals, quarantined.select("test_name", lit(True).alias("fails"))])
        .groupBy("test_name")
        .agg(
            F.max("rows_tested").alias("rows_tested"),
            count("fails").alias("rows_failing"),
        )
        .withColumn("passed", col("rows_failing") == 0)
    )
