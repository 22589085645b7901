"""Exercise picker options and the time series for their charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from chalkbook.functions.display import format_date, display_name, exercise_label
from chalkbook.functions.numbers import VOLUME_TYPE
from chalkbook.operators.ordered import number_rows
from chalkbook.reports.listings import METRICS
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.scratch import materialize


def exercise_catalog(sets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct exercise labels per athlete and configured day type, numbered in sort order.

    Accepts either sets or sessions as input.
    """
    labels = (
        sets.filter(col("day_type").isin(rules.day_types))
        .select("athlete_id", "day_type", exercise_label().alias("exercise_label"))
        .distinct()
    )
    numbered = number_rows(
        materialize(labels), ["athlete_id", "day_type"], ["exercise_label"]
    )
    return numbered.withColumn("display_name", display_name("exercise_label"))


def metric_series(sessions: DataFrame) -> DataFrame:
    """Return one chart point per session and metric, numbered per exercise label across all day types."""
    # As with a series, the number of dates bounds each label's partition size.
    # Number the points before the unpivot multiplies the row count.
    order = map(asc_nulls_last, ("logged_date", "exercise", "side", "day_type"))
    label_window = Window.partitionBy("athlete_id", "exercise_label").orderBy(*order)
    return (
        sessions.withColumn("exercise_label", exercise_label())
        .select(
            "athlete_id",
            "exercise_label",
            row_number().over(label_window).cast("long").alias("point_no"),
            format_date("logged_date").alias("date"),
            *(
                col(source_col).cast(VOLUME_TYPE).alias(metric)
                for source_col, metric in METRICS.items()
            ),
        )
        .unpivot(
            ["athlete_id", "exercise_label", "point_no", "date"],
            None,
            "metric",
            "metric_value",
        )
        .select(
            "athlete_id", "exercise_label", "metric", "point_no", "date", "metric_value"
        )
    )
