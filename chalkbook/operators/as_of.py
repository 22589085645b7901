"""As-of join: match each row to the latest state known at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def join_as_of(
    events: DataFrame, states: DataFrame, join_keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each event to the latest state with the same ``join_keys`` at or before its ``time_col``.

    State columns are null if there is no match. Both sides are unioned and forward-filled, avoiding a
    range join. Reduce each side to one row per key and time first to bound the window partition size.
    """
    state_columns = [
        name for name in states.columns if name not in (*join_keys, time_col)
    ]
    timeline = events.unionByName(
        states.select(*join_keys, time_col, struct(*state_columns).alias("_state")),
        allowMissingColumns=True,
    )
    is_event = col("_state").isNull()
    window = (
        Window.partitionBy(*join_keys)
        .orderBy(time_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_latest", last("_state", ignorenulls=True).over(window))
        .filter(is_event)
        .select(*events.columns, "_latest.*")
    )
