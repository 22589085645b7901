"""Table specs and row builders for the weight, session and record marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chalkbook.models.records import personal_records
from chalkbook.models.sessions import partitioned_session_totals, evaluate_sessions
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import DAY_KEY, SERIES_KEY, SESSION_KEY
from chalkbook.sources.tables import TableSpec

WEIGHT_MART = TableSpec(
    "fct_daily_weight",
    """athlete_id bigint, logged_date date, weight_lbs decimal(5,2),
    weight_7day_avg_lbs decimal(6,2), weight_change_lbs decimal(6,2), row_no bigint""",
    key=DAY_KEY,
    order=(*DAY_KEY, "weight_lbs"),
    # After a merge, row_no is only valid for ordering readings within a single day.
    internal=("row_no",),
    layout=("athlete_id",),
    arrives_laid_out=True,
)

SESSION_MART = TableSpec(
    "fct_workout_session",
    """athlete_id bigint, logged_date date, day_type string, exercise string, side string,
    is_unilateral boolean, expected_sets int, sets_completed bigint, total_reps bigint,
    max_weight_lbs decimal(6,2), avg_weight_lbs decimal(7,2), total_volume_lbs decimal(27,2),
    all_sets_in_rep_range boolean, completed_all_sets boolean,
    weighed_sets bigint, weight_sum_lbs decimal(18,2), min_reps int, max_reps int, merged_sets bigint""",
    key=SESSION_KEY,
    order=(*DAY_KEY, "exercise", "side"),
    internal=("weighed_sets", "weight_sum_lbs", "min_reps", "max_reps", "merged_sets"),
    layout=SERIES_KEY,
    arrives_laid_out=True,
)

# Once a merge recomputes a session (``redone``), these hold its values from the last full build, if any.
BASELINE_RECORD_COLUMNS = {
    "old_weight": "max_weight_lbs",
    "old_best": "prev_best_weight_lbs",
    "was_record": "is_weight_pr",
}

RECORD_MART = TableSpec(
    "fct_pr_tracker",
    """athlete_id bigint, logged_date date, exercise string, side string,
    max_weight_lbs decimal(6,2), prev_best_weight_lbs decimal(6,2),
    total_volume_lbs decimal(27,2), prev_best_volume_lbs decimal(27,2), total_reps bigint,
    weight_rank bigint, is_weight_pr boolean, weight_pr_increase_lbs decimal(7,2), day_type string,
    redone boolean, old_weight decimal(6,2), old_best decimal(6,2), was_record boolean""",
    key=SERIES_KEY,
    order=(*SERIES_KEY, "logged_date"),
    internal=("day_type", "redone", *BASELINE_RECORD_COLUMNS),
    layout=SERIES_KEY,
    arrives_laid_out=True,
)


def session_mart_rows(sets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build session rows with the totals needed for incremental merges; ``merged_sets`` counts sets merged later.

    Sets are repartitioned by series so that one shuffle serves both the aggregation and the storage layout.
    """
    totals = partitioned_session_totals(sets, lambda df: df.repartition(*SERIES_KEY))
    return evaluate_sessions(totals, rules).withColumn("merged_sets", lit(0))


def build_record_mart(sessions: DataFrame) -> DataFrame:
    """Compute the record history for a full build, with ``redone`` false and the baseline columns null."""
    merge_defaults = {
        "redone": lit(False),
        **dict.fromkeys(BASELINE_RECORD_COLUMNS, lit(None)),
    }
    return personal_records(sessions).withColumns(merge_defaults)
