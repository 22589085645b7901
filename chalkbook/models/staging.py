"""Clean raw log rows into staged sets and readings.

The rules are SQL strings so that batch DataFrames, streams and published views can share them.
Rows are not deduplicated: a row logged twice counts twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import WEIGHT_LOG, WORKOUT_LOG, LogSpec

SET_VOLUME = "weight_lbs * reps"


def stage_sets(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows with a date, exercise and set number, and add the rule-derived columns and volume.

    Strings are lowercased and trimmed of spaces only, so blank strings become empty, not null.
    Columns outside the log schema, such as a feed's ``entry_id``, are passed through as leading columns.
    """
    return _stage_log(raw_df, WORKOUT_LOG, rules)


def stage_weights(raw_df: DataFrame) -> DataFrame:
    """Keep readings with a date and a weight. Implausible values are not filtered out."""
    return _stage_log(raw_df, WEIGHT_LOG, DEFAULT_RULES)


def build_staging_query(log: LogSpec, source: str, rules: Rules = DEFAULT_RULES) -> str:
    """Build the SQL query that stages ``log`` from the relation named ``source``."""
    return f"SELECT athlete_id, {', '.join(_staging_select_exprs(log, rules))} FROM {source} WHERE {_valid_row_sql(log)}"


def is_valid_row(log: LogSpec) -> Column:
    """Return whether a raw row passes the staging filter: all required columns are non-null."""
    return expr(_valid_row_sql(log))


def is_unilateral(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the cleaned ``exercise`` is listed as unilateral, regardless of the logged side."""
    return expr(_is_unilateral_sql("exercise", rules))


def expected_sets(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the expected number of sets per session for the cleaned ``exercise``."""
    return expr(_expected_sets_sql("exercise", rules))


def _stage_log(raw_df: DataFrame, log: LogSpec, rules: Rules) -> DataFrame:
    passthrough_cols = [name for name in raw_df.columns if name not in log.columns]
    return raw_df.filter(_valid_row_sql(log)).selectExpr(
        *passthrough_cols, *_staging_select_exprs(log, rules)
    )


def _valid_row_sql(log: LogSpec) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in log.required)


def _staging_select_exprs(log: LogSpec, rules: Rules) -> list[str]:
    cleaned = {
        name: f"lower(trim({name}))" if name in log.text_limits else name
        for name in log.columns
    }
    columns = {"logged_date": cleaned.pop("date"), **cleaned}
    if log is WORKOUT_LOG:
        columns["is_unilateral"] = _is_unilateral_sql(cleaned["exercise"], rules)
        columns["expected_sets"] = _expected_sets_sql(cleaned["exercise"], rules)
        columns["set_volume_lbs"] = SET_VOLUME
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def _is_unilateral_sql(exercise_expr: str, rules: Rules) -> str:
    names = ", ".join(map(_sql_literal, rules.unilateral_exercises))
    return f"{exercise_expr} IN ({names})" if names else "false"


def _expected_sets_sql(exercise_expr: str, rules: Rules) -> str:
    cases = " ".join(
        f"WHEN {_sql_literal(name)} THEN {sets:d}"
        for name, sets in rules.sets_by_exercise.items()
    )
    return (
        f"CASE {exercise_expr} {cases} ELSE {rules.default_sets:d} END"
        if cases
        else f"{rules.default_sets:d}"
    )


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
