"""Formatting of labels, bands and captions for dashboards."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_date,
    datediff,
    lit,
    regexp_replace,
    replace,
    when,
)

from chalkbook.rules import DEFAULT_RULES, Rules


def exercise_label() -> Column:
    """Return ``exercise (side)``, or just the exercise name if it is bilateral (``side`` is null)."""
    return coalesce(concat("exercise", lit(" ("), "side", lit(")")), "exercise")


def display_name(label: Column | str) -> Column:
    """Replace the underscores in a name with spaces."""
    return replace(label, lit("_"), lit(" "))


def format_date(date_col: str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return col(date_col).cast("string")


def days_since(date_col: str, as_of: date | None) -> Column:
    """Return the days from ``date_col`` to ``as_of`` (today if None), negative for dates after ``as_of``."""
    return datediff(lit(as_of) if as_of else current_date(), date_col)


def urgency_band(days: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket the days since the last progress into ``fresh``, ``warning``, ``stale`` or ``no_data``."""
    return (
        when(days > rules.warning_days, "stale")
        .when(days > rules.fresh_days, "warning")
        .when(days.isNotNull(), "fresh")
        .otherwise("no_data")
    )


def recency_caption(days: Column) -> Column:
    """Format the days since the last progress as a human-readable caption."""
    days_ago_text = concat(
        days.cast("string"), when(days == 1, " day ago").otherwise(" days ago")
    )
    return coalesce(
        when(days == 0, "progressed today!"), days_ago_text, lit("no data yet")
    )


def plain_number(value: Column) -> Column:
    """Format a number with up to two decimal places and no exponent or trailing zeros, e.g. 170 or 170.5."""
    return regexp_replace(value.cast("decimal(38,2)").cast("string"), r"(\.00|0)$", "")
