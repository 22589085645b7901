"""Summary statistics for each athlete."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from chalkbook.functions.display import (
    format_date,
    days_since,
    display_name,
    exercise_label,
    plain_number,
)
from chalkbook.functions.numbers import (
    cents,
    pair_sort_key,
    round_to_tenth,
    total_volume,
)
from chalkbook.models.days import training_days
from chalkbook.models.progress import with_progress
from chalkbook.operators.relational import union_all


def weight_endpoints(readings: DataFrame) -> DataFrame:
    """Return each athlete's first weight, first reading date and latest weight."""
    sort_key = pair_sort_key(unix_date("logged_date"), cents("weight_lbs"))
    return readings.groupBy("athlete_id").agg(
        min_by("weight_lbs", sort_key).alias("start_weight"),
        F.min("logged_date").alias("start_date"),
        max_by("weight_lbs", sort_key).alias("current_weight"),
    )


def training_totals(sets: DataFrame) -> DataFrame:
    """Return each athlete's number of training dates (``total_sessions``) and total volume."""
    return (
        training_days(sets)
        .groupBy("athlete_id")
        .agg(
            count("*").alias("total_sessions"),
            total_volume("volume_lbs").alias("total_volume"),
        )
    )


def last_progress_by_label(sessions: DataFrame) -> DataFrame:
    """Return the latest date weight or reps increased, per athlete and exercise label. Added sets don't count."""
    return (
        with_progress(sessions)
        .filter("gained_weight_or_reps")
        .groupBy("athlete_id", exercise_label().alias("exercise_label"))
        .agg(F.max("logged_date").alias("last_progress_date"))
    )


def most_stale_exercise(sessions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each athlete's exercise label with the oldest progress date, breaking ties by name."""
    stalest_df = (
        last_progress_by_label(sessions).groupBy("athlete_id").agg(_stalest_label())
    )
    return stalest_df.select("athlete_id", *_staleness_columns(as_of))


def summary_stats(
    readings: DataFrame,
    sessions: DataFrame,
    as_of: date | None = None,
    progress_dates: DataFrame | None = None,
) -> DataFrame:
    """Return one summary row per athlete in either log, filling missing values with 0 or an empty string.

    Sessions are scanned once and aggregated by date and by label in the same pass. Pass precomputed
    ``progress_dates`` to avoid recomputing progress from the sessions.
    """
    training_df = (
        _daily_volume_and_progress(sessions, progress_dates)
        .groupBy("athlete_id")
        .agg(
            count("logged_date").alias("total_sessions"),
            total_volume("volume").alias("total_volume"),
            _stalest_label(),
        )
    )
    start_weight = col("start_weight").cast("double")
    current_weight = col("current_weight").cast("double")
    return (
        training_df.join(weight_endpoints(readings), "athlete_id", "full")
        .select(
            "athlete_id",
            start_weight,
            current_weight,
            round_to_tenth(current_weight - start_weight).alias("weight_change"),
            "total_sessions",
            "total_volume",
            format_date("start_date"),
            *_staleness_columns(as_of),
        )
        .fillna(0)
        .fillna("")
    )


def build_summary_cards(stats: DataFrame) -> DataFrame:
    """Build four display cards for each row of ``summary_stats``."""
    sign_prefix = when(col("weight_change") > 0, "+").otherwise("")
    stale_days = when(col("most_stale_days") == 0, "\N{EM DASH}").otherwise(
        _format_number_column("most_stale_days")
    )
    cards = array(
        _card_struct(
            "current weight",
            headline=format_string("%s lbs", _format_number_column("current_weight")),
            caption=format_string(
                "started %s lbs", _format_number_column("start_weight")
            ),
            delta=format_string(
                "%s%s lbs", sign_prefix, _format_number_column("weight_change")
            ),
        ),
        _card_struct(
            "total sessions",
            headline=_format_number_column("total_sessions"),
            caption=format_string("since %s", "start_date"),
        ),
        _card_struct(
            "total volume",
            headline=format_string(
                "%sk lbs",
                plain_number(F.round(col("total_volume").cast("double") / 1000)),
            ),
            caption=lit("all exercises"),
        ),
        _card_struct(
            "needs attention",
            headline=format_string("%s days", stale_days),
            caption=display_name("most_stale"),
        ),
    )
    return stats.select("athlete_id", inline(cards))


def _daily_volume_and_progress(
    sessions: DataFrame, progress_dates: DataFrame | None
) -> DataFrame:
    """Return one ``volume`` row per training day and one ``last_progress_date`` row per exercise label."""
    date_key = ["athlete_id", "logged_date"]
    label_key = ["athlete_id", "exercise_label"]
    volume = F.sum("total_volume_lbs").alias("volume")
    last_progress = F.max("last_gain_date").alias("last_progress_date")
    if progress_dates is not None:
        progress_df = (
            progress_dates.withColumn("exercise_label", exercise_label())
            .groupBy(*label_key)
            .agg(last_progress)
        )
        return union_all([sessions.groupBy(*date_key).agg(volume), progress_df])
    gain_date = when(col("gained_weight_or_reps"), col("logged_date"))
    return (
        with_progress(sessions)
        .withColumns({"exercise_label": exercise_label(), "last_gain_date": gain_date})
        .groupingSets([date_key, label_key], *date_key, "exercise_label")
        .agg(volume, last_progress)
        .withColumn("volume", when(col("logged_date").isNotNull(), col("volume")))
    )


def _stalest_label() -> Column:
    """Return an aggregate expression that selects the label with the earliest ``last_progress_date``."""
    label_progress = when(
        col("exercise_label").isNotNull(),
        struct("last_progress_date", "exercise_label"),
    )
    return F.min(label_progress).alias("oldest")


def _staleness_columns(as_of: date | None) -> list[Column]:
    stale_days = days_since("oldest.last_progress_date", as_of)
    return [
        col("oldest.exercise_label").alias("most_stale"),
        stale_days.alias("most_stale_days"),
    ]


def _format_number_column(name: str) -> Column:
    return plain_number(col(name))


def _card_struct(
    name: str, headline: Column, caption: Column, delta: Column | None = None
) -> Column:
    return struct(
        lit(name).alias("card"),
        headline.alias("headline"),
        caption.alias("caption"),
        lit(delta).cast("string").alias("delta"),
    )
