"""Day type imputation for sessions with a missing or unrecognized day type."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    concat,
    count_if,
    element_at,
    explode,
    greatest,
    length,
    lit,
    sequence,
    transform,
)

from chalkbook.functions.display import display_name
from chalkbook.operators.relational import sort_merge_join, lookup_join
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import SESSION_KEY
from chalkbook.scratch import materialize

_NGRAM_LENGTH = 5


def day_type_fill(
    sets: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a ``predicted_day_type`` for every session outside the training set.

    The training set is the sessions up to ``cutoff`` with a day type in ``rules.day_types``. Each
    exercise name is assigned its most frequent day type. Its character n-grams also vote, with a
    combined weight of one session, which handles unseen misspellings.
    """
    sessions = materialize(sets.select(*SESSION_KEY).distinct())
    is_train = col("day_type").isin(rules.day_types).eqNullSafe(True) & (
        col("logged_date") <= cutoff
    )
    class_indices = range(len(rules.day_types))

    def aggregate_per_class(agg_func, array_col: str) -> Column:
        return array(*(agg_func(col(array_col)[index]) for index in class_indices))

    counts = array(
        *(
            count_if(is_train & (col("day_type") == day_type))
            for day_type in rules.day_types
        )
    )
    exercise_counts = materialize(
        sessions.groupBy("exercise").agg(counts.alias("counts"))
    )
    ngrams = exercise_counts.withColumn(
        "fragment", explode(_char_ngrams(display_name("exercise")))
    )
    class_totals = aggregate_per_class(F.sum, "counts").alias("seen")
    smoothed_total = aggregate("seen", lit(1.0), lambda acc, count: acc + count)
    class_probs = transform("seen", lambda count: count / smoothed_total).alias(
        "shares"
    )
    ngram_probs = (
        ngrams.groupBy("fragment").agg(class_totals).select("fragment", class_probs)
    )
    # The class priors vote as one extra n-gram, providing a fallback for names with no known n-grams.
    priors = exercise_counts.agg(class_totals).select(class_probs).first().shares
    votes = (
        F.sum(col("shares")[index]) + (priors[index] or 0.0) for index in class_indices
    )
    scores = (
        col("counts")[index] + vote / (F.count("*") + 1)
        for index, vote in enumerate(votes)
    )
    best_position = array_position("scores", array_max("scores")).cast("int")
    predictions = materialize(
        sort_merge_join(ngrams, ngram_probs, ["fragment"])
        .groupBy("exercise", "counts")
        .agg(array(*scores).alias("scores"))
        .select(
            "exercise",
            element_at(lit(rules.day_types), best_position).alias("predicted_day_type"),
        )
    )
    return lookup_join(sessions.filter(~is_train), predictions, ["exercise"])


def _char_ngrams(name: Column) -> Column:
    """Return the distinct character n-grams of a space-padded name."""
    padded = concat(lit(" "), name, lit(" "))
    starts = sequence(lit(1), greatest(length(padded) - _NGRAM_LENGTH + 1, lit(1)))
    return array_distinct(
        transform(starts, lambda start: padded.substr(start, lit(_NGRAM_LENGTH)))
    )
