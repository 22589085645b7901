"""Tests for the column expression helpers."""

from datetime import datetime
from decimal import ROUND_HALF_UP
from itertools import product

from pyspark.sql.functions import col

from chalkbook.functions import dates, display, numbers
from tests.rows import collect_column, day, make_df, lbs, make_timestamp


def evaluate_expression(spark, expression, data_type, values):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return collect_column(
        df.withColumn("result", expression(col("value"))), "result", "place"
    )


def test_round_to_tenth_matches_python_float_rounding(spark):
    values = [
        end / 100 - start
        for start in (0.0, 100.0, 181.35)
        for end in range(-2_000, 25_000, 5)
    ]
    assert evaluate_expression(spark, numbers.round_to_tenth, "double", values) == [
        round(value, 1) for value in values
    ]


def test_exact_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    df = make_df(
        spark,
        "total decimal(16,2), count long",
        [(lbs(50), 10_001), (lbs("-0.01"), 2), (None, 0)],
    )
    means = df.withColumn(
        "mean", numbers.exact_mean(col("total"), col("count"), "decimal(6,2)")
    )
    assert collect_column(means, "mean", "count") == [None, lbs("-0.01"), 0]


def test_exact_mean_matches_decimal_division(spark):
    totals = [
        lbs(hundredths) / 100 for hundredths in (*range(-60, 61), 999_999, -999_999)
    ]
    cases = [
        *product(totals, (1, 2, 3, 7, 8, 11, 40)),
        (lbs("9999.985") * 10**10, 10**10),
    ]
    df = make_df(spark, "total decimal(28,2), count long", [*cases, (lbs(1), 0)])
    means = df.withColumn(
        "mean", numbers.exact_mean(col("total"), col("count"), "decimal(6,2)")
    )
    expected = {
        (total, count, (total / count).quantize(lbs("0.01"), ROUND_HALF_UP))
        for total, count in cases
    }
    assert set(map(tuple, means.collect())) == {*expected, (1, 0, None)}


def test_pair_sort_key_preserves_lexicographic_order(spark):
    pairs = list(
        product((-999_999, -1, 0, 1, 2_932_896), (None, -(2**31), -1, 0, 2**31 - 1))
    )
    df = make_df(spark, "first int, second int", reversed(pairs))
    assert (
        df.orderBy(numbers.pair_sort_key(col("first"), col("second"))).collect()
        == pairs
    )


def test_urgency_band_upper_bounds_are_inclusive(spark):
    bands = evaluate_expression(
        spark, display.urgency_band, "int", [None, -1, 7, 8, 14, 15]
    )
    assert bands == ["no_data", "fresh", "fresh", "warning", "warning", "stale"]


def test_recency_captions(spark):
    captions = evaluate_expression(
        spark, display.recency_caption, "int", [None, 0, 1, 2, -1]
    )
    assert captions == [
        "no data yet",
        "progressed today!",
        "1 day ago",
        "2 days ago",
        "-1 days ago",
    ]


def test_plain_number_omits_exponent_trailing_zeros_and_negative_zero(spark):
    formatted = evaluate_expression(
        spark, display.plain_number, "double", [170.0, 170.5, 100.05, -0.0, -0.1, 3e9]
    )
    assert formatted == ["170", "170.5", "100.05", "0", "-0.1", "3000000000"]


def test_count_weekdays_matches_brute_force(spark):
    date_ranges = [
        (first, first + length) for first in range(-7, 7) for length in range(16)
    ]
    df = make_df(
        spark,
        "first date, last date",
        [(day(first), day(last)) for first, last in date_ranges],
    )
    result = df.withColumn(
        "count", dates.count_weekdays(col("first"), col("last"), (0, 4))
    )
    expected = [
        sum(day(offset).weekday() in (0, 4) for offset in range(first, last + 1))
        for first, last in date_ranges
    ]
    assert collect_column(result, "count", "first", "last") == expected


def test_floor_to_interval_preserves_hour_in_dst_gap(spark):
    interval_starts = evaluate_expression(
        spark,
        lambda value: dates.floor_to_interval("value", 60),
        "timestamp_ntz",
        [make_timestamp(150), make_timestamp(-1)],
    )
    assert interval_starts == [datetime(2026, 3, 8, 2), datetime(2026, 3, 7, 23)]
