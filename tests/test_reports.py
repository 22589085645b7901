"""Test the dashboard reports against hand-computed expected values."""

from pyspark.sql.functions import current_date

from chalkbook.models.sessions import session_totals
from chalkbook.reports import charts, listings, progress, summary
from chalkbook.reports.listings import SearchRequest
from tests.compare import assert_same_rows
from tests.rows import (
    collect_column,
    day,
    lift,
    reading,
    make_readings_df,
    make_sets_df,
)


def compute_summary_stats(spark, lifts, readings, as_of):
    return summary.summary_stats(
        make_readings_df(spark, readings),
        session_totals(make_sets_df(spark, lifts)),
        day(as_of),
    )


def test_reports_sort_null_side_last(spark):
    sets = make_sets_df(
        spark, [lift(side=side) for side in (None, "right", " ", "left")] + [lift(1)]
    )
    labels = collect_column(
        listings.session_report(session_totals(sets)), "exercise_label", "row_no"
    )
    assert labels == ["row ()", "row (left)", "row (right)", "row", "row"]
    assert collect_column(listings.set_log(sets), "side", "row_no") == [
        None,
        "",
        "left",
        "right",
        None,
    ]


def test_search_is_literal_and_case_insensitive(spark):
    sets = make_sets_df(
        spark,
        [
            lift(0, side="left", day_type=None),
            lift(1, exercise="t_bar"),
            lift(2, exercise="tabar"),
        ],
    )
    requests = [
        SearchRequest(text="LEF"),
        SearchRequest(text="%"),
        SearchRequest("pull", "t_b"),
        SearchRequest("pull"),
        SearchRequest(text=" row"),
    ]
    matches = listings.search_sets(sets, requests).select("request_no", "exercise")
    assert_same_rows(matches, [(1, "row"), (3, "t_bar"), (4, "t_bar"), (4, "tabar")])


def test_added_set_counts_as_progress_in_report_but_not_in_summary(spark):
    lifts = [lift(0, reps=10), lift(4, reps=5), lift(4, reps=5)]
    report = progress.progress_report(
        session_totals(make_sets_df(spark, lifts)), day(10)
    )
    assert collect_column(report, "days_since_progress") == [6]
    assert collect_column(
        compute_summary_stats(spark, lifts, [], as_of=10), "most_stale_days"
    ) == [10]


def test_days_since_progress_uses_current_date_by_default(spark):
    report = progress.progress_report(session_totals(make_sets_df(spark, [lift()])))
    today = spark.range(1).select(current_date()).first()[0]
    assert (today - day(0)).days - report.first().days_since_progress in (0, 1)


def test_bars_scale_by_max_days_since_progress_including_hidden_cards(spark):
    lifts = [
        lift(0, day_type="arms", exercise="curl"),
        lift(35, exercise="t_bar"),
        lift(45, day_type="abs"),
    ]
    board = progress.progress_board(session_totals(make_sets_df(spark, lifts)), day(40))
    cards = board.select("group_no", "display_name", "urgency", "caption", "bar_pct")
    assert_same_rows(
        cards,
        [
            (1, "t bar", "fresh", "5 days ago", 13),
            (4, "row", "fresh", "-5 days ago", -13),
        ],
    )


def test_summary_uses_defaults_for_athlete_missing_from_one_log(spark):
    stats = compute_summary_stats(
        spark,
        [lift(weight=None)],
        [reading(0, 100, athlete=2), reading(3, "100.35", athlete=2)],
        as_of=5,
    )
    expected = [
        (1, 0.0, 0.0, 0.0, 1, 0.0, "", "row", 5),
        (2, 100.0, 100.35, 0.3, 0, 0.0, "2025-03-03", "", 0),
    ]
    assert stats.orderBy("athlete_id").collect() == expected


def test_summary_cards(spark):
    stats = compute_summary_stats(
        spark,
        [lift(5, 250, 10, exercise="t_bar")],
        [reading(0, 170), reading(1, "170.5")],
        as_of=5,
    )
    expected = [
        (1, "current weight", "170.5 lbs", "started 170 lbs", "+0.5 lbs"),
        (1, "total sessions", "1", "since 2025-03-03", None),
        (1, "total volume", "3k lbs", "all exercises", None),
        (1, "needs attention", "— days", "t bar", None),
    ]
    assert_same_rows(summary.build_summary_cards(stats), expected)


def test_series_with_same_label_share_a_chart(spark):
    sets = make_sets_df(
        spark, [lift(0, 100, side="left"), lift(1, None, exercise="row (left)")]
    )
    points = charts.metric_series(session_totals(sets)).filter("metric = 'max_weight'")
    assert_same_rows(points.select("point_no", "metric_value"), [(1, 100), (2, None)])
    assert collect_column(charts.exercise_catalog(sets), "exercise_label") == [
        "row (left)"
    ]
