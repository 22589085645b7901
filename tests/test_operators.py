"""Test the reusable operators against brute-force reference implementations."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from chalkbook.operators import crowding
from chalkbook.operators.as_of import join_as_of
from chalkbook.operators.components import connected_components
from chalkbook.operators.neighbours import top_k_by_jaccard
from chalkbook.operators.ordered import with_lookback_columns, number_rows
from chalkbook.operators.relational import sort_merge_join, lookup_join
from chalkbook.operators.segmentation import optimal_segmentation
from chalkbook.operators.smoothing import with_exponential_smoothing
from chalkbook.operators.spelling import match_by_edit_distance, single_edit_edges
from chalkbook.settings import MAX_BROADCAST_BYTES
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import collect_column, day, make_df


def get_largest_partition_fraction(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def generate_random_words(seed, count, max_length):
    rng = Random(seed)
    return sorted(
        {
            "".join(rng.choices("ab é💪", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("places", [1, 6, 20])
def test_lookback_over_skewed_groups_matches_brute_force(spark, as_if_huge, places):
    rng = Random(places)
    rows = [
        (rng.choice(["hot", "hot", None, f"cold {i % 40}"]), rng.randrange(9))
        for i in range(300)
    ]
    result = with_lookback_columns(
        make_df(spark, "owner string, value int", rows),
        ["owner"],
        [desc("value")],
        places,
        lambda window: {"recent": F.sum("value").over(window.rowsBetween(-places, 0))},
    )
    expected = []
    for owner in {owner for owner, _ in rows}:
        values = sorted(
            (value for row_owner, value in rows if row_owner == owner), reverse=True
        )
        for i, value in enumerate(values):
            expected.append(
                (owner, value, i + 1, sum(values[max(i - places, 0) : i + 1]))
            )
    assert_same_rows(result, expected)


def test_number_rows_spreads_identical_rows_across_partitions(spark, as_if_huge):
    numbered = number_rows(
        spark.range(0, 4_000, 1, 8).selectExpr("id div 4000 AS owner"),
        ["owner"],
        ["owner"],
    )
    assert collect_column(numbered, "row_no") == list(range(1, 4_001))
    assert get_largest_partition_fraction(numbered) < 0.4


@pytest.mark.parametrize("kind", ["int", "long"])
def test_groups_above_both_thresholds_are_detected_as_skewed(
    spark, as_if_huge, monkeypatch, kind
):
    monkeypatch.setattr(crowding, "MAX_CROWDED_GROUPS", 5)
    df = make_df(
        spark,
        f"size {kind}",
        [(size,) for size in (3, 10, 20, 30, None) for _ in range(size or 17)],
    )
    skew = crowding.find_skewed_groups(df, ["size"])
    assert (skew.row_count, set(collect_column(df.filter(skew.test), "size"))) == (
        67,
        {None, 20, 30},
    )
    assert set(collect_column(df.filter(~skew.test), "size")) == {3, 10}
    assert crowding.find_skewed_groups(df.filter("size = 3"), ["size"]) is None
    non_null_skew = crowding.find_skewed_groups(df.dropna(), ["size"])
    assert set(collect_column(df.filter(~non_null_skew.test), "size")) == {None, 3, 10}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_with_hot_and_null_keys_matches_sort_merge_join(
    spark, as_if_huge, how
):
    keys = [None] * 30 + [1] * 30 + [2] * 30 + list(range(3, 20))
    df = make_df(spark, "serial int, key int", enumerate(keys))
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(key, f"of {key}") for key in (None, 1, 4, 5, 99)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        sort_merge_join(df, lookup_df, ["key"], how),
    )
    assert sort_merge_join(df, lookup_df, ["key"], how).count() == {
        "left": 107,
        "anti": 45,
    }.get(how, 62)


def test_lookup_join_keeps_hot_key_spread_across_partitions(spark, as_if_huge):
    df = spark.range(0, 4_000, 1, 8).selectExpr("if(id % 10 = 0, id, 1) AS key")
    assert (
        get_largest_partition_fraction(
            lookup_join(df, spark.range(4_000).toDF("key"), ["key"])
        )
        < 0.2
    )


def test_lookup_join_broadcasts_only_within_size_threshold(spark, set_conf, capsys):
    set_conf(MAX_BROADCAST_BYTES.name, "1000")
    df = spark.range(5).selectExpr("string(id) AS key")
    for key_length, strategy in ((10, "BroadcastHashJoin"), (2_000, "SortMergeJoin")):
        lookup_join(
            df, make_df(spark, "key string", [("k" * key_length,)]), ["key"]
        ).explain()
        assert strategy in capsys.readouterr().out


def test_as_of_join_matches_latest_state_at_or_before_event(spark):
    events = make_df(spark, "who int, at int", [(1, 1), (1, 2), (1, 4), (1, 9), (2, 9)])
    states = make_df(
        spark,
        "who int, at int, state string",
        [(1, 2, "early"), (1, 5, None), (3, 0, "other")],
    )
    expected = [
        (1, 1, None),
        (1, 2, "early"),
        (1, 4, "early"),
        (1, 9, None),
        (2, 9, None),
    ]
    assert_same_rows(join_as_of(events, states, ["who"], "at"), expected)


@pytest.mark.parametrize("decay", [0.01, 0.9, 0.999])
def test_exponential_smoothing_matches_recurrence_over_long_date_range(spark, decay):
    rng = Random(3)
    day_offsets = (
        np.cumsum(rng.choices([1, 1, 1, 2, 9, 40, 700, 9_000], k=400)) - 100_000
    )
    points = [(1, day(int(offset)), rng.uniform(100, 999)) for offset in day_offsets]
    expected = [points[0][2]]
    for (_, prev_date, _), (_, curr_date, value) in pairwise(points):
        decay_factor = decay ** (curr_date - prev_date).days
        expected.append(decay_factor * expected[-1] + (1 - decay_factor) * value)
    trend = with_exponential_smoothing(
        make_df(spark, "who int, day date, value double", points),
        ["who"],
        "day",
        "value",
        decay,
        "trend",
    )
    assert collect_column(trend, "trend", "day") == pytest.approx(expected, rel=1e-11)


def test_connected_components_handles_path_star_and_self_loop(spark):
    path_nodes = Random(1).sample(range(60), k=60)
    edges = [
        *pairwise(path_nodes),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "node int, other int", edges)), expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_match_by_edit_distance_finds_all_brute_force_matches(spark, max_distance):
    texts = generate_random_words(1, 300, 10)
    canonical_names = generate_random_words(2, 25, 9)
    nearest = [
        (
            text,
            *min(
                (brute_force.edit_distance(text, name), name)
                for name in canonical_names
            ),
        )
        for text in texts
    ]
    matches = match_by_edit_distance(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "standard string", zip(canonical_names)),
        max_distance,
    )
    assert_same_rows(
        matches,
        [
            (text, name, distance)
            for text, distance, name in nearest
            if distance <= max_distance
        ],
    )


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    texts = generate_random_words(4, 150, 7)
    edges = set(
        single_edit_edges(
            make_df(spark, "node string, text string", zip(texts, texts, strict=True))
        ).collect()
    )
    components = brute_force.groups(texts, lambda a, b: (b, a) in edges)
    assert components == brute_force.groups(
        texts, lambda a, b: brute_force.edit_distance(a, b) <= 1
    )


@pytest.mark.parametrize("count", [1, 7, 8, 9, 31, 60])
def test_optimal_segmentation_has_minimum_cost(count):
    rng = np.random.default_rng(count)
    x = np.cumsum(rng.integers(1, 9, count))
    y = np.cumsum(rng.normal(0, 2, count))
    segment_ids = optimal_segmentation(x, y, min_points=4, penalty=3)
    points = np.column_stack([x, y])
    segments = [
        points[segment_ids == segment_id]
        for segment_id in range(1, segment_ids.max() + 1)
    ]
    assert min(map(len, segments)) >= min(4, count)
    cost = sum(brute_force.residual_sum_of_squares(segment) + 3 for segment in segments)
    assert cost == pytest.approx(brute_force.min_segmentation_cost(points, 4, 3))


def test_top_k_by_jaccard_handles_identical_large_and_disjoint_sets(spark, as_if_huge):
    members = [(set_id, item) for set_id in range(100) for item in (1, 2, 3, 3)]
    members += [(500, item) for item in range(3_000)] + [(600, -1)]
    neighbours = top_k_by_jaccard(
        make_df(spark, "id int, item int", members), places=3
    ).collect()
    expected = [(set_id, rank, 1.0) for set_id in range(100) for rank in (1, 2, 3)]
    expected += [(500, rank, 0.001) for rank in (1, 2, 3)]
    assert_same_rows(
        [(row.id, row.place, row.similarity) for row in neighbours], expected
    )
    assert all(row.id != row.other_id for row in neighbours)


def test_large_semi_join_prefilters_rows_before_shuffle(spark, set_conf, capsys):
    set_conf(MAX_BROADCAST_BYTES.name, "240")
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS owner", "id AS value")
    keys_df = spark.range(0, 1000, 10).selectExpr("nullif(id, 0) AS owner")
    expected = [(value % 1000 or None, value) for value in range(0, 3000, 10)]
    for lookup_df in (keys_df, keys_df.selectExpr("int(owner) AS owner")):
        assert_same_rows(lookup_join(df, lookup_df, ["owner"], "semi"), expected)
    lookup_join(df, keys_df, ["owner"], "semi").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out.partition("SortMergeJoin")[2]
