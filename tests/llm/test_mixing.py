"""Tests for resampling each source to its target size with systematic sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chalkbook.llm import queries
from chalkbook.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from chalkbook.settings import MAX_GROUP_ROWS
from tests.compare import assert_same_rows
from tests.llm.samples import documents, with_conflicting_columns

SIZED_DOCS_SCHEMA = "doc_id long, source string, words long"


def make_weights_df(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source string, weight long"
    )


def assert_systematic_sample(rows: list) -> None:
    """Assert that copy counts per row and per source equal their expected values, rounded up or down."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        rate = (
            source_rows[0].target / source_rows[0].source_size
            if source_rows[0].source_size
            else 0
        )
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1


def test_assigns_weights_cyclically_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(source,) for source in ("b", None, "É", "B", "b", "a10", "a2")],
        "source string",
    )
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "B": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        "É": 2,
        None: 3,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = spark.createDataFrame(
        [(1, "tiny", 10), (2, "small", 90), (3, "large", 800), (4, "other", 100)],
        SIZED_DOCS_SCHEMA,
    )
    plan_df = plan_mix(
        docs,
        make_weights_df(spark, tiny=3, small=2, large=1, other=1),
        size=col("words"),
    )
    # "small" exceeds its cap only after receiving the excess from "tiny", and "other" only after the excess from both.
    assert dict(plan_df.select("source", "target").collect()) == {
        "tiny": 30,
        "small": 270,
        "large": 400,
        "other": 300,
    }


def test_skewed_source_is_summed_across_blocks_deterministically(spark):
    rows = [(i, "hot" if i % 3 else f"cold{i % 2}", 1 + i % 17) for i in range(900)]
    docs = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    weights_df = make_weights_df(spark, hot=2, cold0=3, cold1=2)

    def collect_plan(df, seed):
        return sorted(
            plan_mix(
                df, weights_df, size=col("words"), seed=seed, block_rows=8
            ).collect()
        )

    baseline = collect_plan(docs, seed=0)
    assert_systematic_sample(baseline)
    assert (
        baseline
        == collect_plan(docs.repartition(7), seed=0)
        != collect_plan(docs, seed=1)
    )


def test_skewed_ids_are_spread_across_partitions(spark, set_conf):
    set_conf(MAX_GROUP_ROWS.name, "50")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        [(None, "web", 4)] * 300
        + [(7, "web", 2)] * 300
        + [(doc_id, "books", 5) for doc_id in range(10, 200)]
    )
    docs = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    weights_df = make_weights_df(spark, web=1, books=1)
    plan_df = plan_mix(docs, weights_df, size=col("words"), block_rows=30)
    plan_rows = plan_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(rows)
    assert_systematic_sample(plan_rows)
    for skewed_id in (None, 7):
        assert len({row.task for row in plan_rows if row.doc_id == skewed_id}) > 1


def test_emits_planned_copies_of_edge_case_documents(spark):
    rows = [(1, "a b", "web")] * 7 + [
        (None, "c\td\ne", "web"),
        (2, None, "web"),
        (3, "w " * 40_000, None),
    ]
    rows += [(4, "", "blank"), (5, "no weight", "unlisted")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    weights_df = spark.createDataFrame(
        [("web", 1), (None, 1), ("blank", 5), ("absent", 5)],
        "source string, weight long",
    )
    plan_rows = plan_mix(docs, weights_df).collect()
    assert_systematic_sample(plan_rows)
    assert {row.source: row.target for row in plan_rows} == {
        "web": 51,
        None: 39_968,
        "blank": 0,
        "unlisted": 0,
    }

    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.columns == docs.columns
    expected = [
        (row.doc_id, row.text, "mine") for row in plan_rows for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "text", "copies"), expected)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1, 2))).collect() == []


def test_query_samples_each_source_to_within_one_document_of_target(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert_systematic_sample(rows)
    targets = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in rows if row.source == source
        )
