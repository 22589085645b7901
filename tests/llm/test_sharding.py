"""Tests that sharding produces exact shard sizes, contiguous slots and a uniform shuffle."""

import zlib
from collections import Counter

import numpy as np
import pytest

from chalkbook.llm import queries
from chalkbook.llm.hypergeometric import sample_communication_matrix, hypergeometric
from chalkbook.llm.sharding import shuffle_into_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.samples import documents, physical_plan, with_conflicting_columns


def assert_round_robin_positions(rows: list, num_shards: int) -> None:
    positions = sorted((row.shard, row.slot) for row in rows)
    assert positions == sorted(
        (i % num_shards, i // num_shards) for i in range(len(rows))
    )


@pytest.mark.parametrize(
    ("good", "bad", "draws"),
    [(30, 70, 20), (3 * 10**9, 9 * 10**9, 10**6), (5, 10**11, 4 * 10**10)],
)
def test_hypergeometric_samples_have_expected_mean_and_variance(good, bad, draws):
    rng, total = np.random.default_rng(0), good + bad
    samples = np.array([hypergeometric(rng, good, bad, draws) for _ in range(2000)])
    variance = draws * good / total * bad / total * (total - draws) / (total - 1)
    assert abs(samples.mean() - draws * good / total) < 4 * (variance / 2000) ** 0.5
    assert samples.var() == pytest.approx(variance, rel=0.15)


def test_communication_matrix_matches_row_and_column_sums_at_any_scale():
    row_sums = [0, 2 * 10**10, 7, 10**10]
    column_sums = [10**10 + 3, 10**10 + 2, 0, 10**10 + 2]
    matrix = np.array(list(sample_communication_matrix(row_sums, column_sums, seed=0)))
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist(), matrix.min()) == (
        row_sums,
        column_sums,
        0,
    )


def test_positions_are_exact_deterministic_and_independent_of_ids(spark):
    docs = spark.range(6001).toDF("doc_id")
    rows = sorted(shuffle_into_shards(docs, 6, block_rows=300).collect())
    assert_round_robin_positions(rows, 6)
    assert rows == sorted(
        shuffle_into_shards(docs.repartition(5), 6, block_rows=300).collect()
    )

    reseeded_rows = sorted(
        shuffle_into_shards(docs, 6, block_rows=300, seed=1).collect()
    )
    shards = [row.shard for row in rows]
    for other in (
        shards[1:],
        [row.shard for row in reseeded_rows],
        [row.doc_id // 1001 for row in rows],
    ):
        # A chi-squared statistic with 25 degrees of freedom exceeds 60 with probability about 1e-4.
        assert (
            sum(
                (count - 6000 / 36) ** 2 / (6000 / 36)
                for count in Counter(zip(shards, other)).values()
            )
            < 60
        )
    assert (
        abs(np.corrcoef([row.doc_id for row in rows], [row.slot for row in rows])[0, 1])
        < 0.05
    )


@pytest.mark.parametrize(("shards", "max_blocks"), [(1, 2048), (4, 2), (40, 2048)])
def test_handles_edge_case_documents(spark, shards, max_blocks):
    rows = [(1, "same")] * 6 + [
        (1, "other"),
        (None, None),
        (None, ""),
        (2, "long " * 50_000),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    sharded_df = shuffle_into_shards(docs, shards, max_blocks=max_blocks)
    assert sharded_df.columns == docs.columns
    assert_round_robin_positions(sharded_df.collect(), shards)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))


def test_duplicate_rows_are_spread_across_shards_and_slots(spark, as_if_huge):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS doc_id")
    rows = shuffle_into_shards(docs, 4, block_rows=100).collect()
    assert_round_robin_positions(rows, 4)
    bucket_counts = Counter(
        (row.shard, row.slot // 50) for row in rows if row.doc_id == -1
    )
    assert len(bucket_counts) == 4 * 15 and max(bucket_counts.values()) < 32


def test_handles_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 16).collect() == []


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    sharded_df = shuffle_into_shards(documents(spark, map(str, range(50))), 3)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select(*sharded_df.columns),
        sharded_df,
    )


def test_query_computes_size_and_checksum_of_full_text_without_python_udfs(
    spark, tmp_path
):
    texts = [None, "", "naïve 中", *map(str, range(40))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.shard_slots(spark, str(tmp_path))
    rows = sorted(result.collect())
    assert_round_robin_positions(rows, 16)
    contents = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(content) + 1, zlib.crc32(content), "rows") for content in contents
    ]
    assert not any(
        keyword in physical_plan(result)
        for keyword in ("Python", "Arrow", "ExistingRDD", "SinglePartition")
    )
