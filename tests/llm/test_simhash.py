"""Tests that SimHash near-duplicate groups match a brute-force comparison of all fingerprints."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from chalkbook.llm import queries
from chalkbook.llm.inputs import read_documents
from chalkbook.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    find_hamming_edges,
)
from chalkbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from chalkbook.llm.tiles import compare_in_tiles, contract_to_stars
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    documents,
    component_roots,
    random_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \t\n",
        "One",
        "a b c",
        "a b c d e",
        "ÄB c\x1cd\x0be\x0cF g h",
        "x y " * 40_000,
    ],
    ids=lambda text: repr(text)[:20],
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text and text.encode(), 4) % 2**64 == plain_fingerprint(text)


def test_thresholds_minimize_cost_without_false_negatives():
    costs = [
        np.cumsum(np.random.default_rng(seed).exponential(size=(6, 50)) ** 3, axis=0)
        for seed in range(4)
    ]
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 4 + 1).all() and thresholds.min() == -1
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=4)
        if sum(allocation) == 5
    ]
    for column, chosen in enumerate(thresholds.T):
        optimal = min(
            valid_allocations,
            key=lambda allocation: sum(
                cost[units, column] for cost, units in zip(costs, allocation)
            ),
        )
        assert tuple(chosen + 1) == optimal


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4
    groups = group_correlated_bits(
        np.where(cluster_ids[:, None] == cluster_ids, -0.8, 0.05), 4
    )
    assert sorted(sorted(group) for group in groups) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        choose_partition_count(size, 4) for size in (10**4, 10**8, 10**11)
    ] == [4, 3, 2]


def test_star_contraction_preserves_connected_components():
    edges = np.random.default_rng(0).integers(-300, 300, (2, 400))
    nodes, roots = contract_to_stars(*edges)
    assert dict(zip(nodes, roots)) == component_roots(np.unique(edges), zip(*edges))


def test_tiling_compares_each_probe_and_build_pair_once_in_skewed_cell(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    entries = [(node // 60, node, node % 3 > 0, node % 4 > 0) for node in range(65)]

    def emit_pairs(batch, tiles):
        nodes = batch["node"].to_numpy()
        for probe_indices, build_indices in tiles:
            pairs = np.meshgrid(nodes[probe_indices], nodes[build_indices])
            yield pairs[0].ravel(), pairs[1].ravel(), np.full(
                pairs[0].size, max(len(probe_indices), len(build_indices))
            )

    entries_df = spark.createDataFrame(
        entries, "cell long, node long, visitor boolean, resident boolean"
    )
    compared_pairs = compare_in_tiles(
        entries_df, ["cell"], emit_pairs, ["guest", "host", "side"], tile_rows=8
    ).collect()
    expected = [
        (a[1], b[1])
        for a in entries
        for b in entries
        if a[0] == b[0] and a[2] and b[3] and a != b
    ]
    assert (
        sorted(row[:2] for row in compared_pairs if row.guest != row.host) == expected
    )
    assert max(row.side for row in compared_pairs) < 20


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 5), (4, 3), (4, 2), (0, None), (7, 6)]
)
def test_hamming_edges_give_same_components_as_brute_force(spark, distance, partitions):
    rng = random.Random(distance)
    centres = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(30)),
        *(rng.getrandbits(20) for _ in range(30)),
    ]
    perturbed = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for centre in centres + centres[:1] * 20
        for _ in range(8)
    ]
    fingerprints = {
        signed: signed
        for signed in (unsigned - (unsigned >> 63 << 64) for unsigned in perturbed)
    }
    nodes_df = spark.createDataFrame([(node,) for node in fingerprints], "node long")
    edges = find_hamming_edges(nodes_df, distance, partitions, tile_rows=32).collect()
    assert component_roots(fingerprints, edges) == component_roots(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


@pytest.fixture
def odd_docs(spark):
    long_text = random_text(1, 30_000)
    short_text = random_text(2, 50)
    rows = [
        (9, long_text),
        (3, f"{long_text.upper()} more"),
        (None, long_text),
        (5, None),
        (6, " "),
        (7, ""),
        (1, short_text),
        (1, short_text),
        (1, random_text(3, 50)),
        (None, "without an id"),
        (None, "without an id"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "component_id"
    )


def test_groups_edge_case_documents(odd_docs):
    expected = [
        (9, 3),
        (3, 3),
        (None, 3),
        (5, 5),
        (6, 5),
        (7, 5),
        *[(1, 1)] * 3,
        *[(None, None)] * 2,
    ]
    assert_same_rows(near_duplicate_groups(odd_docs).drop("fingerprint"), expected)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "component_id"),
        [(doc_id, "mine") for doc_id in (3, 5, 1, 1, None)],
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    fingerprints = dict(
        enumerate(
            map(
                plain_fingerprint,
                collect_by_id(read_documents(spark, sample_dir), "text"),
            )
        )
    )
    groups = component_roots(
        fingerprints, pairs_within_hamming_distance(fingerprints, 4)
    )
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
