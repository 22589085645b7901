"""Tests for the corpus pipeline's stages, run in sequence. All abusive text and PII in this file is synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chalkbook.llm import recipe
from chalkbook.llm.vocabulary import resolve_tokenizer_path
from chalkbook.scratch import materialize_as_parquet
from tests.llm.samples import DOCUMENTS_SCHEMA, random_text, with_conflicting_columns

CLEAN_DOCS = [
    (doc_id, random_text(doc_id, 100), "en", f"source{doc_id % 2}", 0)
    for doc_id in range(10, 40)
]
EDGE_CASE_DOCS = [
    (1, "You stupid worthless idiot, I will kill you.", "en", "source0", 44),
    (
        2,
        f"{random_text(2, 100)} Write to jo@mail.example.org today.",
        "en",
        "source1",
        0,
    ),
    (3, None, None, None, None),
    (4, "", "en", "source1", 0),
    (None, random_text(5, 100), None, "source1", None),
    (50, CLEAN_DOCS[1][1].upper(), "en", "source0", 0),
    (60, "ab" * 100_000, "en", "source1", 0),
    CLEAN_DOCS[3],
]


def write_data_dir(spark, data_dir, rows) -> str:
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    data_dir = write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS + EDGE_CASE_DOCS
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_toxicity_stage_drops_toxic_document(after):
    assert ids(CLEAN_DOCS + EDGE_CASE_DOCS) - ids(after["toxicity"]) == {1: 1}


def test_dedup_stage_keeps_one_row_per_duplicate_group(after):
    assert ids(after["toxicity"]) - ids(after["simhash_near_dedup"]) == {
        4: 1,
        50: 1,
        13: 1,
    }


def test_pii_stage_changes_only_documents_with_pii_and_updates_lengths(after):
    original_texts = {row.doc_id: row.text for row in after["simhash_near_dedup"]}
    assert ids(after["pii"]) == ids(after["simhash_near_dedup"])
    assert [
        row.doc_id for row in after["pii"] if row.text != original_texts[row.doc_id]
    ] == [2]
    assert all(row.n_chars == (row.text and len(row.text)) for row in after["pii"])


def test_mixing_stage_makes_word_counts_proportional_to_source_weights(after):
    word_counts = Counter()
    for row in after["source_mixing"]:
        word_counts[row.source] += len(row.text.split())
    assert word_counts["source1"] / word_counts["source0"] == pytest.approx(2, rel=0.15)


def test_bpe_stage_encodes_and_decodes_every_mixed_row(after):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.ENCODING_TOKENIZER))
    texts = {row.doc_id: row.text for row in after["source_mixing"]}
    assert ids(after["bpe"]) == ids(after["source_mixing"])
    assert all(
        row.decoded == tokenizer.decode(tokenizer.encode(texts[row.doc_id]).ids)
        for row in after["bpe"]
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
