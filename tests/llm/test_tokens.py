"""Tests that token counting, encoding and decoding match the tokenizers library."""

import hashlib
import json
import struct
from functools import cache, partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chalkbook.llm import bpe, queries, recipe
from chalkbook.llm.inputs import read_documents
from chalkbook.llm.merging import MergeTable
from chalkbook.llm.token_counts import count_tokens
from chalkbook.llm.vocabulary import (
    Vocabulary,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from tests.llm.samples import (
    collect_by_id,
    documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
)

TOKENIZER_FILES = [recipe.COUNTING_TOKENIZER, recipe.ENCODING_TOKENIZER]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n\tand\r\nbreaks \n ",
    "It's what they've said: 3.14159, isn't it?!",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|>",
    "İstanbul ΟΔΟΣ Straße é ﬁ 你好，世界 🏋️‍♀️   x\x1c y\x85z\x00",
    "a" * 30_000,
    random_text(1, 20_000),
]

EDGE_CASE_FRAGMENTS = [
    *"aZé's td.,19 \n\t\r\x1c\x85 　́İΣ中😀<|",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(read_tokenizer_definition(resolve_tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@given(
    st.text("abc", max_size=30),
    st.permutations(["a a", "a b", "b c", "ab c", "aa a", "aa aa", "c ab", "a bc"]),
)
def test_priority_queue_merging_matches_naive_bpe(word, merges):
    ranks = {tuple(merge.split()): rank for rank, merge in enumerate(merges)}
    expected = list(word)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(expected, expected[1:]))
        if pair in ranks
    ]:
        pos = min(candidates)[1]
        expected[pos : pos + 2] = [expected[pos] + expected[pos + 1]]
    to_token_id = partial(int, base=16)
    symbols = list(map(to_token_id, word))
    assert MergeTable(map(to_token_id, (*pair, "".join(pair))) for pair in ranks).apply(
        symbols
    ) == len(word) - len(expected)
    assert [symbol for symbol in symbols if symbol] == list(map(to_token_id, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
    ).map("".join)
)
def test_chunking_preserves_tokenization(name, text):
    tokens = []
    for chunk in vocabulary(name).chunks(text):
        for symbols in vocabulary(name).words(chunk):
            vocabulary(name).merges.apply(symbols)
            tokens += symbols
    assert [token for token in tokens if token is not None] == reference_token_ids(
        name, text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_count_encode_and_decode_match_library_on_edge_case_texts(spark, name):
    docs = documents(spark, EDGE_CASE_TEXTS).coalesce(1)
    path = resolve_tokenizer_path(name)
    expected = [reference_token_ids(name, text) for text in EDGE_CASE_TEXTS]
    assert collect_by_id(count_tokens(docs, path), "n_tokens") == list(
        map(len, expected)
    )
    rows = sorted(bpe.decode(bpe.encode(docs, path), path).collect())
    assert sorted(bpe.encode_and_decode(docs, path).collect()) == rows
    assert [(row.token_ids, row.n_tokens) for row in rows] == [
        (packed(ids), len(ids)) for ids in expected
    ]
    assert [row.decoded for row in rows] == [
        library(name).decode(ids, skip_special_tokens=False) for ids in expected
    ]
    if name == recipe.COUNTING_TOKENIZER:
        assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, packed([64, 4_000_000, 65]))], "doc_id long, token_ids binary"
    )
    assert collect_by_id(
        bpe.decode(encoded_df, resolve_tokenizer_path(recipe.COUNTING_TOKENIZER)),
        "decoded",
    ) == ["", "ab"]


@pytest.mark.parametrize("operator", [count_tokens, bpe.encode])
def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, operator
):
    docs = spark.createDataFrame(
        [(None, "hello"), (1, "hello"), (1, "hello")], "doc_id long, text string"
    )
    docs = with_conflicting_columns(docs, "n_tokens").coalesce(1)
    path = resolve_tokenizer_path(recipe.COUNTING_TOKENIZER)
    result = operator(docs, path)
    assert result.select("doc_id", "n_tokens", "row").collect() == [
        (None, 1, "mine"),
        *[(1, 1, "mine")] * 2,
    ]
    assert "Exchange" not in physical_plan(result)
    assert operator(docs.limit(0), path).collect() == []


def test_rejects_unsupported_tokenizer_definition(tmp_path):
    definition = json.loads(
        Path(resolve_tokenizer_path(recipe.COUNTING_TOKENIZER)).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "other.json").write_text(
        json.dumps(definition | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="Strip"):
        read_tokenizer_definition(str(tmp_path / "other.json"))


def test_queries_match_library_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = collect_by_id(read_documents(spark, data_dir), "text")
    counts = [
        len(reference_token_ids(recipe.COUNTING_TOKENIZER, text)) for text in texts
    ]
    assert [
        row[1:] for row in sorted(queries.token_counts(spark, data_dir).collect())
    ] == [
        (len(text.encode()), count, count > 1024) for text, count in zip(texts, counts)
    ]
    for row, text in zip(
        sorted(queries.bpe_round_trip(spark, data_dir).collect()), texts, strict=True
    ):
        ids = reference_token_ids(recipe.ENCODING_TOKENIZER, text)
        decoded = library(recipe.ENCODING_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(
                hashlib.sha256(payload).hexdigest()
                for payload in (packed(ids), decoded.encode())
            ),
        )
