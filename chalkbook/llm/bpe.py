"""Byte-pair encoding (BPE) of text to token ids, and decoding back to text.

Ids are stored in the format that training jobs read: a single binary value of little-endian unsigned
32-bit integers, which ``numpy.frombuffer(ids, "<u4")`` reads without copying.
"""

import struct
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkbook.llm.per_row import compute_columns, sanitized_text
from chalkbook.llm.vocabulary import (
    Vocabulary,
    build_char_to_byte_map,
    make_chunk_processor,
    read_tokenizer_definition,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full text of each document, adding ``token_ids`` and the token count ``n_tokens``.

    The ids match the ``tokenizers`` library with no tokens added and no truncation or padding. A special
    token in the text is encoded as its own id. Null or empty text produces no ids. Rows are encoded
    independently, including duplicates, with no shuffle. Existing columns with these names are replaced.
    """
    make_encoder = make_chunk_processor(
        docs.sparkSession, tokenizer_path, _encode_chunk
    )

    def make_row_fn():
        encode_chunks = make_encoder()

        def encode_text(text: str) -> tuple[bytes, int]:
            ids = b"".join(encode_chunks(text))
            return ids, len(ids) // _TOKEN_ID_DTYPE.itemsize

        return encode_text

    return docs.withColumns(
        compute_columns(
            sanitized_text(), "token_ids binary, n_tokens long", make_row_fn
        )
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the concatenated vocabulary strings of ``token_ids``, including special tokens.

    As in the ``tokenizers`` library, a tokenizer with a byte-level decoder restores the text, and one
    without a decoder returns the raw tokens separated by spaces. Unknown ids are skipped, and null
    decodes to an empty string. An existing ``decoded`` column is replaced.
    """
    make_decoder = _make_decoder_factory(encoded_df.sparkSession, tokenizer_path)

    def make_row_fn():
        decode_ids = make_decoder()
        return lambda ids: (decode_ids(ids or b""),)

    return encoded_df.withColumns(
        compute_columns(col("token_ids"), "decoded string", make_row_fn)
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass, so each task needs one Python worker instead of two."""
    make_encoder = make_chunk_processor(
        docs.sparkSession, tokenizer_path, _encode_chunk
    )
    make_decoder = _make_decoder_factory(docs.sparkSession, tokenizer_path)

    def make_row_fn():
        encode_chunks = make_encoder()
        decode_ids = make_decoder()

        def round_trip(text: str) -> tuple[bytes, int, str]:
            ids = b"".join(encode_chunks(text))
            return ids, len(ids) // _TOKEN_ID_DTYPE.itemsize, decode_ids(ids)

        return round_trip

    return docs.withColumns(
        compute_columns(
            sanitized_text(),
            "token_ids binary, n_tokens long, decoded string",
            make_row_fn,
        )
    )


def _make_decoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Callable[[bytes], str]]:
    broadcast_table = spark.sparkContext.broadcast(
        _build_decode_table(read_tokenizer_definition(tokenizer_path))
    )

    def make_decoder() -> Callable[[bytes], str]:
        separator = pa.scalar(broadcast_table.value[0])
        token_bytes = pa.array(broadcast_table.value[1])

        def decode_ids(packed_ids: bytes) -> str:
            ids = np.frombuffer(packed_ids, _TOKEN_ID_DTYPE)
            tokens = token_bytes.take(ids[ids < len(token_bytes)]).drop_null()
            joined = pc.binary_join(
                pa.ListArray.from_arrays(np.array([0, len(tokens)], np.int32), tokens),
                separator,
            )
            return joined[0].as_py().decode(errors="replace")

        return decode_ids

    return make_decoder


def _encode_chunk(vocabulary: Vocabulary, chunk: str) -> bytes:
    ids = []
    for symbols in vocabulary.words(chunk):
        vocabulary.merges.apply(symbols)
        ids += [symbol for symbol in symbols if symbol is not None]
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_decode_table(definition: dict[str, Any]) -> tuple[bytes, list[bytes | None]]:
    """Return the token separator and a lookup table from token id to decoded bytes."""
    is_byte_level = definition["decoder"] is not None
    char_to_byte = build_char_to_byte_map()
    token_to_id = definition["model"]["vocab"] | {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    token_bytes = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        is_byte_encoded = is_byte_level and char_to_byte.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return b"" if is_byte_level else b" ", token_bytes
