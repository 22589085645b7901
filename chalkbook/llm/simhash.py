"""Near-duplicate detection with SimHash: texts that share most shingles have a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from chalkbook.llm.packing import pack_row, unpack_row
from chalkbook.llm.per_row import compute_columns
from chalkbook.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from chalkbook.llm.tiles import with_component_ids
from chalkbook.operators.relational import lookup_join
from chalkbook.scratch import materialize

# Sized so that the per-bit counts of a batch fit in a uint16.
_SHINGLES_PER_BATCH = 2**16 - 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see ``fingerprint()``) and ``component_id`` for each row of ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and ``component_id`` is
    the minimum ``doc_id`` in the connected component. Fingerprints are deduplicated before the search.

    Null and blank texts have fingerprint zero, so they form one group. Duplicate rows are preserved.
    A row with a null id is grouped like any other, and ``component_id`` is null only if every id in
    the group is null. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, shingle_words).drop("text_hash")
    )
    grouped = _with_duplicate_groups(fingerprints, col("doc_id"), max_distance)
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row from each group found by ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by text hash.
    All columns are preserved, regardless of their names.
    """
    key = ["doc_id", "text_hash"]
    # Rows with the same id and text are indistinguishable, so count them and process them as one.
    versions = materialize(
        _compute_fingerprints(docs, shingle_words).groupBy(*key, "node").count()
    )
    sort_key = struct(col("doc_id").isNull(), *key)
    flagged = _with_duplicate_groups(versions, sort_key, max_distance).withColumn(
        "leads", sort_key == col("component_id")
    )
    duplicates = materialize(
        flagged.filter("NOT leads OR count > 1").select(*key, "leads")
    )

    rows = pack_row(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    deduplicated = lookup_join(
        rows, duplicates.select(*key), key, "anti", hot_keys=False
    )
    repeated_keys = duplicates.filter("leads").select(*key)
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(
                rows, repeated_keys, key, "semi", hot_keys=False
            ).dropDuplicates(key)
        )
    return unpack_row(deduplicated)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace and ASCII letters are lowercased. Each shingle of
    ``shingle_words`` words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64, seed 42. A bit is set if it is set in more than half of the hashes, so a text with no
    words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _with_duplicate_groups(
    fingerprints: DataFrame, row_id: Column, max_distance: int
) -> DataFrame:
    """Add ``component_id``, the minimum ``row_id`` among rows whose fingerprints are connected."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(row_id).alias("first_id"), count("*").alias("rows")
        )
    )
    grouped = with_component_ids(nodes, find_hamming_edges(nodes, max_distance))
    # Most documents represent their own group, so they can be left out of the lookup table.
    component_lookup = materialize(
        grouped.filter("rows > 1 OR NOT component_id <=> first_id").select(
            "node", "component_id"
        )
    )
    return lookup_join(fingerprints, component_lookup, ["node"], "left").withColumn(
        "component_id", coalesce("component_id", row_id)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def make_hasher():
        return lambda text: (fingerprint(text, shingle_words),)

    node = compute_columns(col("text").cast("binary"), "node long", make_hasher)["node"]
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), node.alias("node")
    )
