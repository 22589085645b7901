"""Approximate nearest neighbours by Jaccard similarity, with a per-set cost unaffected by bucket skew.

Sets are sorted repeatedly by different MinHash signatures, as in an LSH forest (Bawa et al.,
WWW 2005). Similar sets tend to sort close together, so each is compared only with nearby sets.
This avoids all-pairs comparisons within buckets, so large numbers of identical sets cost nothing extra.
"""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    col,
    desc,
    explode,
    expr,
    get,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from chalkbook.operators.ordered import (
    with_lookback_columns,
    with_global_row_number,
    top_n_per_group,
)
from chalkbook.operators.relational import lookup_join
from chalkbook.scratch import materialize

# Must be prime so that every stride through the signature visits distinct hashes.
_NUM_MINHASHES = 61
_HASHES_PER_KEY = 10
_BITS_PER_HASH = 6
_ORDERINGS_PER_DOUBLING = 3


def top_k_by_jaccard(set_items: DataFrame, places: int) -> DataFrame:
    """Find up to ``places`` most similar sets for each ``id``, given rows of ``(id, item)``.

    Returns ``id``, ``other_id``, ``place`` and ``similarity``. Candidate generation is approximate,
    but every candidate is scored exactly, and only similarities above 0 are returned.
    """
    set_items = materialize(set_items.distinct())
    signatures = materialize(_minhash_signatures(set_items))
    num_orderings = math.ceil(
        _ORDERINGS_PER_DOUBLING * math.log2(signatures.count() + 2)
    )
    scored = _exact_jaccard(
        _candidate_pairs(signatures, num_orderings, places),
        _build_item_bitmaps(set_items),
    )
    symmetric = expr(
        "array(struct(smaller AS id, larger AS other_id), struct(larger AS id, smaller AS other_id))"
    )
    candidates = scored.select(inline(symmetric), "similarity")
    nearest = top_n_per_group(
        candidates, ["id"], [desc("similarity"), "other_id"], places
    )
    return nearest.select("id", "other_id", "place", "similarity")


def _minhash_signatures(set_items: DataFrame) -> DataFrame:
    """Compute each set's fixed-length MinHash signature and its size."""
    min_hashes = ", ".join(f"min(hash(code, {seed}))" for seed in range(_NUM_MINHASHES))
    agg_exprs = expr(f"array({min_hashes}) AS min_hashes"), expr(
        "struct(count(*) AS size, id) AS set"
    )
    return set_items.withColumn("code", xxhash64("item")).groupBy("id").agg(*agg_exprs)


def _candidate_pairs(
    signatures: DataFrame, num_orderings: int, lookback: int
) -> DataFrame:
    """Return the ``(smaller, larger)`` set pairs that are within ``lookback`` rows of each other in any ordering."""
    stride = pmod(F.hash("ordering"), _NUM_MINHASHES - 1) + 1

    def append_hash(key: Column, level: Column) -> Column:
        min_hash = get(
            "min_hashes", (col("ordering") + level * stride) % _NUM_MINHASHES
        )
        return shiftleft(key, _BITS_PER_HASH) + pmod(min_hash, 2**_BITS_PER_HASH)

    def collect_preceding_sets(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": array(
                *(lag("set", offset).over(window) for offset in range(1, lookback + 1))
            )
        }

    sort_key = aggregate(
        sequence(lit(0), lit(_HASHES_PER_KEY - 1)), lit(0).cast("long"), append_hash
    )
    keyed = signatures.withColumn(
        "ordering", explode(sequence(lit(1), lit(num_orderings)))
    ).select(
        "ordering",
        sort_key.alias("key"),
        xxhash64("id", "ordering").alias("shuffle"),
        "id",
        "set",
    )
    return (
        with_lookback_columns(
            keyed,
            ["ordering"],
            ["key", "shuffle", "id"],
            lookback,
            collect_preceding_sets,
        )
        .select("set", explode(array_compact("before")).alias("other"))
        .selectExpr(
            "least(set, other).id", "greatest(set, other).id", "set.size + other.size"
        )
        .toDF("smaller", "larger", "sizes")
        .distinct()
    )


def _build_item_bitmaps(set_items: DataFrame) -> DataFrame:
    """Encode each set's shared items as a sparse bitmap. Frequent items are indexed first to use fewer words."""
    shared_items = materialize(set_items.groupBy("item").count().filter("count > 1"))
    item_index = materialize(
        with_global_row_number(shared_items, [desc("count"), "item"]).drop("count")
    )
    return materialize(
        lookup_join(set_items, item_index, ["item"])
        .groupBy("id", expr("row_no div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(row_no % 64)))").alias("bits"))
    )


def _exact_jaccard(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity by joining the smaller set's bitmap words to the larger set's."""
    intersection_size = F.sum(bit_count(col("bits").bitwiseAND(col("other_bits"))))
    return (
        pairs.join(bitmaps.toDF("smaller", "word", "bits").hint("merge"), "smaller")
        .join(
            bitmaps.toDF("larger", "word", "other_bits").hint("merge"),
            ["larger", "word"],
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(
            (intersection_size / (col("sizes") - intersection_size)).alias("similarity")
        )
        .filter("similarity > 0")
    )
