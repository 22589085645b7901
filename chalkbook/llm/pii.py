"""Replace PII in documents with surrogates, using only built-in Spark functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    zip_with,
)

from chalkbook.llm.packing import pack_row, unpack_row
from chalkbook.llm.pii_patterns import (
    contains_pii,
    extract_preserved_prefix,
    classify_mention,
    build_mention_pattern,
    split_into_slots,
)
from chalkbook.llm.surrogates import assign_surrogates, format_surrogate
from chalkbook.operators.relational import sort_merge_join, lookup_join
from chalkbook.scratch import materialize, materialize_as_parquet

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def pseudonymize_pii(
    docs: DataFrame, key: str, *, with_spans: bool = True
) -> DataFrame:
    """Replace PII throughout each ``text`` and add a ``surrogates`` column with the replacement spans.

    Detects names, email and IP addresses, phone, card, bank account and social security numbers,
    and secrets. A surrogate preserves the kind, format, script and gender of the original, and spans
    ``text[start:end]`` of the new text. Across ``docs``, all mentions of an entity get the same surrogate
    regardless of formatting, and different entities get different surrogates. Except for given names,
    no surrogate is anyone's real value. The result is deterministic for the same rows and key.

    Text that is null, empty or free of PII is left unchanged, has no surrogates and is not shuffled.
    Duplicate rows get identical replacements, ids are ignored, and empty input gives empty output. Texts
    containing PII are written to the shared scratch directory, which needs the same protection as the input.

    Args:
        docs: Rows with a ``text`` column. They are scanned twice.
        key: The secret that surrogates are derived from. Anyone who has it can test guesses of the originals.
        with_spans: Whether to add ``surrogates``, overwriting any existing column of that name.
    """
    text = col("row.text")
    empty_spans = array().cast(_SPANS_TYPE)
    rows = pack_row(docs)
    clean_rows = rows.filter(~contains_pii(text)).withColumn("surrogates", empty_spans)
    pii_rows = materialize_as_parquet(
        rows.filter(contains_pii(text))
        .withColumn("pattern", build_mention_pattern(text))
        .select(
            monotonically_increasing_id().alias("row_no"),
            col("row").withField("text", lit("")).alias("row"),
            split(text, col("pattern")).alias("gaps"),
            regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        )
        .withColumn("gap_lengths", transform("gaps", lambda gap: length(gap)))
    )
    mentions = materialize(_extract_mentions(pii_rows))
    surrogates = assign_surrogates(mentions.select("kind", "identity").distinct(), key)
    edits = _build_replacements(lookup_join(mentions, surrogates, ["kind", "identity"]))

    segments = zip_with(
        "gaps",
        "edits.written",
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    # A name match may consist only of titles, in which case the text can have no edits.
    rewritten = sort_merge_join(pii_rows, edits, ["row_no"], "left").select(
        col("row")
        .withField("text", array_join(coalesce(segments, "gaps"), ""))
        .alias("row"),
        coalesce(col("edits.span").cast(_SPANS_TYPE), empty_spans).alias("surrogates"),
    )
    return unpack_row(
        clean_rows.union(rewritten), *(["surrogates"] if with_spans else [])
    )


def _extract_mentions(pii_rows: DataFrame) -> DataFrame:
    """Return one row per mention, with its entity, its format and the length of the gap before it."""
    mention, kind = col("mention"), col("kind")
    identity = lower(
        array_join(transform("slots", lambda slot: right(slot, lit(1))), "")
    )
    return (
        pii_rows.select(
            "row_no",
            posexplode(arrays_zip("mentions", "gap_lengths")).alias("place", "found"),
        )
        .select(
            "row_no",
            "place",
            col("found.mentions").alias("mention"),
            col("found.gap_lengths").alias("gap"),
        )
        .filter(mention.isNotNull())
        .withColumn("kind", classify_mention(mention))
        .withColumn("prefix", extract_preserved_prefix(mention, kind))
        .withColumn(
            "slots", split_into_slots(substr(mention, length("prefix") + 1), kind)
        )
        .withColumn("identity", identity)
        .drop("mention")
    )


def _build_replacements(mentions: DataFrame) -> DataFrame:
    """Collect each text's edits in order: the replacement (``written``) and its ``span`` in the new text."""
    replacement = concat("prefix", format_surrogate(col("slots"), col("surrogate")))
    end = F.sum(col("gap") + length("written")).over(
        Window.partitionBy("row_no").orderBy("place")
    )
    span = struct("kind", (col("end") - length("written")).alias("start"), "end")
    return (
        mentions.select("row_no", "place", "kind", "gap", replacement.alias("written"))
        .withColumn("end", end)
        .groupBy("row_no")
        .agg(
            sort_array(
                collect_list(struct("place", "written", span.alias("span")))
            ).alias("edits")
        )
    )
