"""Small test datasets and helpers for the corpus operators. All data is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "row_no",
    "node",
    "cell",
    "tile",
    "block",
    "place",
    "draw",
    "start",
    "count",
    "kind",
    "pattern",
    "root",
    "text_hash",
    "copies",
    "target",
    "size",
    "shard",
    "slot",
    "score",
    "clauses",
    "surrogates",
    "rank",
    "a.b",
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each set to "mine"."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def random_text(seed: int, num_words: int) -> str:
    """Generate sentences of random nonsense words."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ra",
        "se",
        "vi",
        "zo",
        "qua",
        "fen",
        "gur",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the ID in the first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def component_roots(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for u, v in edges:
        if components[u] is not components[v]:
            merged = components[u] | components[v]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
