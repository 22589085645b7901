"""Corpus preprocessing: toxicity filtering, near-deduplication, PII masking, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All
stages except the last preserve the input columns. Handling of nulls, duplicate rows and other edge
cases is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from chalkbook.llm import bpe, recipe
from chalkbook.llm.inputs import read_documents
from chalkbook.llm.mixing import assign_cyclic_weights, mix_sources
from chalkbook.llm.pii import pseudonymize_pii
from chalkbook.llm.simhash import drop_near_duplicates
from chalkbook.llm.toxicity import drop_toxic
from chalkbook.llm.vocabulary import resolve_tokenizer_path
from chalkbook.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labels in ``sf_dir``. Empty texts are kept."""
    return drop_toxic(
        docs, recipe.train_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``, which is left unchanged for null texts."""
    masked_df = pseudonymize_pii(
        docs, recipe.get_surrogate_key(spark), with_spans=False
    )
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, recipe.SOURCE_WEIGHT_CYCLE),
        max_copies=recipe.MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with the ``token_ids``, ``n_tokens`` and ``decoded`` columns."""
    return bpe.encode_and_decode(
        docs, resolve_tokenizer_path(recipe.ENCODING_TOKENIZER)
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
