"""Queries that run the corpus operators on the full tables in a data directory, using the ``recipe`` settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from chalkbook.llm import bpe, recipe
from chalkbook.llm.embedding_dedup import near_duplicate_vectors
from chalkbook.llm.inputs import read_documents, read_embeddings
from chalkbook.llm.licenses import scan_licenses
from chalkbook.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from chalkbook.llm.pii import pseudonymize_pii
from chalkbook.llm.sharding import shuffle_into_shards
from chalkbook.llm.simhash import near_duplicate_groups
from chalkbook.llm.token_counts import count_tokens
from chalkbook.llm.top_k import quantize, top_inner_products
from chalkbook.llm.toxicity import score_toxicity
from chalkbook.llm.vocabulary import resolve_tokenizer_path
from chalkbook.scratch import materialize


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, if any, with findings on where and how it is declared."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license", "findings"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counted = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(recipe.COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counted.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > recipe.CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, and whether its label was held out from training."""
    return score_toxicity(
        read_documents(spark, data_dir), recipe.train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "clauses",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the first vector in its group."""
    groups = near_duplicate_vectors(read_embeddings(spark, data_dir), recipe.MIN_COSINE)
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a source mix of the same size as the corpus."""
    size = word_count(col("text")).alias("size")
    doc_sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    weights = assign_cyclic_weights(doc_sizes, recipe.SOURCE_WEIGHT_CYCLE)
    return plan_mix(
        doc_sizes, weights, size=col("size"), max_copies=recipe.MAX_COPIES
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "source",
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in shuffled shards of equal row counts, with a checksum of its text."""
    content = coalesce("text", lit("")).cast("binary")
    summaries = read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = shuffle_into_shards(
        summaries.withColumn("law", lit("rows")), recipe.SHARDS
    )
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, return its five nearest neighbours by inner product after quantization."""
    quantized = quantize(col("embedding"), recipe.QUANTIZATION_STEPS)
    corpus = read_embeddings(spark, data_dir).select(
        "vec_id", quantized.alias("embedding")
    )
    return top_inner_products(
        corpus,
        corpus.filter(col("vec_id") % recipe.QUERY_ID_STRIDE == 0),
        recipe.NUM_NEIGHBOURS,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded text."""
    path = resolve_tokenizer_path(recipe.ENCODING_TOKENIZER, tokenizer_dir)
    return bpe.decode(bpe.encode(read_documents(spark, data_dir), path), path).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of its surrogates."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize_pii(docs, recipe.get_surrogate_key(spark)).withColumn(
        "n_replaced", F.size("surrogates")
    )
