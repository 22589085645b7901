"""Settings for preparing the standard corpus, shared by the queries and the pipeline."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from chalkbook.llm.inputs import read_documents, read_labels
from chalkbook.llm.toxicity import ToxicityModel
from chalkbook.llm.toxicity_training import fit_toxicity

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024

TOXICITY_THRESHOLD = 0.5
MAX_TOXICITY_EXAMPLES = 20_000

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.93

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
MAX_COPIES = 3
SHARDS = 16

QUANTIZATION_STEPS = 256
QUERY_ID_STRIDE = 50
NUM_NEIGHBOURS = 5

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.chalkbook.surrogateSecret"
_DEFAULT_SURROGATE_KEY = "chalkbook"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The default is public, so set your own when processing real PII."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in a data directory, excluding the holdout set."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return fit_toxicity(
        read_documents(spark, data_dir), labels, max_examples=MAX_TOXICITY_EXAMPLES
    )
