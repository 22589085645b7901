"""Token counting for budgeting a training run, without materializing the tokens."""

from pyspark.sql import DataFrame

from chalkbook.llm.per_row import compute_columns, sanitized_text
from chalkbook.llm.vocabulary import Vocabulary, make_chunk_processor

# Each worker caches the token counts of at most this many short chunks, using about 130 MB.
_MAX_CACHE_ENTRIES = 1_300_000


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``: the number of initial symbols in the full text minus the number of BPE merges.

    The count matches the ``tokenizers`` library without added tokens, truncation or padding. A special
    token in the text counts as one, and a null or empty text has zero tokens. Rows are counted
    independently, including duplicates, with no shuffle. An existing ``n_tokens`` column is replaced.
    """
    make_chunk_counter = make_chunk_processor(
        docs.sparkSession, tokenizer_path, _count_chunk_tokens, _MAX_CACHE_ENTRIES
    )

    def make_token_counter():
        count_per_chunk = make_chunk_counter()
        return lambda text: (sum(count_per_chunk(text)),)

    return docs.withColumns(
        compute_columns(sanitized_text(), "n_tokens long", make_token_counter)
    )


def _count_chunk_tokens(vocabulary: Vocabulary, chunk: str) -> int:
    return sum(
        [
            len(symbols) - vocabulary.merges.apply(symbols)
            for symbols in vocabulary.words(chunk)
        ]
    )
