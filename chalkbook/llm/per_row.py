"""Apply a Python function to a column in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Each batch is copied several times between Spark and Python, all in off-heap memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1m"
# Maximum number of rows of a batch held as Python objects at a time.
_SLICE_ROWS = 256


def sanitized_text() -> Column:
    """Return ``text`` in a form safe for Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def compute_columns(
    value: Column, schema_ddl: str, make_row_fn: Callable[[], Callable[[Any], tuple]]
) -> dict[str, Column]:
    """Compute several columns from ``value`` in one UDF pass and return them by name.

    If the session has no byte limit for Arrow batches, this sets one suitable for long texts.

    Args:
        value: The input column.
        schema_ddl: The output schema, as a DDL string.
        make_row_fn: Called once per task. Returns the function that maps a value to a tuple of fields.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                yield pa.array(
                    [
                        row_fn(item)
                        for item in batch.slice(start, _SLICE_ROWS).to_pylist()
                    ],
                    arrow_type,
                )
        # The Python worker stays alive through later stages, which may need the memory.
        pa.default_memory_pool().release_unused()

    result = compute(value)
    return {name: result[name] for name in schema.names}


def lower_preserving_offsets(text: str) -> str:
    """Lowercase the text without shifting character offsets, so that spans also apply to the original."""
    # U+0130 is the only letter that gets longer when lowercased.
    return text.replace("İ", "i").lower()
