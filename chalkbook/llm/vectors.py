"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers. The result is never null."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or to ``width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
