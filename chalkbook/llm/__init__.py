"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns; embeddings have ``vec_id`` and ``embedding``. Operators
that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
