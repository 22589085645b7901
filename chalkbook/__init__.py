"""Chalkbook: strength-training and body-weight analytics on Apache Spark.

Transformations are functions from DataFrames to DataFrames. The ``queries`` module of each
package wraps them as ``(spark, data_dir)`` entry points over a directory of Parquet tables.
"""

__version__ = "0.1.0"
