"""Operators that Spark lacks, or whose built-in versions are vulnerable to data skew."""
