"""Strict casting of manually entered strings to schema types.

A plain cast is too permissive for ingestion: it accepts ``2024`` and ``2024-03-01 evening`` as
dates and ``1e2`` as a weight. Values are therefore validated against the documented format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_TYPE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
}


def cast_error_reason(field: StructField, max_length: int | None = None) -> Column:
    """Return why the string column ``field.name`` fails validation, or null if it is valid or null.

    The reason is ``malformed``, ``out_of_range`` or ``too_long``. Dates and numbers may be padded
    with spaces, and trailing spaces don't count towards ``max_length``.
    """
    col_name = field.name
    type_cls = type(field.dataType)
    if type_cls is StringType:
        too_long = (
            "false"
            if max_length is None
            else f"length(rtrim({col_name})) > {max_length}"
        )
        return expr(f"CASE WHEN {too_long} THEN 'too_long' END")
    cast_failure_reason = "malformed" if type_cls is DateType else "out_of_range"
    return expr(rf"""CASE
        WHEN {col_name} NOT RLIKE r'\A *+{_TYPE_PATTERNS[type_cls]} *+\z' THEN 'malformed'
        WHEN {col_name} IS NOT NULL AND try_cast({col_name} AS {field.dataType.simpleString()}) IS NULL THEN '{cast_failure_reason}'
    END""")


def cast_field(field: StructField, max_length: int | None = None) -> Column:
    """Cast a validated string to the field's type, rounding excess decimals and truncating excess trailing spaces."""
    raw_col = col(field.name)
    return (
        raw_col.try_cast(field.dataType)
        if max_length is None
        else raw_col.substr(1, max_length)
    )


def cast_or_fail(field: StructField) -> Column:
    """Cast like ``cast_field``, but fail the job on an invalid value."""
    error_message = concat(
        lit(f"{field.name} must be {field.dataType.simpleString()}, not: "), field.name
    )
    return when(cast_error_reason(field).isNull(), cast_field(field)).otherwise(
        raise_error(error_message)
    )
