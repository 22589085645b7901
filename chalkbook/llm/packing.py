"""Pack input rows into a struct so that an operator's working columns cannot collide with the caller's."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def pack_row(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add the working columns alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def unpack_row(packed: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and keep ``extra_columns``, which replace any fields of the same name."""
    field_names = packed.schema["row"].dataType.names
    lower_names = [name.lower() for name in field_names]
    columns = [
        lower if lower in extra_columns else col("row")[name].alias(name)
        for name, lower in zip(field_names, lower_names)
    ]
    return packed.select(
        *columns, *(name for name in extra_columns if name not in lower_names)
    )


def content_hash(packed: DataFrame) -> Column:
    """Hash the row's contents as a sort tiebreaker for equal ids that is stable across task retries."""
    return xxhash64(
        *(
            col("row")[name].cast("string")
            for name in packed.schema["row"].dataType.names
        )
    )
