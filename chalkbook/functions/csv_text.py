"""Parsing of CSV text stored in a column.

``from_csv`` maps fields by position and parses one record at a time, but each hand-edited file
has its own header and may contain quoted line breaks. Three regexes handle these cases. Their
quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long fields.

The functions take column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'

_NEXT_RECORD = rf"\G(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n)*+"
_NEXT_FIELD = rf"\G,({_FIELD})"
_ENCLOSING_QUOTES = rf'\A"({_INSIDE_QUOTES})"?+'


def split_records(text_col: str) -> Column:
    """Split file contents into records, header first, dropping line terminators and empty lines."""
    return regexp_extract_all(text_col, lit(_NEXT_RECORD), 1)


def split_fields(record_col: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return expr(_split_fields_sql(record_col))


def unquote_field(field_col: str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    return expr(_unquote_field_sql(field_col))


def parse_header(text_col: str) -> Column:
    """Return the column names from a file's header row."""
    header_sql = f"regexp_extract({text_col}, r'{_NEXT_RECORD}')"
    return expr(
        f"transform({_split_fields_sql(header_sql)}, field -> {_unquote_field_sql('field')})"
    )


def find_header_index(header_col: str, name: str) -> Column:
    """Return the zero-based index of the last exact match for ``name`` in ``header_col``, or null if absent."""
    return expr(
        f"size({header_col}) - int(nullif(array_position(reverse({header_col}), '{name}'), 0))"
    )


def _split_fields_sql(record_sql: str) -> str:
    return f"""CASE
        WHEN contains({record_sql}, '"') THEN regexp_extract_all(',' || {record_sql}, r'{_NEXT_FIELD}')
        ELSE split({record_sql}, ',')
    END"""


def _unquote_field_sql(field_sql: str) -> str:
    return f"""CASE
        WHEN {field_sql} IN ('', '""') THEN NULL
        WHEN startswith({field_sql}, '"') THEN replace(regexp_replace({field_sql}, r'{_ENCLOSING_QUOTES}', '$1'), '""', '"')
        ELSE {field_sql}
    END"""
