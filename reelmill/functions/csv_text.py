"""Expressions for splitting individual CSV records and detecting malformed ones.

``from_csv`` silently pads short records and closes unclosed quotes, which hides malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def split_csv_fields(text: Column) -> Column:
    """Split a record into raw fields, preserving quotes and stopping at any unclosed quote."""
    return regexp_extract_all(concat(text, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def has_unclosed_quote(text: Column, fields: Column) -> Column:
    """Check whether ``split_csv_fields`` stopped before the end of the text."""
    parsed_bytes = octet_length(array_join(fields, ","))
    return parsed_bytes < octet_length(text)


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if the result is empty."""
    quoted, suffix = (
        regexp_extract(field, rf'(?s)"({_QUOTED_TEXT})"(.*)', i) for i in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
