"""Expressions for strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from reelmill.functions.text import regexp_extract_or_null

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches JSON string content that needs no escaping.
_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    return _parse_complete_object(text, []).isNotNull()


def get_json_string_field(text: Column, name: str) -> Column:
    """Extract the field ``name`` from a JSON object, or return null if it is not a string.

    A typical object has a few unescaped string fields and ends with the requested one. A regex
    fast path handles that case, which is much cheaper than starting a JSON parser.
    """
    leading_fields = rf'(?:"{_PLAIN_TEXT}": ?"{_PLAIN_TEXT}", ?){{0,8}}'
    fast_path = regexp_extract_or_null(
        text, rf'\A\{{{leading_fields}"\Q{name}\E": ?"({_PLAIN_TEXT})"\}}\z'
    )
    field = _parse_complete_object(text, [f"`{name}`: variant"])[name]
    return coalesce(
        fast_path, when(schema_of_variant(field) == "STRING", field.cast("string"))
    )


def _parse_complete_object(text: Column, fields: list[str]) -> Column:
    """Parse ``fields`` from the text, or return null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array and followed by a sentinel holding its hash. Reaching the sentinel
    proves that the parser accepted everything before it.
    """
    sentinel = xxhash64(text)
    json_array = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    schema = f"array<struct<{', '.join(['_seal: bigint', *fields])}>>"
    parsed = from_json(json_array, schema, STRICT_JSON)
    return when(get(parsed, 1)["_seal"] == sentinel, get(parsed, 0))
