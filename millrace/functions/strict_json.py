"""SQL expressions for strict, standards-compliant JSON parsing.

Spark's parser stops after the first value and coerces types. Model output needs stricter
validation: trailing text makes the JSON invalid, and a quoted number is not a number.
"""

from collections.abc import Iterable

from millrace.functions.sql import literal, quoted
from millrace.functions.text import TYPE_PATTERNS, matches

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def is_json(text: str) -> str:
    """Check whether the entire text is exactly one JSON value; never null.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel. The
    parser only reaches the sentinel if there is no trailing content, and the text cannot forge its own hash.
    """
    sentinel = f"string(xxhash64({text}))"
    elements = f"""from_json('[' || {text} || ',"' || {sentinel} || '"]', 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return f"coalesce(slice({elements}, 2, 2) = array({sentinel}), FALSE)"


def parse_json_objects(text: str, keys: Iterable[str]) -> str:
    """Parse a JSON object or array of objects into an array of structs with one variant field per key."""
    fields = ", ".join(f"{quoted(key)}: variant" for key in keys)
    return f"from_json({text}, {literal(f'array<struct<{fields}>>')}, {_STRICT_JSON_OPTIONS})"


def contains_records(text: str) -> str:
    """Check whether well-formed JSON is an object or a non-empty array containing only objects; never null."""
    is_object = f"transform({parse_json_objects(text, ())}, item -> item IS NOT NULL)"
    return f"coalesce(array_min({is_object}), FALSE)"


def is_present(variant: str) -> str:
    """Check whether a key is present with a non-null value."""
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"


def typed_value(variant: str, data_type: str) -> str:
    """Extract a variant as a ``double``, ``bigint`` or ``timestamp_ntz``; null if the JSON type does not match."""
    if data_type == "timestamp_ntz":
        text = f"try_variant_get({variant}, '$', 'string')"
        return f"if({matches(text, TYPE_PATTERNS[data_type])}, try_cast({text} AS {data_type}), NULL)"
    allowed_types = {"bigint": "'BIGINT'", "double": "'BIGINT', 'DECIMAL', 'DOUBLE'"}[
        data_type
    ]
    actual_type = f"substring_index(schema_of_variant({variant}), '(', 1)"
    return f"if({actual_type} IN ({allowed_types}), try_variant_get({variant}, '$', '{data_type}'), NULL)"
