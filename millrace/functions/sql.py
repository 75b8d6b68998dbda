"""Helpers for quoting identifiers, escaping literals and composing Spark SQL expressions."""

import math
from collections.abc import Iterable, Mapping
from numbers import Integral, Real

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format ``None``, a boolean, a string, a 64-bit integer, a double or a sequence of those as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        # Escape "${...}" because Spark applies variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, Integral):
        return f"({value}L)"
    if isinstance(value, Real):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Iterable):
        return array(map(literal, value))
    raise TypeError(f"Cannot write a {type(value).__name__} as an SQL constant")


def array(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def rows(structs: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one output row per mapping."""
    return f"inline({array(map(struct, structs))})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are no conditions."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'FALSE'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are no conditions."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'TRUE'})"


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{value} AS {quoted(name)}") for name, value in expressions.items()]
