"""SQL expression builders for text operators that run entirely in the JVM."""

import string
from collections.abc import Callable

from millrace.functions.sql import literal, struct

# Word patterns, delimited by ASCII whitespace and by any non-alphanumeric ASCII character respectively.
NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def count_matches(text: str, pattern: str) -> str:
    """Return SQL that counts the matches of a constant regex."""
    return f"bigint(regexp_count({text}, {literal(pattern)}))"


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates ``body`` with named bindings, each of which may reference earlier ones.

    A binding is evaluated once, whereas a column referenced in a lambda may be recomputed for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_sums(array_name: str) -> str:
    """Return SQL for the prefix sums of a named array, computed in O(log n) passes."""
    passes = f"sequence(0, int(log2(greatest(size({array_name}), 1))))"
    preceding_sum = "coalesce(get(_sums, _at - shiftleft(1, _pass)), 0)"
    return f"aggregate({passes}, {array_name}, (_sums, _pass) -> transform(_sums, (_sum, _at) -> _sum + {preceding_sum}))"


def matches_with_offsets(
    text: str, pattern: str, length_fn: Callable[[str], str]
) -> str:
    """Return SQL for all matches of ``pattern``, as structs of ``value``, ``start``, ``before`` and ``after``.

    ``start`` is the length of the text before the match as measured by ``length_fn``, for example in characters.
    ``before`` and ``after`` extend to the adjacent matches. The text is scanned twice regardless of the match count.
    """
    match = struct(
        {
            "value": "_value",
            "start": f"_ends[_no] - {length_fn('_value')}",
            "before": "_gaps[_no]",
            "after": "_gaps[_no + 1]",
        }
    )
    return let(
        f"transform(_values, (_value, _no) -> {match})",
        _values=f"regexp_extract_all({text}, {pattern}, 0)",
        _gaps=f"if(size(_values) > 0, split({text}, {pattern}, -1), NULL)",
        _steps=f"transform(_values, (_value, _no) -> bigint({length_fn('_gaps[_no]')} + {length_fn('_value')}))",
        _ends=prefix_sums("_steps"),
    )
