"""SQL expressions for missing values, ratios and time arithmetic.

Spark orders NaN above infinity, so a single comparison with infinity excludes both.
"""

INFINITY = "double('inf')"


def is_finite(value: str) -> str:
    """Check whether a value is finite; false for null, NaN and positive or negative infinity."""
    return f"coalesce(abs(double({value})) < {INFINITY}, FALSE)"


def finite_or_null(value: str) -> str:
    """Replace a non-finite value with null so that aggregates skip it."""
    return f"if(abs(double({value})) < {INFINITY}, {value}, NULL)"


def is_finite_vector(values: str, width: int) -> str:
    """Check whether an array contains exactly ``width`` elements, all finite; never null.

    ``array_contains`` returns null instead of false when there is no match and the array contains
    a null, which detects null elements without an interpreted lambda.
    """
    return (
        f"coalesce(size({values}) = {width} AND array_max({values}) < {INFINITY}"
        f" AND NOT array_contains({values}, float('-inf')), FALSE)"
    )


def argmax(values: str) -> str:
    """Return the zero-based index of the first occurrence of the maximum."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two values, returning 0 if the denominator is 0 or either value is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def epoch_micros(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch, regardless of the session time zone."""
    return f"(({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND)"
