"""SQL expressions for whitespace handling, word counts and pattern matching of typed values."""

from millrace.functions.sql import literal

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Spark regex character class, which is much faster than listing the characters.
SPACE_CLASS = r"\p{IsWhite_Space}"

# Accepted format for each type in a data file. Spark's casts are more lenient and accept values such as "1d".
TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def word_count(text: str) -> str:
    """Count whitespace-delimited words."""
    return f"regexp_count({text}, {literal(f'[^{SPACE_CLASS}]+')})"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text, including any trailing newline, matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
