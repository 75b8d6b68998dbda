"""Rule-based licence detection using only built-in SQL functions, with no shuffle.

A keyword prefilter selects the rules whose keyword occurs in the document, so most documents are tested
against few patterns, if any. Overlapping matches are then resolved: a match is suppressed by an overlapping
match of higher priority, or by a match of equal priority that contains it. If the spans and priorities are
identical, the earlier rule wins.

*Base tokens* are runs of letters, digits and non-ASCII characters, with ASCII letters lower-cased. Before the rules
run, tokens are also split on Unicode punctuation (e.g. curly quotes) and whitespace, and the copyright sign becomes
its own token.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.sql import array, literal, struct
from millrace.llm.license_rules import CONFIDENCE, PHRASE, RULES, STOCK_PHRASES, Rule
from millrace.llm.text_sql import ALPHANUMERIC, ascii_lower, let, matches_with_offsets

_SEPARATOR = r"[[^\x00-\x7F]&&[\p{P}\p{Z}\p{Cf}®™]]"


def _normalize_for_rules(text: str, base_tokens: str) -> str:
    """Return SQL that retokenizes on non-ASCII separators. Most texts have none and reuse ``base_tokens``."""
    normalized = (
        f"replace(regexp_replace({text}, {literal(_SEPARATOR)}, ' '), '©', ' © ')"
    )
    retokenized = f"regexp_extract_all({normalized}, {literal(ALPHANUMERIC)}, 0)"
    return (
        f"if({text} RLIKE {literal(f'[©{_SEPARATOR}]')}, {retokenized}, {base_tokens})"
    )


def _count_spaces(text: str) -> str:
    return f"(octet_length({text}) - octet_length(replace({text}, ' ')))"


def _whole_word_pattern(rule: Rule) -> str:
    """Build the rule's whole-word regex. A lookahead limits the expensive lookbehind to where the pattern matches."""
    context = f"(?={rule.pattern})(?<={rule.context})" if rule.context else ""
    return f"(?<![^ ]){context}(?:{rule.pattern})(?![^ ])"


def _rule_table(rules: Sequence[Rule]) -> str:
    return array(
        struct(
            {
                "no": str(rule_index),
                "priority": str(rule.priority),
                "label": f"string({literal(rule.label)})",
                "keyword": literal(rule.keyword),
                "pattern": literal(_whole_word_pattern(rule)),
            }
        )
        for rule_index, rule in enumerate(rules)
    )


def _find_matches(tokens: str, rules: Sequence[Rule]) -> str:
    """Return SQL for the matches of the rules that pass the keyword prefilter, sorted by start position."""
    match_struct = struct(
        {
            "first_word": "_match.start",
            "last_word": f"_match.start + {_count_spaces('_match.value')}",
            "rule_no": "_rule.no",
            "priority": "_rule.priority",
            "label": "_rule.label",
        }
    )
    rule_matches = f"transform({matches_with_offsets('_line', '_rule.pattern', _count_spaces)}, _match -> {match_struct})"
    return let(
        f"sort_array(flatten(transform(_open, _rule -> {rule_matches})))",
        _keywords=f"array_intersect({tokens}, {literal(sorted({rule.keyword for rule in rules}))})",
        _open=f"filter({_rule_table(rules)}, _rule -> array_contains(_keywords, _rule.keyword))",
        _line=f"if(size(_open) > 0, array_join({tokens}, ' '), '')",
    )


def _flag_suppressed(matches: str) -> str:
    """Return SQL that adds a ``suppressed`` flag to each match.

    Each rule starts at most one match per token, so overlapping matches are close together in the sorted array.
    Checking only a bounded window of neighbours keeps the cost linear in the number of matches.
    """
    overlaps = (
        "_other.first_word <= _own.last_word AND _other.last_word >= _own.first_word"
    )
    contains = (
        "_other.first_word <= _own.first_word AND _other.last_word >= _own.last_word"
    )
    wins_tie = "_other.last_word - _other.first_word > _own.last_word - _own.first_word OR _other.rule_no < _own.rule_no"
    suppresses = f"""_other.priority > _own.priority AND {overlaps}
        OR _other.priority = _own.priority AND {contains} AND ({wins_tie})"""
    fields = {
        name: f"_own.{name}"
        for name in ("first_word", "last_word", "rule_no", "priority", "label")
    }
    is_suppressed = f"exists(slice(_all, greatest(_at + 1 - _reach, 1), 2 * _reach + 1), _other -> {suppresses})"
    max_match_length = (
        "int(array_max(transform(_all, _own -> _own.last_word - _own.first_word + 1)))"
    )
    return let(
        f"transform(_all, (_own, _at) -> {struct(fields | {'suppressed': is_suppressed})})",
        _all=matches,
        _reach=f"size(array_distinct(_all.rule_no)) * {max_match_length}",
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's licence ``matches``, the sorted ``labels`` of unsuppressed matches, and a ``score``.

    Each match holds its first and last token index (zero-based), the rule's index, priority and label, and a
    ``suppressed`` flag. The score is the confidence of the highest-priority label, or 0 if there is none.
    ``n_words`` (token count) and ``stock_phrases`` (matches of the three ``STOCK_PHRASES``) use base tokens.
    Null or empty text yields no tokens or matches. Rows are processed independently, so streaming is supported.
    """
    confidence_map = f"map({', '.join(f'{priority}, {literal(value)}' for priority, value in CONFIDENCE.items())})"
    output_fields = {
        "n_words": "bigint(size(_words))",
        "stock_phrases": _find_matches(
            "_words", [Rule(PHRASE, *phrase) for phrase in STOCK_PHRASES]
        ),
        "matches": "_found",
        "labels": "sort_array(array_distinct(_standing.label))",
        "score": f"coalesce({confidence_map}[array_max(_standing.priority)], 0D)",
    }
    scan_expr = let(
        array([struct(output_fields)]),
        _text=ascii_lower("coalesce(text, '')"),
        _words=f"regexp_extract_all(_text, {literal(ALPHANUMERIC)}, 0)",
        _terms=_normalize_for_rules("_text", "_words"),
        _found=_flag_suppressed(_find_matches("_terms", rules)),
        _standing="filter(_found, _own -> NOT _own.suppressed AND _own.label IS NOT NULL)",
    )
    return docs.selectExpr("doc_id", "string(text) AS text").selectExpr(
        "doc_id", f"inline({scan_expr})"
    )
