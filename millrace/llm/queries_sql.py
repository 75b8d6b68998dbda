"""DuckDB SQL reference queries for the parts of the ``queries`` results that can be compared exactly."""

import string

from millrace.llm.text_sql import ALPHANUMERIC, NON_WHITESPACE

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _words(table: str, text: str, pattern: str) -> str:
    return f"SELECT *, regexp_extract_all({text}, '{pattern}') AS words FROM {table}"


def _word_positions(table: str, key: str = "doc_id") -> str:
    unnest_exprs = "unnest(range(len(words))) AS place, unnest(words) AS word"
    return f"SELECT {key}, len(words) AS n_words, {unnest_exprs} FROM {table}"


def _word_window(length: int | str, key: str = "doc_id") -> str:
    """Build SQL for the space-joined n-gram starting at the current word, or null if fewer than ``length`` words remain."""
    window_spec = f"PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING"
    return f"if(place + {length} <= n_words, string_agg(word, ' ') OVER ({window_spec}), NULL)"


def _covered_by_window(start_condition: str, length: int) -> str:
    return f"bool_or({start_condition}) OVER (PARTITION BY doc_id ORDER BY place ROWS {length - 1} PRECEDING)"


QUALITY_COUNTS = f"""
WITH docs AS ({_words("documents", _TEXT, NON_WHITESPACE)}),
windows AS (SELECT *, {_word_window(3)} AS phrase FROM ({_word_positions("docs")})),
counted AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) AS n FROM windows),
repeats AS (SELECT doc_id, count(*) AS n FROM (FROM counted QUALIFY {_covered_by_window("n > 1", 3)}) GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split({_TEXT}, chr(10)), lambda line: regexp_matches(line, '{NON_WHITESPACE}')) AS lines
    FROM docs)
SELECT doc_id, len(words) AS n_words,
    length({_TEXT}) - length(regexp_replace({_TEXT}, '{NON_WHITESPACE}', '', 'g')) AS word_chars,
    len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

PASSAGE_DEDUPLICATION = f"""
WITH docs AS ({_words("documents", _TEXT, NON_WHITESPACE)}),
windows AS (SELECT *, {_word_window(13)} AS phrase FROM ({_word_positions("docs")})),
judged AS (SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS copied FROM windows),
marked AS (SELECT doc_id, place, word, {_covered_by_window("copied", 13)} AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
WITH docs AS ({_words("documents", _LOWERCASE_TEXT, ALPHANUMERIC)}),
items AS (
    SELECT *, least(len(words), 10) AS width FROM ({_words("benchmark", _LOWERCASE_TEXT, ALPHANUMERIC)}) WHERE words != []),
wanted AS (
    SELECT item_id::VARCHAR AS item, array_to_string(words[place + 1:place + width], ' ') AS phrase
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS place FROM items)),
windows AS (
    SELECT *, {_word_window("width", "doc_id, width")} AS phrase
    FROM ({_word_positions("docs")}), (SELECT DISTINCT width FROM items)),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM windows JOIN wanted USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

ARCHIVE_RECORDS = """
WITH digests AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM digests)
SELECT * EXCLUDE (refers_to), if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to FROM referring"""
