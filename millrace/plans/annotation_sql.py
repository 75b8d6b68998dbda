"""DuckDB SQL reference queries for ``annotation``."""

from millrace import press
from millrace.plans.ingest_sql import PRESS_ROWS_CTE

WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"


def strip_whitespace(text_expr: str) -> str:
    """Return a SQL expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text_expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def printed(name: str) -> str:
    """Return a SQL expression that formats a reading's column as a string.

    The result is exact for doubles that DuckDB prints without an exponent.
    """
    if name == "reading_ts":
        return "coalesce(strftime(reading_ts, '%Y-%m-%d %H:%M:%S'), 'nan')"
    return f"coalesce(nullif({name}::VARCHAR, '-nan'), 'nan')"


def _nan_to_null(name: str) -> str:
    return f"if(isnan({name}), NULL, {name})"


_FAULT_RULES = {
    "Overheating": f"{_nan_to_null('temperature')} > 100",
    "Pressure Issue": f"{_nan_to_null('pressure')} > 200",
    "Vibration Issue": f"greatest({_nan_to_null('vibration_x')}, {_nan_to_null('vibration_y')}, {_nan_to_null('vibration_z')}) > 0.2",
    "Low Oil Level": "oil_level < 5",
    "Tablet Weight Issue": f"{_nan_to_null('tablet_weight')} NOT BETWEEN 0.5 AND 1.5",
    "Tablet Thickness Issue": f"{_nan_to_null('tablet_thickness')} NOT BETWEEN 2 AND 4",
    "Tooling Wear Issue": f"{_nan_to_null('tooling_wear')} > 0.1",
}
FAULT_LABELS = list(_FAULT_RULES)
RULE_LABELS = " || ".join(
    f"if({condition}, ['{label}'], [])" for label, condition in _FAULT_RULES.items()
)
CONTEXT = f"coalesce(array_to_string({RULE_LABELS}, '; '), '')"

LABEL_COMPARISON_CTE = f"""compared AS (
    SELECT *, list_sort({RULE_LABELS}) AS expected,
        list_sort(list_distinct(list_transform(
            string_split(coalesce(context, ''), ';'), lambda part: nullif({strip_whitespace("part")}, '')))) AS found
    FROM reviewed_readings)"""

PRESS_ANNOTATION = f"""
WITH {PRESS_ROWS_CTE} SELECT {", ".join(press.VALUES)}, {CONTEXT} AS context FROM press_rows WHERE good"""

ANNOTATION_AUDIT = f"""
WITH {LABEL_COMPARISON_CTE}
SELECT count(*) AS n_rows, count(*) FILTER (expected = found) AS n_correct,
    count(*) FILTER (expected != found) AS n_incorrect
FROM compared"""

ANNOTATION_REPAIR_MERGE = f"""
WITH {LABEL_COMPARISON_CTE}
SELECT review_id, if(expected = found, context, {CONTEXT}) AS context, expected != found AS repaired FROM compared"""

PRESS_RULE_FLAGS = f"""
SELECT reading_id,
    {", ".join(f"({condition}) IS TRUE AS {label.lower().replace(' ', '_')}" for label, condition in _FAULT_RULES.items())}
FROM press_readings"""

PRESS_FAULT_LABELS = f"""
SELECT reading_id, press_id, reading_ts, {CONTEXT} AS context, len({RULE_LABELS})::INT AS n_labels
FROM press_readings WHERE n_labels > 0"""

PRESS_REVIEW_RECORDS = f"""
SELECT reading_id,
    concat_ws(', ', {", ".join(f"'{title}: ' || {printed(name)}" for name, title in press.TITLES.items())})
        AS query_text,
    {CONTEXT} AS context
FROM press_readings"""

LABEL_MISMATCHES = f"""
WITH {LABEL_COMPARISON_CTE}
SELECT review_id, expected AS expected_labels, found AS stored_labels,
    list_filter(expected, lambda label: NOT list_contains(found, label)) AS missing_labels,
    list_filter(found, lambda label: NOT list_contains(expected, label)) AS extra_labels
FROM compared WHERE expected != found"""

LABEL_AGREEMENT_REPORT = f"""
WITH {LABEL_COMPARISON_CTE},
uses AS (SELECT unnest(list_distinct(expected || found)) AS fault_label, expected, found FROM compared),
counts AS (
    SELECT fault_label, count(*) FILTER (fault_label IN expected AND fault_label IN found) AS n_both,
        count(*) FILTER (NOT list_contains(found, fault_label)) AS n_rule_only,
        count(*) FILTER (NOT list_contains(expected, fault_label)) AS n_stored_only
    FROM (SELECT unnest({FAULT_LABELS}) AS fault_label) LEFT JOIN uses USING (fault_label) GROUP BY fault_label)
SELECT *, if(n_both = 0, 0, n_both / (n_both + n_stored_only)) AS precision_score,
    if(n_both = 0, 0, n_both / (n_both + n_rule_only)) AS recall,
    if(n_both = 0, 0, 2 * precision_score * recall / (precision_score + recall)) AS f1
FROM counts"""

PRESS_FAULT_SUMMARY = f"""
WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY press_id) AS n_readings
    FROM (SELECT DISTINCT * FROM press_readings WHERE press_id IS NOT NULL))
SELECT press_id, fault_label, count(*) AS n_labelled, n_readings, count(*) / n_readings AS share,
    min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM (SELECT *, unnest({RULE_LABELS}) AS fault_label FROM readings) GROUP BY press_id, fault_label, n_readings"""
