"""DuckDB SQL reference queries for ``synthetic``."""

from millrace import press
from millrace.plans.annotation_sql import FAULT_LABELS, RULE_LABELS

# DuckDB's JSON parser accepts trailing commas and NaN, so check for them explicitly outside string literals.
_PARSED = r"""
documents AS (
    SELECT DISTINCT *, if(
        regexp_matches(regexp_replace(reply_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
        NULL, try_cast(reply_text AS JSON)) AS document
    FROM model_replies),
parsed AS (
    SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS records,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'call_failed' WHEN document IS NULL THEN 'not_json'
            WHEN list_distinct(list_transform(records, lambda item: coalesce(json_type(item), 'NULL'))) = ['OBJECT']
            THEN 'ok' ELSE 'wrong_shape' END AS parse_status
    FROM documents)"""


def _value(name: str, dtype: str) -> str:
    text_expr = f"json_extract_string(record, '{press.EXTERNAL_NAMES[name]}')"
    if dtype == "timestamp_ntz":
        return f"if(length({text_expr}) = 19, try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S'), NULL) AS {name}"
    allowed_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if dtype == "double" else "")
    return f"if(json_type(record, '{name}') IN ({allowed_types}), try_cast({text_expr} AS {dtype}), NULL) AS {name}"


_IS_COMPLETE = " AND ".join(
    f"json_type(item, '{key}') != 'NULL'" for key in press.EXTERNAL_NAMES.values()
)

REPLY_PARSE_STATUS = f"""
WITH {_PARSED}
SELECT reply_id, request_id, parse_status, if(parse_status = 'ok', len(records), 0)::INT AS n_records,
    if(parse_status = 'ok', len(list_filter(records, lambda item: {_IS_COMPLETE})), 0)::INT AS n_complete
FROM parsed"""

SYNTHETIC_DATASET = f"""
WITH {_PARSED},
taken AS (
    FROM parsed WHERE parse_status = 'ok' AND attempt_no IN (1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt_no, reply_id) = 1)
SELECT request_id, record_no, {", ".join(_value(name, dtype) for name, dtype in press.VALUE_TYPES.items())}
FROM (SELECT request_id, unnest(range(len(records)))::INT AS record_no, unnest(records) AS record FROM taken)"""

SYNTHETIC_RULE_COVERAGE = f"""
WITH labelled AS (SELECT {RULE_LABELS} AS faults FROM ({SYNTHETIC_DATASET})),
uses AS (SELECT unnest(if(faults = [], ['none'], faults)) AS fault_label, true AS used FROM labelled)
SELECT fault_label, count(used) AS n_records, count(used) / (SELECT greatest(count(*), 1) FROM labelled) AS share
FROM (SELECT unnest({[*FAULT_LABELS, "none"]}) AS fault_label)
LEFT JOIN uses USING (fault_label) GROUP BY fault_label"""

GENERATION_REQUEST_RETRIES = f"""
WITH {_PARSED},
tries AS (
    SELECT *, parse_status = 'ok' AND attempt_no IN (1, 2, 3) AS usable FROM parsed
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt_no ORDER BY reply_id) = 1)
SELECT request_id, coalesce(min(attempt_no) FILTER (usable), 3) AS n_tries, bool_or(usable) AS succeeded,
    arg_min(reply_text, attempt_no) FILTER (usable) AS reply_text
FROM tries GROUP BY request_id"""

_SYNTHETIC_MEASURES = ", ".join(
    f"(i * {position} % 997){' / 8' if name in press.DOUBLE_MEASURES else ''} AS {name}"
    for position, name in enumerate(press.MEASURES, start=1)
)

GENERATED_READINGS = f"""
SELECT TIMESTAMP '2025-02-01' + to_hours(6 * (i % 50)) AS reading_ts, i // 50 AS press_id, {_SYNTHETIC_MEASURES}
FROM (SELECT unnest(range(count(DISTINCT request_id))) AS i FROM model_replies) WHERE i % 60 != 0"""
