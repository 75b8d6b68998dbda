"""DuckDB SQL reference queries for ``retrieval``. Searches are brute force, so they only suit small tables."""

from millrace import press
from millrace.plans.annotation_sql import printed


def _token_counts_sql(source_sql: str, text_col: str) -> str:
    buckets_expr = f"list_transform(string_split({text_col}, ' '), lambda token: ('0x' || md5(token)[:8])::BIGINT % 384)"
    counts_expr = "list_transform(range(384), lambda slot: len(list_filter(slots, lambda used: used = slot))::FLOAT)"
    return f"SELECT * EXCLUDE (slots), {counts_expr} AS embedding FROM (SELECT *, {buckets_expr} AS slots FROM ({source_sql}))"


_DISTANCE = """list_sum(list_transform(
    list_zip(queries.embedding, entries.embedding), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2))"""

PRESS_ROW_TEXT = f"""
SELECT reading_id, concat_ws(' ', {", ".join(map(printed, press.VALUES[1:]))}) AS doc_text FROM press_readings"""

PRESS_TEXT_EMBEDDINGS = f"SELECT reading_id, embedding FROM ({_token_counts_sql(PRESS_ROW_TEXT, 'doc_text')})"

PRESS_SEARCH = f"""
WITH entries AS MATERIALIZED ({_token_counts_sql(PRESS_ROW_TEXT, "doc_text")}),
queries AS MATERIALIZED ({_token_counts_sql("SELECT query_id, query_text FROM search_queries", "query_text")}),
closest AS (
    SELECT query_id, (
        SELECT min({{'distance': round(list_distance(queries.embedding, entries.embedding) ** 2),
            'reading_id': reading_id, 'doc_text': doc_text}}) FROM entries) AS best
    FROM queries)
SELECT query_id, best.reading_id, best.distance, best.doc_text FROM closest WHERE best IS NOT NULL"""

_IS_VALID = "doc_key IS NOT NULL AND len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384"

VECTOR_COLLECTION_UPSERT = f"""
SELECT doc_key, update_id, doc_text, embedding FROM vector_updates
WHERE {_IS_VALID}
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY update_id DESC) = 1"""

VECTOR_UPDATE_STATUS = f"""
SELECT DISTINCT update_id, doc_key,
    CASE WHEN ({_IS_VALID}) IS NOT TRUE THEN 'quarantined'
        WHEN update_id = stored_update_id THEN 'current' ELSE 'superseded' END AS status,
    stored_update_id
FROM vector_updates
LEFT JOIN (SELECT doc_key, update_id AS stored_update_id FROM ({VECTOR_COLLECTION_UPSERT})) USING (doc_key)"""

VECTOR_NEAREST_EXACT = f"""
WITH entries AS ({VECTOR_COLLECTION_UPSERT}),
closest AS (
    SELECT query_id, (
        SELECT min({{'distance': {_DISTANCE}, 'doc_key': doc_key, 'doc_text': doc_text}}, 10) FROM entries) AS best
    FROM search_queries AS queries)
SELECT query_id, rank_no, hit.doc_key, hit.distance, hit.doc_text
FROM (SELECT query_id, generate_subscripts(best, 1)::INT AS rank_no, unnest(best) AS hit FROM closest)"""
