"""DuckDB SQL reference queries for ``chat``, assuming the stub models in ``stand_ins``."""

from millrace.plans.annotation_sql import WHITESPACE_CHARS, strip_whitespace


def words(text_expr: str) -> str:
    """Return a SQL expression that splits text into words on Unicode whitespace."""
    return f"regexp_extract_all({text_expr}, '[^{WHITESPACE_CHARS}]+')"


NORMALISED_RESPONSE = strip_whitespace(
    "if(check_kind = 'directional', lower(response), response)"
)

CHAT_BEHAVIOUR = f"""
SELECT case_id, check_kind, count(*) AS n_calls, count(response) AS n_answered,
    CASE WHEN n_answered < n_calls THEN false
        WHEN check_kind IN ('directional', 'context', 'style')
            THEN n_calls > 1 AND count(DISTINCT {NORMALISED_RESPONSE}) = n_calls
        WHEN check_kind = 'length' THEN bool_and(max_tokens IS NULL OR len({words("response")}) <= max_tokens)
        ELSE true END AS passed
FROM chat_calls GROUP BY case_id, check_kind"""

CHAT_PROMPT_VERDICTS = f"""
WITH prompts AS (
    SELECT *, coalesce(max_tokens, 50) AS word_limit, CASE check_kind
        WHEN 'directional' THEN 'ML applied to ' || nullif(topic, '') || '.'
        WHEN 'coverage' THEN nullif(topic, '') || ' is the next big wave in machine learning.'
        ELSE array_to_string(list_transform(messages, lambda message: message.content), ' ') END AS prompt
    FROM chat_calls),
answers AS (
    SELECT *, list_reverse({words("prompt")})[:if(word_limit < 1, 0, word_limit::BIGINT + 1)] AS answer,
        if(len(answer) > 0, array_to_string(answer, ' '), NULL) AS spelled,
        if(check_kind IN ('directional', 'coverage'), lower(spelled), spelled) AS reply
    FROM prompts)
SELECT case_id, check_kind, count(*) AS n_calls,
    coalesce(list(reply ORDER BY call_id) FILTER (reply IS NOT NULL), []) AS responses,
    CASE WHEN count(reply) < n_calls THEN false
        WHEN check_kind IN ('directional', 'context', 'style') THEN n_calls > 1 AND count(DISTINCT reply) = n_calls
        WHEN check_kind = 'length' THEN bool_and(len(answer) <= word_limit)
        ELSE true END AS passed
FROM answers GROUP BY case_id, check_kind"""

PROMPT_EXPAND = """
SELECT 'directional' AS template_name, topic, 'ML applied to ' || topic || '.' AS prompt
FROM chat_calls WHERE topic != ''
UNION SELECT 'coverage', topic, topic || ' is the next big wave in machine learning.'
FROM chat_calls WHERE topic != ''"""

PROMPT_BATCH_COMPLETE = f"""
WITH answers AS (
    SELECT call_id, list_reverse({words("messages[-1].content")})[:greatest(coalesce(max_tokens, 50), 0)] AS answer
    FROM chat_calls)
SELECT call_id, if(len(answer) > 0, lower(array_to_string(answer, ' ')), NULL) AS completion,
    completion IS NULL AS failed
FROM answers"""

CONVERSATION_COMPLETE = f"""
WITH turns AS (
    SELECT DISTINCT *, {words("text")}[1] AS word FROM conversations
    WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
SELECT conv_id, count(*) AS n_messages,
    coalesce(array_to_string((list(word ORDER BY turn, role, text) FILTER (word IS NOT NULL))[:50], ' '), '')
        AS completion
FROM turns GROUP BY conv_id"""

RESPONSE_COVERAGE = """
WITH prompts AS (
    SELECT DISTINCT conv_id, turn, EXISTS (
        FROM conversations AS reply WHERE reply.conv_id = asked.conv_id AND reply.turn = asked.turn + 1
            AND reply.role = 'assistant' AND reply.text IS NOT NULL) AS answered
    FROM conversations AS asked WHERE role = 'user' AND turn IS NOT NULL)
SELECT conv_id, count(*) AS n_prompts, count(*) FILTER (answered) AS n_answered,
    min(turn) FILTER (NOT answered) AS first_unanswered, n_prompts = n_answered AS success
FROM prompts GROUP BY conv_id"""

RESPONSE_LENGTH = f"""
SELECT call_id, max_tokens, len({words("response")})::INT AS n_words,
    response IS NOT NULL AND (max_tokens IS NULL OR n_words <= max_tokens) AS success
FROM chat_calls"""
