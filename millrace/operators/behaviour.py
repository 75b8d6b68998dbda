"""Behavioural tests for chat models: prompt generation and response evaluation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millrace.functions.sql import columns, literal, rows
from millrace.functions.text import strip, word_count

PLACEHOLDER = "{token}"
# Prompt templates for the test kinds that are parameterized by topic.
TEMPLATES = {
    "directional": "ML applied to {token}.",
    "coverage": "{token} is the next big wave in machine learning.",
}

CASE = ("case_id", "check_kind")
# Matches the test kinds that require a distinct response for every call.
REQUIRES_DISTINCT_RESPONSES = "check_kind IN ('directional', 'context', 'style')"
# Compare responses by digest so that the full text is never shuffled or kept in state.
RESPONSE_DIGEST = f"unhex(sha2({strip("if(check_kind = 'directional', lower(response), response)")}, 256))"


def expand_prompts(
    calls: DataFrame, templates: Mapping[str, str] = TEMPLATES
) -> DataFrame:
    """Render every template for each distinct, non-empty ``topic``. Topics are substituted literally."""
    prompts_expr = rows(
        {
            "template_name": literal(name),
            "topic": "topic",
            "prompt": f"replace({literal(template)}, {literal(PLACEHOLDER)}, topic)",
        }
        for name, template in templates.items()
    )
    return (
        calls.select("topic").filter("topic != ''").distinct().selectExpr(prompts_expr)
    )


def with_test_prompts(
    calls: DataFrame, templates: Mapping[str, str] = TEMPLATES
) -> DataFrame:
    """Replace ``messages`` with a single prompt rendered from ``topic`` wherever ``check_kind`` has a template.

    These calls are flagged ``is_templated``; their ``messages`` are null if the topic is null or empty.
    """
    template_expr = f"map({', '.join(literal(text) for pair in templates.items() for text in pair)})[check_kind]"
    prompt_expr = f"replace({template_expr}, {literal(PLACEHOLDER)}, topic)"
    messages_expr = f"if(topic != '', array(named_struct('role', 'user', 'content', {prompt_expr})), NULL)"
    return calls.selectExpr(
        "*", f"{template_expr} IS NOT NULL AS is_templated"
    ).selectExpr(
        "* EXCEPT (messages)",
        f"if(is_templated, {messages_expr}, messages) AS messages",
    )


def length_checks(calls: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``success``, which is true if the response is non-null and within ``max_tokens`` words."""
    word_counts_df = calls.selectExpr("*", f"{word_count('response')} AS n_words")
    return word_counts_df.selectExpr(
        "*", "coalesce(n_words <= max_tokens, response IS NOT NULL) AS success"
    )


def evaluate_test_cases(calls: DataFrame) -> DataFrame:
    """Return one pass/fail result per test case.

    Every call must have a response. Directional, context and style cases also require at least two
    responses, all distinct. Length cases require every response to be within its word limit.
    """
    checks_df = calls.selectExpr(
        *CASE,
        "response IS NOT NULL AS is_answered",
        f"if({REQUIRES_DISTINCT_RESPONSES}, {RESPONSE_DIGEST}, NULL) AS digest",
        f"check_kind = 'length' AND {word_count('response')} > max_tokens AS is_too_long",
    )
    all_distinct = "count(*) >= 2 AND count(DISTINCT digest) = count(*)"
    return checks_df.groupBy(*CASE).agg(
        *columns(
            n_calls="count(*)",
            n_answered="count_if(is_answered)",
            passed=f"bool_and(is_answered) AND count_if(is_too_long) = 0 AND (NOT {REQUIRES_DISTINCT_RESPONSES} OR {all_distinct})",
        )
    )


def coverage_checks(turns: DataFrame) -> DataFrame:
    """Check per conversation that each user turn is followed by an assistant turn with non-null text.

    Answers are grouped under the preceding turn number, so an aggregation replaces a self-join.
    """
    is_answer = "role = 'assistant' AND text IS NOT NULL"
    prompts_df = (
        turns.filter(f"turn IS NOT NULL AND (role = 'user' OR {is_answer})")
        .groupBy(
            "conv_id",
            *columns(prompt_turn="if(role = 'user', turn, try_subtract(turn, 1))"),
        )
        .agg(
            *columns(
                is_asked="bool_or(role = 'user')",
                is_answered="bool_or(role = 'assistant')",
            )
        )
        .filter("is_asked")
    )
    return prompts_df.groupBy("conv_id").agg(
        *columns(
            n_prompts="count(*)",
            n_answered="count_if(is_answered)",
            first_unanswered="min(if(is_answered, NULL, prompt_turn))",
            success="bool_and(is_answered)",
        )
    )
