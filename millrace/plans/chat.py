"""Batch inference and behaviour testing for chat models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import columns
from millrace.functions.text import strip
from millrace.models import stand_ins
from millrace.operators import behaviour
from millrace.operators.completion import (
    MAX_TOKENS,
    CallPolicy,
    Client,
    complete,
    complete_conversations,
)
from millrace.operators.validation import require
from millrace.runtime import run_concurrently, new_scratch_path
from millrace.sources.store import load_table, save_table
from millrace.sources.tables import read_table

HOSTED_POLICY = CallPolicy(max_tries=3, concurrency=8)


def answer_calls(
    calls: DataFrame,
    make_client: Callable[[], Client],
    folder: str,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Send each call once, with its own token limit and temperature, and checkpoint the results in ``folder``."""
    requests = calls.selectExpr(
        "call_id",
        "messages",
        f"coalesce(max_tokens, {MAX_TOKENS}) AS max_tokens",
        "temperature",
    )
    return complete(requests, "call_id", make_client, folder, policy)


def evaluate_behaviour_tests(
    calls: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Evaluate each test case against the responses to its calls.

    Writes three tables to ``folder``: ``verdicts``, ``failures`` (the calls of failed cases) and ``summary``
    (whether all cases passed). With ``strict``, raises after writing them if any case failed.
    """
    test_results = save_table(
        behaviour.evaluate_test_cases(calls), f"{folder}/verdicts"
    )
    call_details = calls.select(*behaviour.CASE, "call_id", "messages", "response")
    failures = call_details.join(
        test_results.filter("NOT passed"), list(behaviour.CASE), "left_semi"
    )
    summary = test_results.selectExpr(
        "count(*) AS n_cases",
        "count_if(NOT passed) AS n_failed",
        "n_failed = 0 AS all_passed",
    )
    run_concurrently(
        calls.sparkSession,
        [
            lambda: save_table(failures, f"{folder}/failures"),
            lambda: save_table(summary, f"{folder}/summary"),
        ],
    )
    return require(test_results, "passed") if strict else test_results


def run_behaviour_tests(
    calls: DataFrame,
    make_client: Callable[[], Client],
    folder: str,
    policy: CallPolicy = CallPolicy(),
    strict: bool = False,
) -> DataFrame:
    """Build each test call's prompt, send it to the model and evaluate the responses, ignoring recorded ones.

    Writes every call with its response or error to ``folder/answers``, alongside the outputs of
    ``evaluate_behaviour_tests``. Responses to templated prompts are lowercased. A rerun sends only
    new and changed calls.
    """
    calls_with_prompts = behaviour.with_test_prompts(calls.drop("response")).fillna(
        {"max_tokens": MAX_TOKENS}
    )
    has_prompt = "NOT is_templated OR messages IS NOT NULL"
    completions = answer_calls(
        calls_with_prompts.filter(has_prompt), make_client, f"{folder}/outcomes", policy
    )
    responses = calls_with_prompts.join(completions, "call_id", "left").selectExpr(
        "call_id",
        *behaviour.CASE,
        "messages",
        "max_tokens",
        f"{strip('if(is_templated, lower(reply_text), reply_text)')} AS response",
        f"if({has_prompt}, error, 'the call has no topic') AS error",
    )
    return evaluate_behaviour_tests(
        save_table(responses, f"{folder}/answers"), folder, strict
    )


def answer_conversations(
    turns: DataFrame,
    make_client: Callable[[], Client],
    folder: str,
    policy: CallPolicy = CallPolicy(),
    strict: bool = False,
) -> DataFrame:
    """Request one completion per conversation and write the failed requests to ``folder/failures``.

    With ``strict``, raises afterwards if any request failed. Successful completions stay checkpointed for a rerun.
    """
    completions = complete_conversations(
        turns, make_client, f"{folder}/outcomes", policy=policy
    )
    failures = save_table(
        completions.filter("error IS NOT NULL").drop("reply_text"), f"{folder}/failures"
    )
    if strict:
        require(failures, "error IS NULL")
    return completions


def _read_chat_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_calls")


def chat_behaviour_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the pass/fail result of each recorded behaviour test."""
    return evaluate_behaviour_tests(
        _read_chat_calls(spark, data_dir), new_scratch_path(spark, "behaviour"), strict
    )


def prompt_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every test prompt template with every recorded topic."""
    return behaviour.expand_prompts(_read_chat_calls(spark, data_dir))


def chat_prompt_verdict_job(
    spark: SparkSession,
    data_dir: str,
    make_client: Callable[[], Client] = lambda: stand_ins.reverse_messages,
    folder: str | None = None,
) -> DataFrame:
    """Run the behaviour tests against a model and return each result with its responses in call order."""
    folder = folder or new_scratch_path(spark, "behaviour")
    test_results = run_behaviour_tests(
        _read_chat_calls(spark, data_dir), make_client, folder
    )
    sorted_responses_expr = (
        "array_compact(sort_array(collect_list(struct(call_id, response))).response)"
    )
    responses = (
        load_table(spark, f"{folder}/answers")
        .groupBy(*behaviour.CASE)
        .agg(*columns(responses=sorted_responses_expr))
    )
    return test_results.join(responses, list(behaviour.CASE)).select(
        *behaviour.CASE, "n_calls", "responses", "passed"
    )


def prompt_batch_complete(
    spark: SparkSession,
    data_dir: str,
    make_client: Callable[[], Client] = lambda: stand_ins.reverse_prompt,
    folder: str | None = None,
) -> DataFrame:
    """Return a stripped, lowercased completion for each recorded call. Reuse ``folder`` to resume a run."""
    completions = answer_calls(
        _read_chat_calls(spark, data_dir),
        make_client,
        folder or new_scratch_path(spark, "completions"),
    )
    return completions.selectExpr(
        "call_id",
        f"lower({strip('reply_text')}) AS completion",
        "error IS NOT NULL AS failed",
    )


def conversation_complete(
    spark: SparkSession,
    data_dir: str,
    make_client: Callable[[], Client] = lambda: stand_ins.first_words,
    folder: str | None = None,
) -> DataFrame:
    """Return a stripped completion for each full conversation.

    Raises if any request fails. A rerun with the same ``folder`` retries only the failed requests.
    """
    turns = read_table(spark, data_dir, "conversations")
    folder = folder or new_scratch_path(spark, "completions")
    completions = answer_conversations(
        turns, make_client, folder, CallPolicy(retry_failed=True), strict=True
    )
    return completions.selectExpr(
        "conv_id", "n_messages", f"{strip('reply_text')} AS completion"
    )


def response_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every user prompt in each conversation has a response."""
    return behaviour.coverage_checks(read_table(spark, data_dir, "conversations"))


def response_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each recorded response is within its call's word limit."""
    return behaviour.length_checks(_read_chat_calls(spark, data_dir)).select(
        "call_id", "max_tokens", "n_words", "success"
    )
