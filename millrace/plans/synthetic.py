"""Generate synthetic press readings with an LLM and parse its replies into a typed dataset."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace import press
from millrace.functions.sql import array, columns, literal, struct
from millrace.models import stand_ins
from millrace.operators.completion import CallPolicy, Client, complete
from millrace.operators.labelling import rule_coverage
from millrace.operators.replies import (
    MAX_TRIES,
    select_first_valid_reply,
    parse_status,
    parse_reply_records,
)
from millrace.plans.conversion import round_trip
from millrace.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_small_scan,
)
from millrace.sources.codecs import parse_json
from millrace.sources.store import save_table
from millrace.sources.tables import read_table

N_REQUESTS = 10
_NUMBER_PLACEHOLDER = "{number}"
PROMPT = {
    "system": "You are an engineer who maintains tablet presses.",
    "user": (
        f"Make up reading {_NUMBER_PLACEHOLDER} of a series of sensor readings of tablet presses, taken {press.STEP_HOURS} hours"
        " apart, as training data for predicting maintenance. Answer with one JSON object and nothing else."
        ' It has "timestamp", written as yyyy-MM-dd HH:mm:ss, and these numbers: '
        + ", ".join(
            f"{name} ({'integer' if dtype == 'bigint' else 'decimal'})"
            for name, dtype in press.VALUE_TYPES.items()
            if name != "reading_ts"
        )
    ),
}


def require_records(reply: str) -> None:
    """Raise unless the entire reply is a JSON object or a non-empty array containing only objects."""
    parsed = parse_json(reply)
    records = parsed if isinstance(parsed, list) else [parsed]
    if not records or not all(isinstance(record, dict) for record in records):
        raise ValueError("the reply is neither an object nor an array of objects")


POLICY = CallPolicy(max_tries=MAX_TRIES, wait_seconds=1.0, accept=require_records)


def request_readings(
    requests_df: DataFrame,
    client_factory: Callable[[], Client],
    checkpoint_dir: str,
    policy: CallPolicy = POLICY,
) -> DataFrame:
    """Request one reading per ``request_id``, retrying on invalid replies and saving results to ``checkpoint_dir``."""
    messages_expr = array(
        struct(
            {
                "role": literal(role),
                "content": f"replace({literal(template)}, '{_NUMBER_PLACEHOLDER}', string(request_id))",
            }
        )
        for role, template in PROMPT.items()
    )
    json_format_expr = struct({"type": literal("json_object")})
    prompts_df = requests_df.select(
        "*",
        *columns(
            messages=messages_expr, temperature="1D", response_format=json_format_expr
        ),
    )
    return complete(prompts_df, "request_id", client_factory, checkpoint_dir, policy)


def generate_readings(
    spark: SparkSession,
    client_factory: Callable[[], Client],
    output_dir: str,
    n_requests: int = N_REQUESTS,
    policy: CallPolicy = POLICY,
) -> DataFrame:
    """Send ``n_requests`` requests, write the readings as CSV to ``output_dir/dataset`` and read them back.

    Requests that exhaust their retries are written to ``output_dir/failures`` with their errors. A rerun,
    even with a higher ``n_requests``, only sends requests that have no saved result.
    """
    results_df = request_readings(
        spark.range(n_requests).toDF("request_id"),
        client_factory,
        f"{output_dir}/outcomes",
        policy,
    )
    results_df = materialize(results_df, "generated")
    save_table(
        results_df.filter("error IS NOT NULL").drop("reply_text"),
        f"{output_dir}/failures",
    )
    readings_df = (
        parse_reply_records(repartition_small_scan(results_df))
        .select(*press.VALUES)
        .toDF(*press.EXTERNAL_NAMES.values())
    )
    return round_trip(readings_df, "csv", f"{output_dir}/dataset").toDF(*press.VALUES)


def replay_requests(replies_df: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Replay logged requests without calling the model, using the first logged reply for each attempt."""
    first_reply_exprs = (
        f"min_by(struct(attempt_no, http_status, reply_text), reply_id) FILTER (WHERE attempt_no = {attempt_no})"
        for attempt_no in range(1, MAX_TRIES + 1)
    )
    requests_df = replies_df.groupBy("request_id").agg(
        *columns(recorded=f"array_compact({array(first_reply_exprs)})")
    )
    return request_readings(
        requests_df,
        lambda: stand_ins.replay,
        checkpoint_dir,
        replace(POLICY, wait_seconds=0),
    )


def build_dataset(replies_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the records from each request's first valid reply as CSV to ``output_dir/dataset``.

    Requests with no valid reply are written to ``output_dir/unanswered``. Returns the dataset read back from CSV.
    """
    selected_df = materialize(select_first_valid_reply(replies_df), "usable-replies")
    dataset_df, _ = run_concurrently(
        replies_df.sparkSession,
        [
            partial(
                round_trip,
                parse_reply_records(repartition_small_scan(selected_df)),
                "csv",
                f"{output_dir}/dataset",
            ),
            partial(
                save_table,
                selected_df.filter("reply_text IS NULL").select("request_id"),
                f"{output_dir}/unanswered",
            ),
        ],
    )
    return dataset_df


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "model_replies"))


def reply_parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and record count of each logged reply."""
    return parse_status(_read_replies(spark, data_dir))


def synthetic_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed dataset from the logged replies."""
    return build_dataset(
        _read_replies(spark, data_dir), new_scratch_path(spark, "synthetic")
    )


def synthetic_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each fault label in the synthetic readings."""
    return rule_coverage(
        parse_reply_records(select_first_valid_reply(_read_replies(spark, data_dir)))
    )


def generation_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged requests and return the attempt count, success flag and final reply for each."""
    results_df = replay_requests(
        read_table(spark, data_dir, "model_replies"),
        new_scratch_path(spark, "outcomes"),
    )
    return results_df.selectExpr(
        "request_id", "n_tries", "error IS NULL AS succeeded", "reply_text"
    )


def press_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dataset with the stub model, sending one request per distinct request in the reply log."""
    n_requests = (
        read_table(spark, data_dir, "model_replies")
        .select("request_id")
        .distinct()
        .count()
    )
    output_dir = new_scratch_path(spark, "generation")
    policy = replace(POLICY, wait_seconds=0)
    return generate_readings(
        spark, lambda: stand_ins.make_up_reading, output_dir, n_requests, policy
    )
