"""Checkpointed batch inference against a caller-supplied text model.

A *client* is a function that takes a request and returns the reply text, raising if the call fails. A
request is a dictionary of the row's columns, usually ``messages``, ``max_tokens`` and
``temperature``. Operators take a client factory and call it at most once per task.

Calls are billed and non-deterministic, so Spark task retries and job restarts must not repeat them.
Tasks therefore checkpoint results incrementally, keyed by a digest of the full request, in files
named after the requests they contain: a retried task skips existing files, and a restarted job
skips checkpointed digests. Any change to a request makes it a new request.
"""

import hashlib
import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.sql import columns, literal, quoted
from millrace.operators.ordering import get_latest_records
from millrace.runtime import arrow_schema, materialize
from millrace.sources.codecs import encode_parquet
from millrace.sources.files import for_each_partition
from millrace.sources.filesystem import make_folder, task_output

Client = Callable[[dict], str]

MAX_TOKENS = 50

_OUTCOME_COLUMNS = ("n_tries", "reply_text", "error")
_CHECKPOINT_SCHEMA = (
    "_digest string, _sitting int, n_tries int, reply_text string, error string"
)
# Approximate memory overhead of a message as a Python dictionary, excluding its text.
_MESSAGE_BYTES = 300


@dataclass(frozen=True)
class CallPolicy:
    """Retry, concurrency and checkpoint settings for model calls.

    ``accept`` validates a reply; if it raises, the attempt counts as failed. Each task keeps
    ``concurrency`` calls in flight, so values above 1 require a thread-safe client. Results are checkpointed
    every ``requests_per_file`` requests or ``bytes_per_file`` request bytes, which bounds both task memory
    and the calls repeated after an executor is lost. With ``retry_failed``, checkpointed failures are resent.
    """

    max_tries: int = 1
    wait_seconds: float = 1.0
    accept: Callable[[str], object] | None = None
    concurrency: int = 1
    requests_per_file: int = 1000
    bytes_per_file: int = 16 << 20
    retry_failed: bool = False


def _send_with_retries(
    client: Client, requests: Sequence[dict], policy: CallPolicy
) -> list[dict]:
    """Send all requests and retry failures in rounds, with a single wait before each retry round."""

    def send_request(request: dict) -> dict:
        result = {"n_tries": request["attempt_no"], "reply_text": None, "error": None}
        try:
            reply = client(request)
            if not isinstance(reply, str):
                raise TypeError(f"the reply is a {type(reply).__name__}, not text")
            if policy.accept:
                policy.accept(reply)
        except Exception as exc:
            return result | {"error": f"{type(exc).__name__}: {exc}"}
        return result | {"reply_text": reply}

    results, pending = {}, range(len(requests))
    with ThreadPoolExecutor(policy.concurrency) as pool:
        map_fn = pool.map if policy.concurrency > 1 else map
        for attempt_no in range(1, policy.max_tries + 1):
            if attempt_no > 1 and pending:
                time.sleep(policy.wait_seconds)
            attempts = [
                requests[index] | {"attempt_no": attempt_no} for index in pending
            ]
            results.update(zip(pending, map_fn(send_request, attempts), strict=True))
            pending = [index for index in pending if results[index]["error"]]
    return [results[index] for index in range(len(requests))]


def _as_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batch_requests(
    requests: Iterable[dict], policy: CallPolicy
) -> Iterator[dict[str, dict]]:
    """Yield batches of requests keyed by digest, one batch per checkpoint file."""
    batch, n_bytes = {}, 0
    for request in requests:
        n_bytes += request.pop("_n_bytes")
        batch[request.pop("_digest")] = request
        if len(batch) >= policy.requests_per_file or n_bytes >= policy.bytes_per_file:
            yield batch
            batch, n_bytes = {}, 0
    if batch:
        yield batch


def _complete_pending_requests(
    requests: DataFrame,
    partition_rows: Callable[[DataFrame, int], DataFrame],
    build_requests: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    make_client: Callable[[], Client],
    folder: str,
    policy: CallPolicy,
) -> DataFrame:
    """Send the requests that are still pending, then join every input row to its latest checkpointed result.

    Rows must have ``_digest`` and ``_n_bytes``. ``partition_rows`` distributes the pending rows over a given
    number of partitions, and ``build_requests`` converts each partition's rows to requests.
    """
    spark = requests.sparkSession
    batch_schema = arrow_schema(_CHECKPOINT_SCHEMA)
    make_folder(spark, folder)
    checkpoint_df = spark.read.schema(_CHECKPOINT_SCHEMA).parquet(folder)
    run_no = checkpoint_df.selectExpr("coalesce(max(_sitting), 0) + 1").first()[0]
    completed_df = (
        checkpoint_df.filter("error IS NULL") if policy.retry_failed else checkpoint_df
    )
    completed_digests_df = completed_df.selectExpr("_digest", "TRUE AS _settled")
    requests = materialize(
        requests.join(completed_digests_df.distinct(), "_digest", "left"), "requests"
    )
    pending_df = requests.filter("_settled IS NULL").drop("_settled")
    n_files_expr = f"greatest(count(*) / {policy.requests_per_file}, sum(_n_bytes) / {policy.bytes_per_file})"
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(pending_df.selectExpr(n_files_expr).first()[0] / 100),
    )
    with task_output(spark, folder) as output:

        def send_and_checkpoint(batches: Iterator[pa.RecordBatch]) -> None:
            writer, client = output.open(), None
            for request_batch in _batch_requests(build_requests(batches), policy):
                file_name = f"{run_no}-{hashlib.sha256(''.join(request_batch).encode()).hexdigest()}.parquet"
                if not writer.exists(file_name):
                    client = client or make_client()
                    results = zip(
                        request_batch,
                        _send_with_retries(
                            client, list(request_batch.values()), policy
                        ),
                        strict=True,
                    )
                    rows = [
                        {"_digest": digest, "_sitting": run_no} | result
                        for digest, result in results
                    ]
                    writer.write(
                        file_name,
                        encode_parquet(pa.Table.from_pylist(rows, batch_schema)),
                    )

        for_each_partition(
            partition_rows(pending_df, n_partitions), send_and_checkpoint
        )
    return requests.join(
        get_latest_records(
            spark.read.schema(_CHECKPOINT_SCHEMA).parquet(folder),
            ["_digest"],
            "_sitting",
        ),
        "_digest",
    )


def complete(
    requests: DataFrame,
    key: str,
    make_client: Callable[[], Client],
    folder: str,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Return the result of each request, sending only those not already checkpointed in ``folder``.

    Each result has ``key`` (which must be unique), ``n_tries``, and either ``reply_text`` or ``error``.
    """

    def partition_rows(pending_df: DataFrame, n_partitions: int) -> DataFrame:
        return pending_df.repartition(n_partitions, key).sortWithinPartitions(key)

    hashed_df = requests.selectExpr("*", "to_json(struct(*)) AS _json").selectExpr(
        "* EXCEPT (_json)",
        "sha2(_json, 256) AS _digest",
        "octet_length(_json) AS _n_bytes",
    )
    return _complete_pending_requests(
        hashed_df, partition_rows, _as_dicts, make_client, folder, policy
    ).select(quoted(key), *_OUTCOME_COLUMNS)


def complete_conversations(
    turns: DataFrame,
    make_client: Callable[[], Client],
    folder: str,
    max_tokens: int = MAX_TOKENS,
    temperature: float = 0.0,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Like ``complete``, but send one request per conversation, built from its ordered, deduplicated turns.

    Turns containing nulls are dropped. Each result includes ``conv_id`` and ``n_messages``. Turns reach the
    task as sorted rows, which can spill to disk, rather than as a single array value. The model needs the full
    conversation, so it is never split and a task may exceed ``bytes_per_file`` by up to one conversation.
    """
    sort_cols = ["conv_id", "turn", "role", "text"]
    params = {"max_tokens": max_tokens, "temperature": temperature}
    deduplicated_df = materialize(turns.select(sort_cols).dropna().distinct(), "turns")
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, turn, role, text))" for seed in range(2)
    )
    conversations_df = deduplicated_df.groupBy("conv_id").agg(
        *columns(
            n_messages="count(*)",
            _digest=f"sha2(concat_ws(' ', conv_id, {hash_exprs}, {literal(repr(params))}), 256)",
            _n_bytes=f"sum({_MESSAGE_BYTES} + octet_length(text))",
        )
    )

    def partition_rows(pending_df: DataFrame, n_partitions: int) -> DataFrame:
        return (
            deduplicated_df.join(pending_df, "conv_id")
            .repartition(n_partitions, "conv_id")
            .sortWithinPartitions(sort_cols)
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, conv_turns in groupby(_as_dicts(batches), itemgetter("conv_id")):
            first_turn = next(conv_turns)
            messages = [
                {"role": turn["role"], "content": turn["text"]}
                for turn in chain([first_turn], conv_turns)
            ]
            yield {
                name: first_turn[name] for name in ("conv_id", "_digest", "_n_bytes")
            } | {"messages": messages} | params

    results_df = _complete_pending_requests(
        conversations_df, partition_rows, build_requests, make_client, folder, policy
    )
    return results_df.select("conv_id", "n_messages", *_OUTCOME_COLUMNS)
