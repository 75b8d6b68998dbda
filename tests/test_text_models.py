"""Tests for calling text models and evaluating their responses. All prompts, responses and keys are synthetic."""

import io
import json
import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from millrace.models import hosted, stand_ins
from millrace.operators.completion import CallPolicy, complete, complete_conversations
from millrace.operators.validation import CheckFailed
from millrace.plans import chat, synthetic
from millrace.runtime import create_small_dataframe
from millrace.sources.store import load_table
from tests.support import PRESS_HEADER, assert_rows, create_data_dir, make_table_df


def test_requests_retry_with_backoff_and_fail_independently(spark, tmp_path):
    def client(request):
        assert "6 hours" in request["messages"][-1]["content"]
        if request["attempt_no"] <= request["n_failures"]:
            return ["[]", None, "{} and some prose"][request["attempt_no"] - 1]
        return json.dumps({"at": time.time()})

    requests = create_small_dataframe(
        spark, [(i, i % 4) for i in range(40)], "request_id bigint, n_failures int"
    )
    start_time = time.time()
    results = synthetic.request_readings(
        requests, lambda: client, str(tmp_path)
    ).collect()
    assert sorted(
        (row.request_id, row.n_tries, row.error is None) for row in results
    ) == [(i, min(i % 4 + 1, 3), i % 4 < 3) for i in range(40)]
    assert all(
        json.loads(row.reply_text)["at"] - start_time >= row.n_tries - 1
        for row in results
        if row.reply_text
    )


def test_completed_calls_are_not_repeated_after_worker_crash_or_restart(
    spark, tmp_path
):
    log_path = str(tmp_path / "calls")
    crash_marker = str(tmp_path / "crashed")

    def client(request):
        if request["id"] == 39 and not Path(crash_marker).exists():
            Path(crash_marker).touch()
            raise SystemExit("the worker dies")
        with open(log_path, "a") as log_file:
            log_file.write(f"{request['id']}\n")
        return "fine"

    for n_requests in (40, 40, 50):
        results = complete(
            spark.range(n_requests),
            "id",
            lambda: client,
            f"{tmp_path}/out",
            CallPolicy(requests_per_file=1),
        )
        assert_rows(results, [(i, 1, "fine", None) for i in range(n_requests)])
    assert Path(crash_marker).exists() and Counter(
        map(int, Path(log_path).read_text().split())
    ) == Counter(range(50))


def test_generation_parameters_are_applied_per_call(spark, tmp_path):
    calls = make_table_df(
        spark,
        "chat_calls",
        [{"call_id": 1, "max_tokens": 5, "temperature": 0.7}, {"call_id": 2}],
    )
    results = chat.answer_calls(
        calls, lambda: "{max_tokens} {temperature}".format_map, str(tmp_path)
    )
    assert_rows(results.select("call_id", "reply_text"), [(1, "5 0.7"), (2, "50 None")])


def test_conversation_spanning_batches_is_sent_complete_and_in_order(spark, tmp_path):
    def client(request):
        return ",".join(message["content"] for message in request["messages"])

    turns = spark.range(25_000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    extra_rows = [
        (2, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "assistant", "z"),
        (2, None, "user", "x"),
        (3, 0, "user", None),
    ]
    results = complete_conversations(
        turns.union(
            create_small_dataframe(spark, extra_rows, turns.schema.toNullable())
        ),
        lambda: client,
        str(tmp_path),
    )
    assert_rows(
        results,
        [
            (1, 25_000, 1, ",".join(map(str, range(25_000))), None),
            (2, 2, 1, "z,b", None),
        ],
    )


def test_behaviour_evaluation_writes_verdicts_failures_and_summary(spark, tmp_path):
    cases = [
        ("directional", ["Écho ", "\xa0écho"], False),
        ("style", ["Écho ", "\xa0écho"], True),
        ("context", ["alone"], False),
        ("context", ["", "a b", "a  b"], True),
        ("length", ["one\u2003two", ""], True),
        ("length", ["one\ttwo\nthree"], False),
        ("coverage", ["same", "same"], True),
        ("creativity", ["idea", None], False),
    ]
    rows = [
        {
            "call_id": 10 * case_id + i,
            "case_id": case_id,
            "check_kind": kind,
            "response": response,
            "max_tokens": 2,
        }
        for case_id, (kind, responses, _) in enumerate(cases)
        for i, response in enumerate(responses)
    ]
    with pytest.raises(CheckFailed):
        chat.evaluate_behaviour_tests(
            make_table_df(spark, "chat_calls", rows), str(tmp_path), strict=True
        )
    assert_rows(
        load_table(spark, f"{tmp_path}/verdicts").select("case_id", "passed"),
        enumerate(case[2] for case in cases),
    )
    assert_rows(
        load_table(spark, f"{tmp_path}/failures").select("call_id"),
        zip([0, 1, 20, 50, 70, 71]),
    )
    assert_rows(load_table(spark, f"{tmp_path}/summary"), [(8, 4, False)])


def test_invalid_value_becomes_null_without_affecting_other_fields(spark, tmp_path):
    records_json = """ [{"timestamp": "2025-03-09 02:30:00", "press_id": 9007199254740993,
         "temperature": 85, "pressure": 1e-2},
        {"timestamp": "2025-02-30 00:00:00", "press_id": 3.0,
         "temperature": "85.5", "Pressure": 2, "x": {"y": 1, "y": 2}},
        {"timestamp": 20250301, "press_id": 99999999999999999999,
         "temperature": true, "pressure": 0.30000000000000004}] """
    attempts = [
        (1, 1, 500, "{}"),
        (1, 3, 200, "{}"),
        (1, 2, 200, records_json),
        (1, 2, 200, "{}"),
        (2, 1, 200, "{,}"),
        (2, 4, 200, "{}"),
    ]
    cols = ("request_id", "attempt_no", "http_status", "reply_text")
    replies = make_table_df(
        spark,
        "model_replies",
        [
            dict(zip(cols, row, strict=True), reply_id=i)
            for i, row in enumerate(attempts)
        ]
        * 2,
    )
    for _ in range(2):
        dataset = synthetic.build_dataset(replies, str(tmp_path))
    assert_rows(
        dataset.select(dataset.columns[1:6]),
        [
            (0, datetime(2025, 3, 9, 2, 30), 2**53 + 1, 85.0, 0.01),
            (1, None, None, None, None),
            (2, None, None, None, 0.1 + 0.2),
        ],
        tolerance=0,
    )
    assert_rows(load_table(spark, f"{tmp_path}/unanswered"), [(2,)])


def test_hosted_client_follows_chat_completions_api(spark, monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "hello"}}]}')

    monkeypatch.setattr(hosted, "urlopen", fake_urlopen)
    monkeypatch.setenv("MILLRACE_CHAT_KEY", "made-up-key")
    session = spark.newSession()
    assert hosted.HostedChat.configured(session) is None
    session.conf.set(hosted.URL_CONF_KEY, "https://chat.example/v1/chat/completions")
    session.conf.set(hosted.MODEL_CONF_KEY, "some-model")
    request = {"messages": [{"role": "user", "content": "hi"}], "temperature": 0.0}
    assert (
        hosted.HostedChat.configured(session)(
            request | {"call_id": 1, "max_tokens": None}
        )
        == "hello"
    )
    assert json.loads(sent_requests[0].data) == request | {"model": "some-model"}
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"


def test_rerun_resends_changed_requests_and_returns_only_requested_ids(spark, tmp_path):
    def run(rows, prefix):
        requests = create_small_dataframe(spark, rows, "id int, prompt string")
        results = complete(
            requests, "id", lambda: (prefix + "{prompt}").format_map, str(tmp_path)
        )
        return results.select("id", "reply_text")

    assert_rows(
        run([(1, "a"), (2, "b"), (3, "c")], "old "),
        [(1, "old a"), (2, "old b"), (3, "old c")],
    )
    assert_rows(
        run([(1, "changed"), (2, "b")], "new "), [(1, "new changed"), (2, "old b")]
    )


def test_stored_failures_are_retried_only_when_retry_failed_is_set(spark, tmp_path):
    def run(replies, **policy_kwargs):
        def client(request):
            return replies[request["id"]]

        results = complete(
            spark.range(2),
            "id",
            lambda: client,
            str(tmp_path),
            CallPolicy(**policy_kwargs),
        )
        return [row.reply_text for row in sorted(results.collect())]

    assert run(["a"]) == run(["b", "b"]) == run(["c"], retry_failed=True) == ["a", None]
    assert run(["d", "d"], retry_failed=True) == run([]) == ["a", "d"]


def test_conversation_completion_reports_failures_and_resumes(spark, tmp_path):
    def run(turns, replies):
        def client(request):
            return replies[request["conv_id"]]

        rows = [
            {"conv_id": conv_id, "turn": turn, "role": "user", "text": "hi"}
            for conv_id, turn in turns
        ]
        data_dir = create_data_dir(
            tmp_path / f"tables-{len(turns)}", conversations=rows
        )
        return chat.conversation_complete(
            spark, data_dir, lambda: client, f"{tmp_path}/run"
        )

    with pytest.raises(CheckFailed, match="KeyError"):
        run([(1, 0), (2, 0), (3, 0)], {1: "old", 3: "old"})
    assert_rows(load_table(spark, f"{tmp_path}/run/failures").select("conv_id"), [(2,)])
    resumed = run([(1, 0), (2, 0), (3, 0), (3, 1)], dict.fromkeys([1, 2, 3], "new"))
    assert_rows(resumed, [(1, 1, "old"), (2, 1, "new"), (3, 2, "new")])
    assert load_table(spark, f"{tmp_path}/run/failures").isEmpty()


def test_long_conversations_are_batched_by_bytes_per_file(spark, tmp_path):
    turns = spark.range(40).selectExpr(
        "id AS conv_id", "0L AS turn", "'user' AS role", "repeat('x', 6000) AS text"
    )
    results = complete_conversations(
        turns, lambda: repr, str(tmp_path), policy=CallPolicy(bytes_per_file=10_000)
    )
    rows_per_file = (
        spark.read.parquet(str(tmp_path)).groupBy("_metadata.file_name").count()
    )
    assert results.filter("length(reply_text) > 6000").count() == 40
    assert max(row["count"] for row in rows_per_file.collect()) == 2


def test_behaviour_tests_build_send_and_evaluate_prompts(spark, tmp_path):
    messages = [
        {"role": "system", "content": "Be Brief"},
        None,
        {"role": "user", "content": "Now"},
    ]
    rows = [
        {
            "case_id": 1,
            "check_kind": "directional",
            "topic": "$1 {token}",
            "messages": messages,
        },
        {"case_id": 1, "check_kind": "directional", "topic": "Art"},
        {"case_id": 2, "check_kind": "coverage", "topic": "", "response": "recorded"},
        {"case_id": 3, "check_kind": "length", "messages": messages, "max_tokens": 2},
        {"case_id": 4, "check_kind": "Directional", "messages": messages},
    ]
    calls = make_table_df(
        spark, "chat_calls", [row | {"call_id": i} for i, row in enumerate(rows)]
    )
    verdicts = chat.run_behaviour_tests(
        calls, lambda: stand_ins.reverse_messages, str(tmp_path)
    )
    assert_rows(
        verdicts.select("case_id", "passed"),
        [(1, True), (2, False), (3, False), (4, True)],
    )
    with pytest.raises(CheckFailed):
        chat.run_behaviour_tests(calls, lambda: repr, str(tmp_path), strict=True)
    expected_responses = [
        "{token}. $1 to applied ml",
        "art. to applied ml",
        None,
        "Now Brief Be",
        "Now Brief Be",
    ]
    assert_rows(
        load_table(spark, f"{tmp_path}/answers").select("call_id", "response"),
        enumerate(expected_responses),
    )
    failures = load_table(spark, f"{tmp_path}/failures").selectExpr(
        "call_id", "messages[2].content"
    )
    assert_rows(failures, [(2, None), (3, "Now")])


def test_generation_resumes_with_higher_count_and_reports_failures(spark, tmp_path):
    def resume_client(request):
        assert request["request_id"] >= 10 and request["temperature"] == 1
        return stand_ins.make_up_reading(request)

    assert (
        synthetic.generate_readings(
            spark, lambda: stand_ins.make_up_reading, str(tmp_path)
        ).count()
        == 9
    )
    readings = synthetic.generate_readings(
        spark, lambda: resume_client, str(tmp_path), 12
    )
    assert_rows(readings.select("temperature"), [(i / 8,) for i in range(1, 12)])
    assert_rows(
        load_table(spark, f"{tmp_path}/failures").select("request_id", "n_tries"),
        [(0, 3)],
    )
    assert {
        path.read_text().partition("\n")[0] for path in tmp_path.glob("dataset/*/*.csv")
    } == {PRESS_HEADER}
