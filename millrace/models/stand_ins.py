"""Deterministic stub models for running jobs without network access or model files.

The stubs implement the same interfaces as real models, so they exercise a job's batching, storage and
retries. Their output is not indicative of real model quality.
"""

import hashlib
import json
import re
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace import press
from millrace.functions.text import WHITE_SPACE

_WORD = re.compile(f"[^{WHITE_SPACE}]+")


def _token_hashes(tokens: pa.ListArray) -> np.ndarray:
    """Return the first 32 bits of each token's MD5 digest, hashing each distinct token only once."""
    encoded = tokens.flatten().dictionary_encode()
    hashes = [
        int.from_bytes(hashlib.md5(token.encode()).digest()[:4])
        for token in encoded.dictionary.to_pylist()
    ]
    return np.array(hashes, np.int64)[encoded.indices.to_numpy()]


def count_tokens(texts: list[str], n_slots: int = 384) -> np.ndarray:
    """Stub encoder: count each text's space-separated tokens in ``n_slots`` hash buckets."""
    tokens = pc.split_pattern(pa.array(texts, pa.string()), " ")
    flat_indices = (
        pc.list_parent_indices(tokens).to_numpy() * n_slots
        + _token_hashes(tokens) % n_slots
    )
    counts = np.zeros((len(texts), n_slots), np.float32)
    np.add.at(
        counts.ravel(),
        flat_indices[pc.binary_length(tokens.flatten()).to_numpy() > 0],
        np.float32(1),
    )
    return counts


def hash_words(texts: list[str]) -> list[np.ndarray]:
    """Stub tokenizer: hash each lowercased word to a token id from 1,000 to 29,999."""
    words = pa.array(
        [_WORD.findall(text.lower()) for text in texts], pa.list_(pa.string())
    )
    return np.split(
        (1000 + _token_hashes(words) % 29_000).astype(np.int32),
        words.offsets.to_numpy()[1:-1],
    )


def alternating_sum(features: np.ndarray) -> dict[str, np.ndarray]:
    """Stub model: score each row as its even-indexed columns minus its odd-indexed ones; predict 1 if positive."""
    is_finite = np.isfinite(features)
    is_incomplete = ~is_finite.all(axis=1)
    values = np.where(is_finite, features, 0)
    score = values[:, 0::2].sum(axis=1) - values[:, 1::2].sum(axis=1)
    return {
        "score": np.ma.array(score, mask=is_incomplete),
        "prediction": np.ma.array((score > 0).astype(np.int32), mask=is_incomplete),
    }


def reverse_prompt(request: dict) -> str:
    """Stub client: return the words of the last message in reverse order."""
    last_message = (request["messages"] or [None])[-1] or {}
    words = _WORD.findall(last_message.get("content") or "")
    if not words:
        raise ValueError("the prompt has no words")
    if request["max_tokens"] < 1:
        raise ValueError("the token limit is below 1")
    return " ".join(words[::-1][: request["max_tokens"]])


def reverse_messages(request: dict) -> str:
    """Stub client: return the words of all messages in reverse order, exceeding ``max_tokens`` by up to one word."""
    words = _WORD.findall(
        " ".join(
            message["content"] or "" for message in request["messages"] or () if message
        )
    )
    if not words or request["max_tokens"] < 1:
        raise ValueError("the messages have no words, or the token limit is below 1")
    return " ".join(words[::-1][: request["max_tokens"] + 1])


def make_up_reading(request: dict) -> str:
    """Stub client: generate a synthetic press reading from the request id, simulating failures on some attempts."""
    request_id = request["request_id"]
    attempt_no = request["attempt_no"]
    if attempt_no == 1 and request_id % 4 == 0:
        raise ConnectionError("the model is overloaded")
    if attempt_no == 3 and request_id % 5 == 0:
        return "I would rather describe the press in words."
    timestamp = datetime(2025, 2, 1) + timedelta(
        hours=press.STEP_HOURS * (request_id % 50)
    )
    reading = {"timestamp": str(timestamp), "press_id": request_id // 50}
    for position, name in enumerate(press.MEASURES, start=1):
        value = request_id * position % 997
        reading[name] = value / 8 if name in press.DOUBLE_MEASURES else value
    reply = json.dumps(reading)
    if attempt_no == 2 and request_id % 3 == 0:
        return reply[: len(reply) // 2]
    return (
        reply
        if request.get("response_format") == {"type": "json_object"}
        else f"```json\n{reply}\n```"
    )


def first_words(request: dict) -> str:
    """Stub client: return the first word of each message."""
    matches = (_WORD.search(message["content"]) for message in request["messages"])
    return " ".join(
        [match.group() for match in matches if match][: request["max_tokens"]]
    )


def replay(request: dict) -> str:
    """Stub client: replay the real model's response for this attempt from the request's ``recorded`` replies."""
    for reply in request["recorded"]:
        if reply["attempt_no"] == request["attempt_no"]:
            if reply["http_status"] != 200:
                raise ConnectionError(f"HTTP status {reply['http_status']}")
            return reply["reply_text"]
    raise TimeoutError("no reply was recorded")
