"""A client for language models served through the widely used ``/chat/completions`` HTTP API."""

import json
import os
from dataclasses import dataclass
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

URL_CONF_KEY = "spark.millrace.chat.url"
MODEL_CONF_KEY = "spark.millrace.chat.model"


@dataclass(frozen=True)
class HostedChat:
    """Sends chat completion requests to ``url``, the full endpoint URL.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it
    never appears in a serialized task, query plan or event log.
    """

    url: str
    model: str
    key_variable: str = "MILLRACE_CHAT_KEY"
    timeout_seconds: float = 120.0

    @classmethod
    def configured(cls, spark: SparkSession) -> "HostedChat | None":
        """Create a client from the Spark session config, or return ``None`` if no endpoint is set."""
        url = spark.conf.get(URL_CONF_KEY, None)
        return cls(url, spark.conf.get(MODEL_CONF_KEY)) if url else None

    def __call__(self, request: dict) -> str:
        fields = ("messages", "max_tokens", "temperature", "response_format")
        body = {"model": self.model} | {
            name: request[name] for name in fields if request.get(name) is not None
        }
        http_request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(self.key_variable):
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urlopen(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
