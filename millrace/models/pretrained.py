"""A pretrained sentence encoder and its tokenizer, for ONNX Runtime inference on the executors."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from millrace.sources.filesystem import resolve_task_uri

PATH_CONF_KEY = "spark.millrace.encoder.path"

_WINDOWS_PER_BATCH = 64


def _read_model_file(uri: str, name: str) -> bytes:
    filesystem, folder = FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{folder}/{name}") as stream:
        return stream.readall()


class SentenceEncoder:
    """Encodes text by mean-pooling a transformer's hidden states and L2-normalizing the result.

    Text longer than ``window`` tokens is split into multiple windows rather than truncated.
    """

    def __init__(self, tokenizer, session, window: int = 256) -> None:
        tokenizer.no_padding()
        tokenizer.enable_truncation(window)
        self._tokenizer = tokenizer
        self._session = session

    @classmethod
    def load(cls, uri: str) -> "SentenceEncoder":
        """Read ``tokenizer.json`` and ``model.onnx`` from a folder on shared storage."""
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        task_context = TaskContext.get()
        options.intra_op_num_threads = task_context.cpus() if task_context else 1
        session = onnxruntime.InferenceSession(
            _read_model_file(uri, "model.onnx"), options
        )
        return cls(
            Tokenizer.from_buffer(_read_model_file(uri, "tokenizer.json")), session
        )

    def _summed_states(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        tensors = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            model_input.name: tensors[model_input.name]
            for model_input in self._session.get_inputs()
        }
        hidden_states = self._session.run(None, inputs)[0]
        return (hidden_states * mask[:, :, None]).sum(axis=1)

    def __call__(self, texts: list[str]) -> np.ndarray:
        encodings_per_text = [
            [encoding, *encoding.overflowing]
            for encoding in self._tokenizer.encode_batch(texts)
        ]
        windows = [
            encoding.ids for encodings in encodings_per_text for encoding in encodings
        ]
        batches = (
            windows[start : start + _WINDOWS_PER_BATCH]
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        )
        offsets = np.cumsum([0, *map(len, encodings_per_text[:-1])])
        sums = np.add.reduceat(
            np.concatenate([self._summed_states(batch) for batch in batches]), offsets
        )
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)


def make_encoder_loader(
    spark: SparkSession, folder: str
) -> Callable[[], SentenceEncoder]:
    """Return a function that loads the encoder from ``folder``. Each task reads the model files itself."""
    return partial(SentenceEncoder.load, resolve_task_uri(spark, folder))


def make_tokenizer_loader(
    spark: SparkSession, folder: str
) -> Callable[[], Callable[[list[str]], list[list[int]]]]:
    """A function that loads just the ``tokenizer.json`` in ``folder``, to give the plain ids of whole texts."""
    uri = resolve_task_uri(spark, folder)

    def load() -> Callable[[list[str]], list[list[int]]]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(_read_model_file(uri, "tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]

    return load
