"""Streaming early stopping for many training runs, with each run's losses in Spark's state store.

A late epoch can move or undo a stop, so the full loss history must be retained. A run's state is a map from epoch
blocks to their latest entries, plus the status derived from them. New epochs update that status incrementally.
Only an entry that changes the evaluated history triggers a replay, one block at a time and up to the stop epoch.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from millrace.functions.numeric import INFINITY, finite_or_null

EPOCHS_PER_BLOCK = 1024

# Entries are packed as bytes, since pandas coerces 64-bit integers with nulls to floats. A missing loss is infinity.
_ENTRY_DTYPE = np.dtype([("epoch_no", "<i4"), ("log_id", "<i8"), ("loss", "<f8")])
_STATUS_SCHEMA = (
    "stop_epoch int, best_epoch int, best_loss double, last_epoch int, n_stale int"
)


class _Status(NamedTuple):
    """A run's status as of ``last_epoch``; ``n_stale`` counts consecutive epochs without improvement."""

    stop_epoch: int | None = None
    best_epoch: int | None = None
    best_loss: float = np.inf
    last_epoch: int | None = None
    n_stale: int = 0

    def after(self, entries: np.ndarray, patience: int) -> "_Status":
        """Return the status after applying ``entries`` in order."""
        status = self
        for epoch_no, _, loss in entries.tolist():
            if status.stop_epoch is not None:
                break
            if loss < status.best_loss:
                status = _Status(None, epoch_no, loss, epoch_no, 0)
            else:
                stop_epoch = epoch_no if status.n_stale + 1 == patience else None
                status = status._replace(
                    stop_epoch=stop_epoch,
                    last_epoch=epoch_no,
                    n_stale=status.n_stale + 1,
                )
        return status


def _latest_per_epoch(packed_entries: Iterable[bytes]) -> np.ndarray:
    """Return the entry with the highest ``log_id`` for each epoch, sorted by epoch."""
    entries = np.sort(np.frombuffer(b"".join(packed_entries), _ENTRY_DTYPE))
    return entries[np.append(entries["epoch_no"][1:] != entries["epoch_no"][:-1], True)]


def _pack_epoch_blocks(
    epochs_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per run and block, deduplicating repeated epochs before the shuffle."""
    for batch in filter(len, batches):
        batch = batch.sort_by([("run_id", "ascending"), ("epoch_no", "ascending")])
        entries = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _ENTRY_DTYPE.names], dtype=_ENTRY_DTYPE
        )
        run_ids = batch["run_id"].to_numpy()
        blocks = entries["epoch_no"] // epochs_per_block
        group_starts = np.flatnonzero(
            np.append(True, (run_ids[1:] != run_ids[:-1]) | (blocks[1:] != blocks[:-1]))
        )
        packed_entries = [
            _latest_per_epoch([group.tobytes()]).tobytes()
            for group in np.split(entries, group_starts[1:])
        ]
        yield pa.record_batch(
            {
                "run_id": run_ids[group_starts],
                "block": blocks[group_starts],
                "entries": packed_entries,
            }
        )


class _EarlyStoppingProcessor(StatefulProcessor):
    def __init__(self, patience: int) -> None:
        self._patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._history = handle.getMapState("history", "block int", "entries binary")
        self._status = handle.getValueState("status", _STATUS_SCHEMA)

    def _record(self, block: int, new_entries: list[bytes]) -> np.ndarray:
        """Upsert entries into their block and return the epoch numbers that changed."""
        stored = self._history.getValue((block,)) or (b"",)
        merged = _latest_per_epoch([*stored, *new_entries])
        changed = np.setdiff1d(merged, np.frombuffer(stored[0], _ENTRY_DTYPE))
        if len(changed):
            self._history.updateValue((block,), (merged.tobytes(),))
        return changed["epoch_no"]

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        previous_status = self._status.get()
        status = _Status(*previous_status or ())
        first_changed_epochs = {}
        for pdf in rows:
            for block, group in groupby(
                sorted(zip(pdf.block.tolist(), pdf.entries)), lambda row: row[0]
            ):
                if len(
                    changed_epochs := self._record(
                        block, [entries for _, entries in group]
                    )
                ):
                    first_changed_epochs[block] = min(
                        changed_epochs[0],
                        first_changed_epochs.get(block, changed_epochs[0]),
                    )
        blocks = sorted(first_changed_epochs)
        if (
            previous_status
            and blocks
            and first_changed_epochs[blocks[0]] <= status.last_epoch
        ):
            status = _Status()
            blocks = sorted(block for (block,) in self._history.keys())
        for block in blocks:
            if status.stop_epoch is None:
                entries = np.frombuffer(
                    self._history.getValue((block,))[0], _ENTRY_DTYPE
                )
                unprocessed = (
                    entries
                    if status.last_epoch is None
                    else entries[entries["epoch_no"] > status.last_epoch]
                )
                status = status.after(unprocessed, self._patience)
        self._status.update(tuple(status))
        if not previous_status or tuple(previous_status[:3]) != status[:3]:
            yield pd.DataFrame(
                [(*key, *status)], columns=["run_id", *_Status._fields], dtype=object
            )


def track_run_statuses(
    evaluations_df: DataFrame, patience: int, epochs_per_block: int = EPOCHS_PER_BLOCK
) -> DataFrame:
    """Emit an ``early_stopping`` row for each new or changed run in a stream of ``filter_evaluations`` rows.

    Entries with a null run id, epoch or log id are ignored. The query requires the RocksDB state store.
    """
    if patience < 1:
        raise ValueError("Patience must be at least 1")
    typed_df = evaluations_df.dropna(
        subset=["run_id", "epoch_no", "log_id"]
    ).selectExpr(
        "bigint(run_id)",
        "int(epoch_no)",
        "bigint(log_id)",
        f"coalesce({finite_or_null('loss')}, {INFINITY}) AS loss",
    )
    packed_df = typed_df.mapInArrow(
        partial(_pack_epoch_blocks, epochs_per_block),
        "run_id bigint, block int, entries binary",
    )
    statuses_df = packed_df.groupBy("run_id").transformWithStateInPandas(
        _EarlyStoppingProcessor(patience),
        f"run_id bigint, {_STATUS_SCHEMA}",
        outputMode="Update",
        timeMode="None",
    )
    return statuses_df.selectExpr(
        "run_id",
        "stop_epoch",
        "best_epoch",
        f"{finite_or_null('best_loss')} AS best_loss",
    )
