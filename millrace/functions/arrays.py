"""Helpers for Arrow batches and NumPy matrices, for use inside Spark tasks."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list; null elements become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    widths = pc.min_max(pc.list_value_length(column)).as_py()
    if column.null_count or widths["min"] != widths["max"]:
        raise ValueError("Every row needs a vector, and all of the same width")
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), widths["max"] or 0)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * width, pa.int32()), matrix.ravel()
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], max_rows: int, byte_limit: float = math.inf
) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of ``max_rows`` rows, flushing early once ``byte_limit`` is reached."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= max_rows or (
            n_buffered
            and byte_limit < math.inf
            and sum(b.nbytes for b in buffer) >= byte_limit
        ):
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, max_rows)
            buffer, n_buffered = table.slice(max_rows).to_batches(), max(
                n_buffered - max_rows, 0
            )
    if n_buffered:
        yield pa.Table.from_batches(buffer)
