"""Encode and decode single files as Arrow tables, for formats that have no Spark data source.

Decoders raise ``ValueError`` unless the input is a complete file with the expected structure.
"""

import io
import json
import re
from collections.abc import Iterator, Sequence
from tokenize import TokenError
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.lib import format as npy_format

_ROW_INDEX = re.compile("-?[0-9]+")
_JSON_CELL_TYPES = {int, float, type(None)}


def encode_parquet(table: pa.Table) -> bytes:
    """Serialize a table to Parquet, for cases where Spark's writer cannot be used."""
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def encode_feather(table: pa.Table) -> bytes:
    """Serialize a table to Feather (Arrow IPC), which embeds the schema in the file."""
    sink = io.BytesIO()
    with pa.ipc.new_file(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue()


def decode_feather(payload: bytes, column_names: Sequence[str]) -> pa.Table:
    """Read the given columns from a Feather file."""
    try:
        return pa.ipc.open_file(payload).read_all().select(column_names)
    except (KeyError, OSError) as exc:
        raise ValueError(str(exc)) from exc


def encode_npy(table: pa.Table) -> bytes:
    """Serialize numeric columns to a float64 NPY matrix. Column names are dropped and nulls become NaN."""
    sink = io.BytesIO()
    np.save(
        sink,
        np.column_stack(
            [column.cast(pa.float64()).to_numpy() for column in table.columns]
        ),
    )
    return sink.getvalue()


def _read_npy_header(stream: BinaryIO) -> tuple[tuple[int, ...], bool, np.dtype]:
    """Return ``(shape, fortran_order, dtype)``, leaving the stream positioned at the first value."""
    major_version, _ = npy_format.read_magic(stream)
    try:
        return (
            npy_format.read_array_header_1_0
            if major_version == 1
            else npy_format.read_array_header_2_0
        )(stream)
    except (SyntaxError, TokenError, TypeError) as exc:
        raise ValueError("the header is garbled") from exc


def decode_npy(payload: bytes, n_columns: int | None = None) -> np.ndarray:
    """Decode a float32 or float64 NPY matrix as float64, requiring ``n_columns`` columns if given.

    The header is validated before any data is read, so a file cannot make the task unpickle
    objects or allocate memory for more data than the file contains.
    """
    stream = io.BytesIO(payload)
    shape, fortran_order, dtype = _read_npy_header(stream)
    if dtype.kind != "f" or dtype.itemsize not in (4, 8):
        raise ValueError(f"holds {dtype}, not 32- or 64-bit floats")
    if len(shape) != 2 or min(shape) < 0 or n_columns not in (None, shape[1]):
        raise ValueError(f"has shape {shape}, not {n_columns or 'some'} columns")
    n_values = shape[0] * shape[1]
    if len(payload) - stream.tell() < n_values * dtype.itemsize:
        raise ValueError("is cut off")
    values = np.frombuffer(payload, dtype, n_values, stream.tell())
    return values.reshape(shape, order="F" if fortran_order else "C").astype(
        np.float64, order="C"
    )


class NpyFile:
    """An NPY matrix of any plain numbers and any size, read by ranges of rows. A vector is one column."""

    def __init__(self, file: pa.NativeFile) -> None:
        shape, self._by_column, self._stored = _read_npy_header(file)
        self._file, self._start, self.dtype = (
            file,
            file.tell(),
            self._stored.newbyteorder("="),
        )
        if self.dtype.kind not in "biuf" or self.dtype.itemsize > 8:
            raise ValueError(f"holds {self.dtype}, not plain numbers")
        if len(shape) not in (1, 2) or min(shape) < 0 or 0 in shape[1:]:
            raise ValueError(f"has the shape {shape}, not that of a table")
        self.n_rows, self.width = (*shape, 1)[:2]
        self.row_bytes = self.width * self.dtype.itemsize
        if extra_bytes := file.size() - self._start - self.n_rows * self.row_bytes:
            raise ValueError(
                "is cut off" if extra_bytes < 0 else "goes on after its matrix"
            )

    def _cells(self, start: int, count: int) -> np.ndarray:
        size = self.dtype.itemsize
        return np.frombuffer(
            self._file.read_at(count * size, self._start + start * size),
            self._stored,
            count,
        )

    def read(self, rows: range, batch_size: int) -> Iterator[tuple[range, np.ndarray]]:
        """Yield ``rows`` in batches. Each batch takes one range read, or one per column in a column-major file."""
        for batch in (
            rows[offset : offset + batch_size]
            for offset in range(0, len(rows), batch_size)
        ):
            if self._by_column:
                starts = range(batch.start, self.width * self.n_rows, self.n_rows)
                matrix = np.column_stack(
                    [self._cells(start, len(batch)) for start in starts]
                )
            else:
                matrix = self._cells(
                    batch.start * self.width, len(batch) * self.width
                ).reshape(-1, self.width)
            yield batch, matrix.astype(self.dtype, copy=False)


def encode_column_json(table: pa.Table) -> bytes:
    """Serialize numeric columns as ``{column: {row index: value}}``. Non-finite values become null."""
    indexes = pa.array(np.arange(len(table))).cast(pa.string())
    members = []
    for name, column in zip(table.column_names, table.columns, strict=True):
        values = pc.if_else(
            pc.is_finite(column), column.cast(pa.string()), "null"
        ).fill_null("null")
        cells = pc.binary_join_element_wise(
            '"', indexes, '":', values.combine_chunks(), ""
        )
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(cells)], cells), ",")[
            0
        ].as_py()
        members.append(f"{json.dumps(name)}:{{{joined}}}")
    return f"{{{','.join(members)}}}".encode()


def parse_json(text: str | bytes) -> object:
    """Parse strict JSON, rejecting the non-standard NaN and Infinity constants that Python accepts."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(text, parse_constant=reject_constant)
    except RecursionError as exc:
        raise ValueError("is nested too deeply") from exc


def _iter_indexed_columns(
    document: dict,
) -> Iterator[tuple[str, tuple[np.ndarray, np.ndarray]]]:
    """Yield each column's row indexes and values. Columns usually share keys, so parsed indexes are reused."""
    keys, indexes = None, None
    for name, cells in document.items():
        if (
            not isinstance(cells, dict)
            or not set(map(type, cells.values())) <= _JSON_CELL_TYPES
        ):
            raise ValueError("a column is not an object of numbers")
        if keys != (keys := list(cells)):
            if not all(map(_ROW_INDEX.fullmatch, keys)):
                raise ValueError("a row index is not an integer")
            indexes = np.fromiter(map(int, keys), np.int64)
        yield name, (indexes, np.array(list(cells.values()), np.float64))


def decode_column_json(payload: bytes, column_names: Sequence[str]) -> pa.Table:
    """Decode ``row_index`` and the given columns, aligning values by index. Missing values are null."""
    document = parse_json(payload)
    if not isinstance(document, dict):
        raise ValueError("is not an object of columns")
    try:
        parsed_columns = dict(
            _iter_indexed_columns({name: {} for name in column_names} | document)
        )
    except OverflowError as exc:
        raise ValueError("a number is out of range") from exc
    row_index = (
        pa.array(np.concatenate([parsed_columns[name][0] for name in column_names]))
        .unique()
        .sort()
    )
    aligned_columns = []
    for name in column_names:
        indexes, parsed_values = parsed_columns[name]
        values = np.full(len(row_index), np.nan)
        values[np.searchsorted(row_index, indexes)] = parsed_values
        aligned_columns.append(pa.array(values, mask=np.isnan(values)))
    return pa.table([row_index, *aligned_columns], names=["row_index", *column_names])


def encode_typed_json(table: pa.Table, first_index: int = 0) -> bytes:
    """Serialize integer, double and string columns as ``{column: {row index: value}}``.

    Doubles always have a fraction or an exponent, so types can be inferred on read. Infinity is written as 1e999.
    """
    members = []
    for name, column in zip(table.column_names, table.columns, strict=True):
        cells = json.dumps(
            dict(enumerate(column.to_pylist(), first_index)),
            ensure_ascii=False,
            separators=(",", ":"),
        )
        cells = (
            cells.replace("Infinity", "1e999")
            if pa.types.is_floating(column.type)
            else cells
        )
        members.append(f"{json.dumps(name)}:{cells}")
    return f"{{{','.join(members)}}}".encode()


def decode_typed_json(payload: bytes) -> pa.Table:
    """Decode the output of ``encode_typed_json``. Empty columns are typed as string, all-null columns as double."""

    def decode_column(cells: dict) -> pa.Array:
        values = pa.array([cells[index] for index in sorted(cells, key=int)])
        return (
            values.cast(pa.float64() if cells else pa.string())
            if pa.types.is_null(values.type)
            else values
        )

    return pa.table(
        {name: decode_column(cells) for name, cells in parse_json(payload).items()}
    )
