"""Decode PNG bytes into pixel arrays.

Spark's image source reads only standalone files, not images stored in tables or shards. This module
decompresses each image with zlib and reverses the scanline filters in NumPy, vectorized across same-sized images.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions.arrays import to_list_array
from millrace.runtime import arrow_schema, to_struct_type

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bit depth, colour type, compression and filter method of an 8-bit RGB image.
_RGB8 = (8, 2, 0, 0)
# First row, first column, row step and column step of each pass of an interlaced image.
_ADAM7 = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
# Maximum length of a float array that Spark can store in a single value.
_MAX_VALUES = (2**31 - 1) // 4
# Deflate cannot exceed this ratio, so a file whose header declares more pixels is incomplete.
_MAX_COMPRESSION_RATIO = 1032
_BYTES_PER_GROUP = 1 << 20


class _PngLayout(NamedTuple):
    height: int
    width: int
    interlaced: bool

    def passes(self) -> list[tuple[range, range]]:
        """Return the row and column ranges of each non-empty interlace pass, in storage order."""
        grids = _ADAM7 if self.interlaced else ((0, 0, 1, 1),)
        spans = [
            (range(y, self.height, dy), range(x, self.width, dx))
            for y, x, dy, dx in grids
        ]
        return [(rows, columns) for rows, columns in spans if rows and columns]


def _iter_chunks(payload: bytes) -> Iterator[tuple[bytes, bytes]]:
    offset, chunk_type = len(_SIGNATURE), b""
    while chunk_type != b"IEND":
        size, chunk_type = struct.unpack_from(">I4s", payload, offset)
        end = offset + 8 + size
        if struct.unpack_from(">I", payload, end)[0] != zlib.crc32(
            payload[offset + 4 : end]
        ):
            raise ValueError("a chunk is damaged")
        yield chunk_type, payload[offset + 8 : end]
        offset = end + 4


def _inflate(payload: bytes | None) -> tuple[_PngLayout, bytes] | None:
    """Return the layout and filtered scanlines of a complete 8-bit RGB PNG, or ``None`` for any other file."""
    if not payload or not payload.startswith(_SIGNATURE):
        return None
    try:
        (chunk_type, header), *chunks = _iter_chunks(payload)
        width, height, *encoding, interlace = struct.unpack(">IIBBBBB", header)
        if (
            chunk_type != b"IHDR"
            or tuple(encoding) != _RGB8
            or interlace > 1
            or not width * height
        ):
            return None
        compressed = b"".join(
            data for chunk_type, data in chunks if chunk_type == b"IDAT"
        )
        if 3 * width * height > _MAX_COMPRESSION_RATIO * len(compressed):
            return None
        if 3 * width * height > _MAX_VALUES:
            raise OverflowError(
                f"An image of {width} by {height} pixels has more than a cell's {_MAX_VALUES:,} values"
            )
        layout = _PngLayout(height, width, bool(interlace))
        expected_bytes = sum(
            len(rows) * (1 + 3 * len(columns)) for rows, columns in layout.passes()
        )
        decompressor = zlib.decompressobj()
        filtered = decompressor.decompress(compressed, expected_bytes + 1)
    except (ValueError, struct.error, zlib.error):
        return None
    return (
        (layout, filtered)
        if decompressor.eof and len(filtered) == expected_bytes
        else None
    )


def _unfilter(scanlines: np.ndarray) -> np.ndarray:
    """Reconstruct ``[row, column, channel, image]`` bytes from ``[image, row, filter byte + deltas]``.

    Each pixel is predicted from its neighbours to the left and above, so the pixels on an
    anti-diagonal are independent and are computed in one vectorized step.
    """
    n_images = len(scanlines)
    height = scanlines.shape[1]
    width = scanlines.shape[2] // 3
    filters = np.ascontiguousarray(scanlines[:, :, 0].T)[:, None, :]
    deltas = np.ascontiguousarray(scanlines[:, :, 1:].transpose(1, 2, 0)).reshape(
        height, width, 3, n_images
    )
    padded = np.zeros((height + 1, width + 1, 3, n_images), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left = padded[y + 1, x]
        above = padded[y, x + 1]
        corner = padded[y, x]
        dist_left = abs(above - corner)
        dist_above = abs(left - corner)
        dist_corner = abs(left + above - 2 * corner)
        paeth = corner + (dist_above <= dist_corner) * (above - corner)
        paeth += (dist_left <= np.minimum(dist_above, dist_corner)) * (left - paeth)
        predictors = enumerate((left, above, (left + above) >> 1, paeth), start=1)
        padded[y + 1, x + 1] = (
            deltas[y, x]
            + sum((filters[y] == code) * value for code, value in predictors)
        ) & 255
    return padded[1:, 1:]


def _decode_group(
    layout: _PngLayout, streams: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the channel-first bytes of same-layout images and a mask of those that use only valid filter types."""
    remaining = np.frombuffer(b"".join(streams), np.uint8).reshape(len(streams), -1)
    pixels = np.empty((layout.height, layout.width, 3, len(streams)), np.uint8)
    is_valid = np.ones(len(streams), bool)
    for rows, columns in layout.passes():
        scanlines, remaining = np.hsplit(
            remaining, [len(rows) * (1 + 3 * len(columns))]
        )
        scanlines = scanlines.reshape(len(streams), len(rows), -1)
        is_valid &= scanlines[:, :, 0].max(axis=1) <= 4
        pixels[rows.start :: rows.step, columns.start :: columns.step] = _unfilter(
            scanlines
        )
    return pixels.transpose(3, 2, 0, 1).reshape(len(streams), -1), is_valid


def _group_by_layout(
    payloads: pa.Array,
) -> Iterator[tuple[_PngLayout | None, dict[int, bytes]]]:
    """Yield size-bounded groups of decompressed images that share a layout, keyed by row index."""
    groups = defaultdict(dict)
    for row_index, payload in enumerate(payloads):
        layout, filtered = _inflate(payload.as_py()) or (None, b"")
        groups[layout][row_index] = filtered
        if len(groups[layout]) * len(filtered) >= _BYTES_PER_GROUP or len(groups) > 64:
            yield layout, groups.pop(layout)
    yield from groups.items()


def decode_images(images_df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Replace the PNG bytes in ``payload_col`` with ``decoded``, ``height``, ``width`` and ``pixels`` columns.

    Pixels are normalized to [0, 1] and stored as row-major, channel-first RGB. A file that is not a
    complete 8-bit RGB PNG keeps its row, with ``decoded`` false and null image columns. An image that
    exceeds Spark's maximum array size fails the job.
    """
    image_fields = to_struct_type(
        "decoded boolean, height int, width int, pixels array<float>"
    )
    schema = StructType([*images_df.drop(payload_col).schema, *image_fields])
    pa_schema = arrow_schema(schema)

    def mark_undecoded(rows: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = [pa.nulls(len(rows))] * 3
        return pa.record_batch(
            [*rows.columns, pa.repeat(False, len(rows)), *null_columns],
            schema=pa_schema,
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout, streams in _group_by_layout(batch[payload_col]):
                rows = batch.take(list(streams)).drop_columns(payload_col)
                if layout is None:
                    yield mark_undecoded(rows)
                    continue
                pixels, is_valid = _decode_group(layout, list(streams.values()))
                metadata = [
                    pa.repeat(value, len(rows))
                    for value in (True, layout.height, layout.width)
                ]
                decoded = pa.record_batch(
                    [*rows.columns, *metadata, to_list_array(pixels / np.float32(255))],
                    schema=pa_schema,
                )
                if is_valid.all():
                    yield decoded
                else:
                    yield from (
                        decoded.filter(is_valid),
                        mark_undecoded(rows.filter(~is_valid)),
                    )

    return images_df.mapInArrow(decode_partition, schema)
