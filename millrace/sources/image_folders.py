"""Read folder trees of JPEG, PNG, GIF and BMP files as pixel arrays. Tasks list and read files; the JVM decodes them.

The decoder pads truncated JPEGs with grey, keeps only the low byte of 16-bit greyscale and treats greyscale under
8 bits as colour. Tasks therefore check each file's header and trailer first and flag any that would decode incorrectly.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from millrace.runtime import arrow_schema
from millrace.sources.files import list_files
from millrace.sources.filesystem import resolve_task_uri
from millrace.sources.image_decoder import decode_image_sql

# JPEG start-of-image (SOI), end-of-image (EOI) and start-of-scan (SOS) markers.
_JPEG_START = b"\xff\xd8"
_JPEG_END = b"\xff\xd9"
_JPEG_SCAN = b"\xff\xda"
_PNG_START = b"\x89PNG"
_PNG_END = b"IEND\xae\x42\x60\x82"
# Position of the bit depth and colour type in a PNG header, and their values for 16-bit and 1/2/4-bit greyscale.
_PNG_DEPTH_AND_COLOR_TYPE = slice(24, 26)
_DEEP_GREY = (b"\x10\x00", b"\x10\x04")
_SHALLOW_GREY = (b"\x01\x00", b"\x02\x00", b"\x04\x00")
_INSPECTION_SCHEMA = (
    "file_path string, problem string, is_shallow_grey boolean, payload binary"
)
_BYTES_PER_BATCH = 4 << 20


def _is_complete_jpeg(content: bytes) -> bool:
    """Check for an EOI marker, skipping the segments before the scan because an embedded thumbnail has its own."""
    offset = len(_JPEG_START)
    while (
        offset + 4 <= len(content)
        and content[offset] == 0xFF
        and content[offset : offset + 2] != _JPEG_SCAN
    ):
        offset += (
            1
            if content[offset + 1] == 0xFF
            else 2 + struct.unpack_from(">H", content, offset + 2)[0]
        )
    return content.find(_JPEG_END, offset) >= 0


def _is_complete_image(file: pa.NativeFile, is_png: bool) -> bool:
    """Check for the end marker. Valid files almost always end with it, so only the rest are read in full."""
    end_marker = _PNG_END if is_png else _JPEG_END
    if (
        file.read_at(len(end_marker), max(file.size() - len(end_marker), 0))
        == end_marker
    ):
        return True
    content = file.read_at(file.size(), 0)
    return end_marker[:4] in content if is_png else _is_complete_jpeg(content)


def inspect_image(file: pa.NativeFile) -> tuple[str | None, bool]:
    """Return the reason to reject a file (or ``None``) and whether it is greyscale with a bit depth under 8."""
    header = file.read_at(_PNG_DEPTH_AND_COLOR_TYPE.stop, 0) if file.size() else b""
    is_png = header.startswith(_PNG_START)
    if not header:
        return "is empty", False
    if (is_png or header.startswith(_JPEG_START)) and not _is_complete_image(
        file, is_png
    ):
        return "is cut off", False
    pixel_format = header[_PNG_DEPTH_AND_COLOR_TYPE] if is_png else None
    return (
        "has 16-bit grey values" if pixel_format in _DEEP_GREY else None
    ), pixel_format in _SHALLOW_GREY


def _inspect_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``file_path``, ``inspect_image`` result and ``payload`` (null if the file is rejected)."""
    uri = resolve_task_uri(spark, folder)
    row_type = pa.struct(arrow_schema(_INSPECTION_SCHEMA))

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for n_processed, path in enumerate(batch["file_path"].to_pylist(), 1):
                with filesystem.open_input_file(f"{root}/{path}") as file:
                    error, is_shallow_grey = inspect_image(file)
                    buffer.append(
                        (
                            path,
                            error,
                            is_shallow_grey,
                            None if error else file.read_at(file.size(), 0),
                        )
                    )
                    buffered_bytes += file.size()
                if buffered_bytes >= _BYTES_PER_BATCH or n_processed == len(batch):
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffered_bytes = [], 0

    return (
        list_files(spark, folder)
        .select("file_path")
        .mapInArrow(inspect_partition, _INSPECTION_SCHEMA)
    )


def _to_channel_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the greyscale or interleaved BGR ``data`` column with normalized, channel-first ``pixels``."""
    for batch in batches:
        start, planes, n_bytes = 0, [], 0
        depths, channels = (
            batch[name].fill_null(1).to_pylist() for name in ("depth", "n_channels")
        )
        for stop, (data, depth, n_channels) in enumerate(
            zip(batch["data"], depths, channels, strict=True), 1
        ):
            interleaved = np.frombuffer(
                data.as_buffer() if data.is_valid else b"", np.uint8
            ).reshape(-1, depth)
            planes.append(interleaved[:, n_channels - 1 :: -1].T.ravel())
            if (
                n_bytes := n_bytes + interleaved.size
            ) >= _BYTES_PER_BATCH or stop == len(batch):
                rows = batch[start:stop]
                offsets = pa.array(np.cumsum([0, *map(len, planes)]), pa.int32())
                values = np.concatenate(planes) / np.float32(255)
                pixels = pa.ListArray.from_arrays(
                    offsets, values, mask=rows["depth"].is_null()
                )
                yield rows.drop_columns(["data", "depth"]).append_column(
                    "pixels", pixels
                )
                start, planes, n_bytes = stop, [], 0


def read_image_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read files under ``folder`` as ``file_path``, ``decoded``, ``problem``, ``n_channels``, size and ``pixels``.

    The format is detected from a file's contents, not its extension. Pixels are normalized to [0, 1] and stored
    row-major, as greyscale or channel-first RGB. Alpha is dropped and palettes are expanded to RGB. A file that
    cannot be decoded has ``problem`` set and null image columns. Pixel data is never shuffled.
    """
    images_df = _inspect_files(spark, folder).selectExpr(
        "* EXCEPT (payload)", f"{decode_image_sql(spark, 'payload')} AS image"
    )
    flattened_df = images_df.selectExpr(
        "file_path",
        "image IS NOT NULL AS decoded",
        "if(image IS NULL, coalesce(problem, 'is not a readable image'), NULL) AS problem",
        "if(is_shallow_grey AND image IS NOT NULL, 1, image.depth) AS n_channels",
        "image.*",
    )
    schema = f"{flattened_df.drop('depth', 'data').schema.toDDL()}, pixels array<float>"
    return flattened_df.mapInArrow(_to_channel_first, schema)
