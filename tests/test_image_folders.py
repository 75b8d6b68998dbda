"""Tests for reading image directories as pixel arrays. The images are synthetic, and some are intentionally corrupt."""

import io

import numpy as np
import pyarrow as pa

from millrace.sources.image_folders import inspect_image, read_image_tree
from tests.support import assert_rows, png, write_tree

GRADIENT_IMAGE = np.fromfunction(
    lambda y, x, channel: 40 * channel + 5 * y + 3 * x, (9, 20, 3)
).astype(np.uint8)


def reencode_with_java(spark, content: bytes, format_name: str) -> bytes:
    """Re-encode an image in the given format using Java ImageIO."""
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    source = java_io.ByteArrayInputStream(content)
    sink = java_io.ByteArrayOutputStream()
    image_io.write(image_io.read(source), format_name, sink)
    return bytes(sink.toByteArray())


def test_decodes_colour_and_greyscale_to_channel_first_regardless_of_file_name(
    spark, tmp_path
):
    grey = GRADIENT_IMAGE[:, :, 1:2]
    with_alpha = np.dstack([GRADIENT_IMAGE, GRADIENT_IMAGE[:, :, 0]])
    colour_png = png(GRADIENT_IMAGE)
    grey_png = png(grey, colour_type=0)
    colour_jpeg = reencode_with_java(spark, colour_png, "jpg")
    bitmap = (grey > 80).astype(np.uint8)
    bitmap_png = png(
        bitmap,
        colour_type=0,
        rows=b"".join(b"\0" + np.packbits(row).tobytes() for row in bitmap),
        bits=1,
    )
    lossless = {
        "one bit.png": (bitmap_png, 255 * bitmap),
        "_one bit.png": (bitmap_png, 255 * bitmap),
        "trailer.png": (colour_png + b"signed by an editor", GRADIENT_IMAGE),
        "a b+%20ü.png": (colour_png, GRADIENT_IMAGE),
        "class=cat/no suffix": (grey_png, grey),
        "_hidden/a.png": (grey_png, grey),
        "alpha.png": (png(with_alpha, colour_type=6), GRADIENT_IMAGE),
        ".bitmap.jpg": (reencode_with_java(spark, colour_png, "bmp"), GRADIENT_IMAGE),
    }
    lossy = {
        "dogs/1.jpg": (colour_jpeg, GRADIENT_IMAGE),
        "dogs/_2.jpg": (reencode_with_java(spark, grey_png, "jpg"), grey),
    }
    lossy["trailer.jpg"] = colour_jpeg + bytes(9), GRADIENT_IMAGE
    unreadable = {
        "start only.png": (grey_png[:4], "is cut off"),
        "empty.jpg": (b"", "is empty"),
        "_empty.jpg": (b"", "is empty"),
        "cut.jpg": (colour_jpeg[:-10], "is cut off"),
        "cut.png": (grey_png[:20], "is cut off"),
        "deep.png": (grey_png[:24] + b"\x10" + grey_png[25:], "has 16-bit grey values"),
        "notes.txt": (b"words", "is not a readable image"),
        "_notes.txt": (b"words", "is not a readable image"),
    }
    files = {
        name: content for name, (content, _) in (lossless | lossy | unreadable).items()
    }
    image_rows = read_image_tree(
        spark, write_tree(tmp_path / "my images", files)
    ).collect()
    assert sorted(row.file_path for row in image_rows) == sorted(files)
    for row in image_rows:
        if row.file_path in unreadable:
            assert row[1:] == (
                False,
                unreadable[row.file_path][1],
                None,
                None,
                None,
                None,
            )
        else:
            expected = (lossless | lossy)[row.file_path][1].transpose(2, 0, 1)
            assert row[1:6] == (True, None, *expected.shape)
            assert np.abs(row.pixels - expected.ravel() / 255).mean() < (
                0.02 if row.file_path in lossy else 1e-7
            )


def test_small_files_share_partitions_and_are_decoded_once(spark, tmp_path, capsys):
    names = [
        "*",
        "[1]",
        "{1,2}",
        "12:30.png",
        "back\\slash",
        "a{b/c}d",
        "two\nlines",
        *map(str, range(1500)),
    ]
    folder = write_tree(
        tmp_path / "set [a]", dict.fromkeys(names, png(GRADIENT_IMAGE[:1, :2]))
    )
    (tmp_path / "set [a]" / "broken link").symlink_to("nowhere")
    images_df = read_image_tree(spark.newSession(), folder)
    images_df.explain()
    assert capsys.readouterr().out.count("decode_image(") == 1
    assert all("/listing-" in path for path in images_df.inputFiles())
    assert images_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_rows(images_df.select("file_path", "width"), [(name, 2) for name in names])


def test_inspect_image_reads_only_header_and_trailer_of_valid_file():
    class ByteCountingStream(io.BytesIO):
        n_read = 0

        def read(self, size=-1):
            self.n_read += len(content := super().read(size))
            return content

    stream = ByteCountingStream(png(GRADIENT_IMAGE))
    assert inspect_image(pa.PythonFile(stream, "r")) == (None, False)
    assert stream.n_read < 40


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_image_tree(spark, str(tmp_path)).collect() == []
