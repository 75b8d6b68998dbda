"""Tests for image decoding, label pairing, export, sharding and data loading."""

import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.operators.validation import CheckFailed
from millrace.plans import images, images_sql
from millrace.runtime import create_small_dataframe
from millrace.sources.images import decode_images
from millrace.sources.shards import ShardedDataset
from millrace.sources.store import load_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_stored_file_rows,
    png,
    predict_png_filter,
    stored_rows,
    make_table_df,
)

# Synthetic files. Image bytes are passed through without validation, so any content works.
FILES = {f"images/{i}.png": f"image {i}" for i in range(30)} | {
    f"labels/{i}.txt": f" 0{i % 7}\r\n" for i in range(30)
}
FILES |= {
    "images/a b.v2.png": "",
    "labels/a b.v2.txt": "3",
    "images/alone.png": "x",
    "labels/orphan.txt": "1",
}
FILES |= {
    "images/bad.png": "x",
    "labels/bad.txt": "1.0",
    "images/old/1.png": "x",
    "images/2.PNG": "x",
}
FILE_STEMS = sorted([*map(str, range(30)), "a b.v2"])
SAMPLES = [
    (i, stem, int(FILES[f"labels/{stem}.txt"]), FILES[f"images/{stem}.png"].encode())
    for i, stem in enumerate(FILE_STEMS)
]


@pytest.fixture
def files(spark):
    return make_table_df(spark, "stored_files", make_stored_file_rows(FILES))


def _to_normalized_chw(image: np.ndarray) -> list[float]:
    return (image.transpose(2, 0, 1).ravel() / 255).astype(np.float32).tolist()


def test_decode_is_lossless_across_filters_sizes_and_interlacing(spark):
    rng = np.random.default_rng(0)
    source_images = [
        rng.integers(0, 256, (*size, 3))
        for size in [(1, 1), (1, 9), (9, 1), (11, 6), (11, 6), (17, 20)]
    ]
    cases = [
        (image, interlaced) for image in source_images for interlaced in (False, True)
    ]
    payloads_df = create_small_dataframe(
        spark, enumerate(png(*case) for case in cases), "no int, payload binary"
    ).coalesce(1)
    expected = [
        (i, True, *image.shape[:2], _to_normalized_chw(image))
        for i, (image, _) in enumerate(cases)
    ]
    assert_rows(decode_images(payloads_df), expected, tolerance=0)


def test_corrupt_images_are_flagged_not_dropped(spark):
    image = np.full((2, 2, 3), 51)
    valid_png = png(image)
    # Intentionally corrupt files.
    corrupt = [
        None,
        b"",
        b"GIF89a",
        valid_png[:8],
        valid_png[:-12],
        valid_png[:-1],
        valid_png.replace(b"test", b"tent"),
    ]
    corrupt += [
        png(image, colour_type=6),
        png(image, rows=bytes(13)),
        png(image, rows=bytes([9] * 14)),
    ]
    payloads_df = create_small_dataframe(
        spark, enumerate([valid_png, *corrupt]), "no int, payload binary"
    ).coalesce(1)
    expected = [(0, True, 2, 2, _to_normalized_chw(image))] + [
        (i + 1, False, None, None, None) for i in range(len(corrupt))
    ]
    assert_rows(decode_images(payloads_df), expected)


def test_valid_image_exceeding_array_size_limit_fails_job(spark, monkeypatch):
    monkeypatch.setattr("millrace.sources.images._MAX_VALUES", 11)
    with pytest.raises(
        Exception, match="2 by 2 pixels has more than a cell's 11 values"
    ):
        decode_images(
            create_small_dataframe(
                spark, [(png(np.zeros((2, 2, 3))),)], "payload binary"
            )
        ).collect()


def test_decoded_images_match_per_pixel_reference_decoder(spark, small_dir):
    payloads = {
        file["file_path"]: file["payload"]
        for file in stored_rows(small_dir, "stored_files")
    }
    decoded_rows = images.image_pixel_arrays(spark, small_dir).collect()
    assert len(decoded_rows) == sum(
        path.startswith("images/") and path.endswith(".png") and "old/" not in path
        for path in payloads
    )
    for row in decoded_rows:
        payload = payloads[f"images/{row.stem}.png"]
        assert row.decoded == (payload[-8:-4] == b"IEND")
        if row.decoded:
            width, height = struct.unpack(">II", payload[16:24])
            scanlines = (
                np.frombuffer(zlib.decompress(payload[41:-16]), np.uint8)
                .reshape(height, -1)
                .astype(int)
            )
            image = np.zeros((height + 1, width + 1, 3), int)
            for y, x, channel in np.ndindex(height, width, 3):
                predicted = predict_png_filter(
                    scanlines[y, 0],
                    image[y + 1, x, channel],
                    image[y, x + 1, channel],
                    image[y, x, channel],
                )
                image[y + 1, x + 1, channel] = (
                    scanlines[y, 1 + 3 * x + channel] + predicted
                ) % 256
            assert (row.height, row.width, row.pixels) == (
                height,
                width,
                _to_normalized_chw(image[1:, 1:]),
            )


def test_missing_label_raises_in_strict_mode(files):
    with pytest.raises(CheckFailed):
        images.validate_image_pairs(files, strict=True)
    assert (
        images.validate_image_pairs(
            files.filter("file_path RLIKE '/[0-9]+[.]'"), strict=True
        ).count()
        == 30
    )


def test_export_rerun_restores_corrupt_and_missing_files(files, tmp_path):
    images.export_images(files, str(tmp_path))
    (tmp_path / "images" / "3.png").write_bytes(b"half")
    (tmp_path / "labels" / "4.txt").unlink()
    listing_df = images.export_images(files, str(tmp_path))
    expected = {f"images/{sample_no}.png": image for sample_no, _, _, image in SAMPLES}
    expected |= {
        f"labels/{sample_no}.txt": str(label).encode()
        for sample_no, _, label, _ in SAMPLES
    }
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.glob("*/*")
    } == expected
    assert {path.name for path in tmp_path.iterdir()} == {"images", "labels"}
    assert_rows(
        listing_df.select("file_path", "size_bytes"),
        [(path, len(content)) for path, content in expected.items()],
    )


def test_shards_contain_each_sample_once_and_lookup_reads_single_shard(
    spark, files, tmp_path
):
    images.pack_images(files, str(tmp_path), samples_per_shard=3)
    dataset = images.pack_images(files, str(tmp_path), samples_per_shard=10)
    assert_rows(dataset.read(), [(*sample, sample[0] // 10) for sample in SAMPLES])
    assert_rows(
        dataset.index, [(0, 0, 9, 10), (1, 10, 19, 10), (2, 20, 29, 10), (3, 30, 30, 1)]
    )
    assert_rows(
        load_table(spark, f"{tmp_path}/errors"),
        [("alone", "missing_label"), ("bad", "bad_label")],
    )
    shard_path = next(tmp_path.glob("*/shards/*/*.parquet"))
    assert pq.read_metadata(shard_path).row_group(0).column(0).compression == "ZSTD"
    result_df = dataset.lookup([12, 12, -1, 31])
    assert_rows(
        result_df.drop("shard_no"),
        [
            (12, True, *SAMPLES[12][1:]),
            *((i, False, None, None, None) for i in (-1, 31)),
        ],
    )
    assert len(result_df.inputFiles()) == 1


def test_interrupted_epoch_resumes_in_same_order(spark, files, tmp_path):
    def run_epoch(folder, **options):
        epoch_df = images.write_shuffled_epoch(
            spark,
            f"{tmp_path}/shards",
            f"{tmp_path}/{folder}",
            shards_per_step=3,
            **options,
        )
        return sorted(epoch_df.select("read_no", "stem").collect())

    images.pack_images(files, f"{tmp_path}/shards", samples_per_shard=4)
    full_epoch = run_epoch("unbroken")
    partial_epoch = run_epoch("resumed", max_steps=1)
    assert (
        0 < len(partial_epoch) < 31
        and partial_epoch == full_epoch[: len(partial_epoch)]
        and run_epoch("resumed") == full_epoch
    )
    assert [row.read_no for row in full_epoch] == list(range(31)) and sorted(
        row.stem for row in full_epoch
    ) == FILE_STEMS
    assert run_epoch("resumed", seed=7) != full_epoch


def test_shard_job_assigns_shards_in_sample_order(spark, data_dir):
    samples_df = images.image_shard_job(spark, data_dir)
    assert_matches_sql(
        samples_df.drop("shard_no"), images_sql.NUMBERED_SAMPLES, data_dir
    )
    shard_numbers = [row.shard_no for row in samples_df.orderBy("sample_no").collect()]
    assert shard_numbers[0] == 0 and set(np.diff(shard_numbers)) == {0, 1}


def test_shard_loader_returns_samples_in_random_order(spark, data_dir):
    epoch_df = images.shard_loader_job(spark, data_dir)
    sql = f"SELECT stem, class_id, image_md5 FROM ({images_sql.NUMBERED_SAMPLES})"
    assert_matches_sql(epoch_df.drop("read_no"), sql, data_dir)
    order = [row.read_no for row in epoch_df.orderBy("stem").collect()]
    assert (
        sorted(order) == list(range(len(order)))
        and abs(np.corrcoef(order, sorted(order))[0, 1]) < 0.25
    )


def write_numbered_dataset(spark, folder) -> ShardedDataset:
    return ShardedDataset.write(
        spark.range(95).selectExpr("id AS sample_no", "-id AS value"), str(folder), 10
    )


def test_fetch_prunes_unrequested_shards(spark, tmp_path):
    dataset = write_numbered_dataset(spark, tmp_path)
    sample_numbers = [*[12] * 500, 19, 90, 94, 95, -1, None, 2**63 - 1]
    for path in tmp_path.glob("*/shards/shard_no=[!19]/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    requests_df = create_small_dataframe(
        spark, enumerate(sample_numbers), "request bigint, sample_no bigint"
    ).repartition(4)
    expected = [
        (
            (request, number, True, -number, number // 10)
            if number in range(95)
            else (request, number, False, None, None)
        )
        for request, number in enumerate(sample_numbers)
    ]
    assert_rows(dataset.fetch(requests_df), expected)
    assert_rows(dataset.fetch(requests_df.limit(0)), [])


def test_fetch_without_broadcast_prunes_shards_and_distributes_skewed_key(
    spark, tmp_path
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    dataset = write_numbered_dataset(no_broadcast_session, tmp_path)
    for path in tmp_path.glob("*/shards/shard_no=[!4]/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    fetched_df = dataset.fetch(
        no_broadcast_session.range(0, 4000, 1, 16).selectExpr("42L AS sample_no")
    )
    partition_counts = (
        fetched_df.filter("value = -42")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 4000
        and len(partition_counts) > 3
    )
    with pytest.raises(ValueError, match="value"):
        dataset.fetch(fetched_df)
