"""Convert raw image and label files into numbered exports, shards and shuffled training epochs."""

from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from millrace.functions.sql import rows
from millrace.operators import image_pairs
from millrace.operators.image_pairs import (
    IMAGE_FOLDER,
    IMAGE_SUFFIX,
    LABEL_FOLDER,
    LABEL_SUFFIX,
)
from millrace.operators.ordering import order_randomly, order_by_key
from millrace.operators.sampling import SEED
from millrace.operators.validation import require
from millrace.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_small_scan,
)
from millrace.sources.files import (
    FILES_PER_TASK,
    compute_path_checksums,
    read_files,
    write_files,
)
from millrace.sources.images import decode_images
from millrace.sources.shards import ShardedDataset, compute_shard_size
from millrace.sources.store import Parts, save_table, format_part_name
from millrace.sources.tables import read_table

_IS_VALID_PAIR = "pair_status = 'ok'"
_SHARDS_PER_TASK = 4
_FOLDERS = (IMAGE_FOLDER, LABEL_FOLDER)


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder/images`` and ``folder/labels``, materializing the result so each file is opened only once."""
    return materialize(read_files(spark, folder, subfolders=_FOLDERS), "image-files")


def validate_image_pairs(files: DataFrame, strict: bool = False) -> DataFrame:
    """Return each image with its label and pair status. With ``strict``, a missing or invalid label raises an error."""
    pairs = image_pairs.pair_with_labels(files)
    return require(pairs, _IS_VALID_PAIR) if strict else pairs


def _count_and_bytes(pairs: DataFrame) -> tuple[int, int]:
    return (
        pairs.filter(_IS_VALID_PAIR)
        .selectExpr("count(*)", "coalesce(sum(size_bytes), 0)")
        .first()
    )


def _index_samples(
    files: DataFrame, pairs: DataFrame, n_samples: int, n_bytes: int
) -> DataFrame:
    """Assign ``sample_no`` by sorting on file stems alone, so the image bytes are shuffled only once."""
    samples_per_task = _SHARDS_PER_TASK * compute_shard_size(n_samples, n_bytes)
    ordering = order_by_key(
        pairs.filter(_IS_VALID_PAIR).select("stem", "class_id"),
        "stem",
        n_samples,
        samples_per_task,
    )
    images = image_pairs.image_files(files).selectExpr("stem", "payload AS image")
    return ordering.numbered_with(images, "stem", "sample_no").select(
        "sample_no", "stem", "class_id", "image"
    )


def export_images(files: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Write each sample as ``images/N.png`` and ``labels/N.txt``, and return the checksums of the written files.

    N is derived from the stem order, so reruns are idempotent. The files are read back by explicit
    path, because listing a flat directory runs in a single task.
    """
    spark = files.sparkSession
    pairs = materialize(validate_image_pairs(files, strict), "pairs")
    n_samples, n_bytes = _count_and_bytes(pairs)
    payloads = {
        f"'{IMAGE_FOLDER}/' || string(sample_no) || '{IMAGE_SUFFIX}'": "image",
        f"'{LABEL_FOLDER}/' || string(sample_no) || '{LABEL_SUFFIX}'": "binary(string(class_id))",
    }
    export_expr = rows(
        {"file_path": path, "payload": payload} for path, payload in payloads.items()
    )
    write_files(
        _index_samples(files, pairs, n_samples, n_bytes).selectExpr(export_expr),
        folder,
        _FOLDERS,
    )

    n_tasks = max(spark.sparkContext.defaultParallelism, n_samples // FILES_PER_TASK)
    sample_numbers = spark.range(n_samples, numPartitions=n_tasks).toDF("sample_no")
    return compute_path_checksums(
        sample_numbers.selectExpr(rows({"file_path": path} for path in payloads)),
        folder,
    )


def pack_images(
    files: DataFrame,
    folder: str,
    samples_per_shard: int | None = None,
    strict: bool = False,
) -> ShardedDataset:
    """Write the samples as shards in ``folder``, and record images without a valid label in ``folder/errors``."""
    pairs = materialize(validate_image_pairs(files, strict), "pairs")
    errors = pairs.filter(f"NOT {_IS_VALID_PAIR}").select("stem", "pair_status")

    def write_shards() -> ShardedDataset:
        n_samples, n_bytes = _count_and_bytes(pairs)
        samples = _index_samples(files, pairs, n_samples, n_bytes)
        return ShardedDataset.write(
            samples, folder, samples_per_shard or compute_shard_size(n_samples, n_bytes)
        )

    dataset, _ = run_concurrently(
        files.sparkSession,
        [write_shards, partial(save_table, errors, f"{folder}/errors")],
    )
    return dataset


def write_shuffled_epoch(
    spark: SparkSession,
    shard_folder: str,
    folder: str,
    seed: int = SEED,
    shards_per_step: int = 4096,
    max_steps: int | None = None,
) -> DataFrame:
    """Write every sample to ``folder`` once, with ``read_no`` giving its position in the shuffled order.

    Each step shuffles the samples of a random group of shards, so every shard is read once and
    training can start on the first step while later ones are being written. Completed steps are
    skipped, so an epoch can resume after an interruption or after reaching ``max_steps``.
    """
    dataset = ShardedDataset(spark, shard_folder)
    steps = Parts.for_work(
        spark, f"{folder}/seed-{seed}", (dataset.shard_folder, shards_per_step)
    )
    for step_no, (shards, positions) in enumerate(
        islice(dataset.shuffled_groups(seed, shards_per_step), max_steps)
    ):
        steps.add(
            format_part_name(step_no),
            partial(_write_step, dataset, shards, positions, seed),
        )
    return steps.read(StructType([*dataset.schema, StructField("read_no", LongType())]))


def _write_step(
    dataset: ShardedDataset, shards: list[int], places: range, seed: int, path: str
) -> None:
    ordering = order_randomly(dataset.read(shards), "sample_no", seed, len(places))
    ordering.numbered("read_no", places.start).write.parquet(path)


def _pack_stored_images(
    spark: SparkSession, data_dir: str, folder: str
) -> ShardedDataset:
    return pack_images(read_table(spark, data_dir, "stored_files"), folder)


def image_label_pairs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each stored image with its class and pair status."""
    return validate_image_pairs(read_table(spark, data_dir, "stored_files"), strict)


def image_pixel_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored image into a channel-first pixel array scaled to [0, 1]."""
    images = image_pairs.image_files(read_table(spark, data_dir, "stored_files"))
    return decode_images(repartition_small_scan(images.select("stem", "payload")))


def image_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored samples and return the checksums of the output files."""
    return export_images(
        read_table(spark, data_dir, "stored_files"), new_scratch_path(spark, "export")
    )


def image_shard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored samples to shards and read them back."""
    samples = _pack_stored_images(
        spark, data_dir, new_scratch_path(spark, "shards")
    ).read()
    return samples.selectExpr(
        "stem",
        "sample_no",
        "class_id",
        "bigint(length(image)) AS size_bytes",
        "md5(image) AS image_md5",
        "shard_no",
    )


def shard_loader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the sharded samples."""
    folder = new_scratch_path(spark, "loader")
    _pack_stored_images(spark, data_dir, f"{folder}/shards")
    shuffled = write_shuffled_epoch(spark, f"{folder}/shards", f"{folder}/served")
    return shuffled.selectExpr("stem", "class_id", "md5(image) AS image_md5", "read_no")


def shard_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check the sharded samples by index: 42, the last index, and one past the end."""
    dataset = _pack_stored_images(spark, data_dir, new_scratch_path(spark, "shards"))
    n_samples = len(dataset)
    results = dataset.lookup([42, n_samples - 1, n_samples])
    return results.selectExpr(
        "sample_no", "is_found", "stem", "class_id", "md5(image) AS image_md5"
    )


def shard_bulk_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the sharded sample referenced by each logged prediction's ``example_no``."""
    log = read_table(spark, data_dir, "prediction_log")
    requests = log.selectExpr("prediction_id", "example_no AS sample_no").distinct()
    results = _pack_stored_images(
        spark, data_dir, new_scratch_path(spark, "shards")
    ).fetch(requests)
    return results.selectExpr(
        "prediction_id",
        "sample_no",
        "is_found",
        "stem",
        "class_id",
        "md5(image) AS image_md5",
    )
