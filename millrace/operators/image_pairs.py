"""Join each ``images/STEM.png`` to its class label in ``labels/STEM.txt``."""

from pyspark.sql import DataFrame

from millrace.functions.text import matches, strip
from millrace.sources.files import filter_folder_files

IMAGE_FOLDER, IMAGE_SUFFIX = "images", ".png"
LABEL_FOLDER, LABEL_SUFFIX = "labels", ".txt"


def image_files(files: DataFrame) -> DataFrame:
    """Return the image files with a ``stem`` column."""
    return filter_folder_files(files, IMAGE_FOLDER, IMAGE_SUFFIX)


def parse_label_files(files: DataFrame) -> DataFrame:
    """Return the label files with ``stem`` and ``class_id``, which is null if the content cannot be parsed."""
    label_text = strip("string(payload)")
    labels_df = filter_folder_files(files, LABEL_FOLDER, LABEL_SUFFIX)
    return labels_df.selectExpr(
        "*",
        f"if({matches(label_text, '[0-9]{1,9}')}, int({label_text}), NULL) AS class_id",
    )


def pair_with_labels(files: DataFrame) -> DataFrame:
    """Return one row per image with ``stem``, ``size_bytes``, ``pair_status`` and ``class_id``.

    ``class_id`` is null unless the status is ``ok``. Only names and sizes are joined, so image bytes are never shuffled.
    """
    images_df = image_files(files).selectExpr(
        "stem", "bigint(length(payload)) AS size_bytes"
    )
    labels_df = parse_label_files(files).selectExpr(
        "stem", "if(class_id IS NULL, 'bad_label', 'ok') AS pair_status", "class_id"
    )
    return images_df.join(labels_df, "stem", "left").fillna(
        {"pair_status": "missing_label"}
    )
