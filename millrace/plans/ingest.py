"""Ingest raw files into typed tables, tracking the outcome of every file and line."""

from pyspark.sql import DataFrame, SparkSession

from millrace import press, wine
from millrace.functions.sql import columns, literal
from millrace.operators.validation import require
from millrace.runtime import (
    cached,
    materialize,
    new_scratch_path,
    repartition_small_scan,
)
from millrace.sources.delimited import bad_lines, file_lines, infer_types, parse_lines
from millrace.sources.files import (
    Decoded,
    compute_checksums,
    compare_checksums,
    filter_folder_files,
    compute_folder_checksums,
)
from millrace.sources.formats import scan_column_json, scan_matrices
from millrace.sources.store import FileLoads, load_table, save_table
from millrace.sources.tables import read_table

MATRIX_WIDTH = 100
FRAME_COLUMNS = tuple(f"col_{index}" for index in range(10))


def load_press_files(lines: DataFrame, folder: str) -> FileLoads:
    """Parse press file lines and load them into the ``readings`` and ``quarantine`` tables."""
    loads = FileLoads(lines.sparkSession, folder)
    with cached(parse_lines(lines, press.VALUE_TYPES, ",").drop("header")) as parsed:
        readings = parsed.filter("is_good").select(
            "file_path", "line_no", *press.VALUES
        )
        files = parsed.filter("line_no = 0").select("file_path")
        loads.load(files, {"readings": readings, "quarantine": bad_lines(parsed)})
    return loads


def press_load_report(loads: FileLoads) -> DataFrame:
    """Return the loaded, quarantined and null counts and the timestamp range for each loaded press file."""
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in press.VALUES)
    combined = (
        loads.read("readings")
        .selectExpr("file_path", "reading_ts", f"{null_count_expr} AS n_nulls")
        .unionByName(
            loads.read("quarantine").selectExpr("file_path", "TRUE AS is_bad"),
            allowMissingColumns=True,
        )
        .unionByName(loads.read(FileLoads.FILES), allowMissingColumns=True)
    )
    return combined.groupBy("file_path").agg(
        *columns(
            n_loaded="count(n_nulls)",
            n_quarantined="count(is_bad)",
            n_null_values="coalesce(sum(n_nulls), 0)",
            first_ts="min(reading_ts)",
            last_ts="max(reading_ts)",
        )
    )


def load_wine_files(lines: DataFrame, folder: str) -> FileLoads:
    """Parse lab file lines and load them into the ``samples`` and ``quarantine`` tables.

    Values are read by position, so a file with an unexpected header produces no rows.
    The ``files`` table records each file's ``header`` and whether it was ``accepted``.
    """
    loads = FileLoads(lines.sparkSession, folder)
    checked = lines.selectExpr(
        "* EXCEPT (header)",
        "if(line_no = 0, header, NULL) AS header",
        f"header = {literal(wine.HEADER)} AS accepted",
    )
    with cached(parse_lines(checked, wine.VALUE_TYPES, wine.SEPARATOR)) as parsed:
        accepted = parsed.filter("accepted")
        samples = accepted.filter("is_good").select(
            "file_path", "line_no", *wine.VALUE_TYPES
        )
        files = parsed.filter("line_no = 0").select("file_path", "header", "accepted")
        loads.load(files, {"samples": samples, "quarantine": bad_lines(accepted)})
    return loads


def write_manifest(file_checksums: DataFrame, folder: str) -> DataFrame:
    """Pin a dataset version by writing a manifest with each file's path, size and MD5."""
    return save_table(
        file_checksums.selectExpr(
            "file_path", "size_bytes", "'md5' AS hash_name", "content_md5"
        ),
        folder,
    )


def check_against_manifest(
    current_checksums: DataFrame, manifest: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Compare a dataset's file checksums with its manifest and return the status of every path.

    Differences are written to ``folder/differences``, and per-status counts and a ``matches`` flag to
    ``folder/summary``. With ``strict``, a mismatch raises an error after both tables are written.
    """
    compared = materialize(
        compare_checksums(manifest, current_checksums), "compared-files"
    )
    save_table(compared.filter("status != 'unchanged'"), f"{folder}/differences")
    counts = (
        f"count_if(status = '{status}') AS n_{status}"
        for status in ("added", "removed", "modified", "unchanged")
    )
    summary = save_table(
        compared.selectExpr(*counts, "count(*) = n_unchanged AS matches"),
        f"{folder}/summary",
    )
    if strict:
        require(summary, "matches")
    return compared


def verify_dataset(
    spark: SparkSession,
    dataset_path: str,
    manifest_path: str,
    folder: str,
    strict: bool = False,
) -> DataFrame:
    """Run ``check_against_manifest`` on all files under ``dataset_path`` and a stored manifest, modifying neither."""
    return check_against_manifest(
        compute_folder_checksums(spark, dataset_path),
        load_table(spark, manifest_path),
        folder,
        strict,
    )


def quarantine_unreadable_files(decoded: Decoded, folder: str) -> DataFrame:
    """Write the list of unreadable files to ``folder`` and return the successfully decoded rows."""
    materialized = decoded.stored()
    save_table(materialized.rejected, folder)
    return materialized.rows


def stored_files(
    spark: SparkSession, data_dir: str, folder: str, suffix: str
) -> DataFrame:
    """Read the ``stored_files`` table, filtered by folder and file suffix."""
    return filter_folder_files(
        read_table(spark, data_dir, "stored_files"), folder, suffix
    )


def press_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored press files and return a per-file load report, including empty files."""
    lines = file_lines(stored_files(spark, data_dir, "press", ".csv"), ",")
    return press_load_report(
        load_press_files(lines, new_scratch_path(spark, "press-load"))
    )


def wine_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored lab files and return their typed samples."""
    lines = file_lines(stored_files(spark, data_dir, "wine", ".csv"), wine.SEPARATOR)
    return (
        load_wine_files(lines, new_scratch_path(spark, "wine-load"))
        .read("samples")
        .drop("line_no")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each stored press and lab file."""
    files = read_table(spark, data_dir, "stored_files")
    press_types, wine_types = (
        infer_types(
            file_lines(filter_folder_files(files, folder, ".csv"), separator), separator
        )
        for folder, separator in (("press", ","), ("wine", wine.SEPARATOR))
    )
    return press_types.union(wine_types)


def column_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored column-oriented JSON files as rows."""
    decoded = scan_column_json(
        repartition_small_scan(stored_files(spark, data_dir, "frames", ".json")),
        FRAME_COLUMNS,
    )
    return quarantine_unreadable_files(
        decoded, new_scratch_path(spark, "rejected-frames")
    )


def npy_matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ``.npy`` feature matrices as rows."""
    decoded = scan_matrices(
        repartition_small_scan(stored_files(spark, data_dir, "matrix", ".npy")),
        MATRIX_WIDTH,
    )
    return quarantine_unreadable_files(
        decoded, new_scratch_path(spark, "rejected-matrices")
    )


def dataset_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the manifest of all stored files."""
    return write_manifest(
        compute_checksums(read_table(spark, data_dir, "stored_files")),
        new_scratch_path(spark, "manifest"),
    )
