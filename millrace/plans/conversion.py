"""File format conversion, with round trips and column profiles to check for data loss."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from millrace import press, wine
from millrace.functions.numeric import finite_or_null
from millrace.functions.sql import array, columns, literal, quoted, rows
from millrace.plans.ingest import FRAME_COLUMNS, MATRIX_WIDTH, stored_files
from millrace.runtime import run_concurrently, new_scratch_path, repartition_small_scan
from millrace.sources.delimited import file_lines, read_lines
from millrace.sources.formats import known_format, read_format, write_format
from millrace.sources.large_files import FILE_FORMATS, load_file, save_file
from millrace.sources.store import save_table
from millrace.sources.tables import read_table
from millrace.sources.typed_csv import (
    TYPED_FORMATS,
    TypedFiles,
    get_typed_codec,
    read_typed_columns,
)
from millrace.sources.untrusted import (
    ReadResult,
    json_frames,
    npy_matrices,
    numeric_csv,
    open_folder,
    list_source_files,
)

NUMERIC_FORMATS = ("csv", "parquet", "feather", "npy", "json")


def round_trip(table: DataFrame, format_name: str, folder: str) -> DataFrame:
    """Write ``table`` to ``folder`` in the given format and read it back."""
    return read_format(
        table.sparkSession,
        format_name,
        write_format(table, format_name, folder),
        table.schema,
    )


def convert_folder(
    spark: SparkSession,
    source: str,
    source_format: str,
    target: str,
    target_format: str,
    separator: str = ",",
    layout: str | None = None,
) -> DataFrame:
    """Convert the files in ``source`` to a single ``target_format`` table in ``target`` and read it back.

    The schema is the union of all files' columns, or the columns of ``layout`` if given; see ``open_folder``.
    Unreadable files and lines are listed in ``target/rejected``.
    """
    known_format(target_format)
    table, rejected = open_folder(spark, source, source_format, separator, layout)
    save_table(rejected, f"{target}/rejected")
    return round_trip(table, target_format, target)


def merge_parquet_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge Parquet files with differing columns, types and names into one schema, using ``convert_folder``."""
    return convert_folder(spark, source, "parquet", target, "parquet")


def convert_csv_files(
    spark: SparkSession,
    source: str,
    target: str,
    separator: str = ",",
    target_format: str = "parquet",
) -> DataFrame:
    """Convert each CSV file in ``source`` separately, inferring its schema, and profile the output.

    Skipped files and lines are listed in ``target/rejected``.
    """
    get_typed_codec(target_format)
    files = TypedFiles.infer(read_lines(spark, source, separator), separator)
    *_, skipped_files = list_source_files(spark, source, ".csv")
    save_table(files.rejected.union(skipped_files), f"{target}/rejected")
    return _write_and_profile(files, target_format, target)


def _write_and_profile(files: TypedFiles, format_name: str, folder: str) -> DataFrame:
    """Write ``files``, read them back and profile each column of each source file.

    The profile has the column type, the row and null counts, and the numeric sum or the min and max string.
    """
    files.write(format_name, folder)
    column_chunks = read_typed_columns(
        files.parts.sparkSession, folder, format_name
    ).selectExpr("*", "coalesce(doubles, CAST(integers AS array<double>)) AS numbers")
    n_rows, n_non_null = (
        f"coalesce(array_size({template.format('numbers')}), array_size({template.format('strings')}))"
        for template in ("{}", "array_compact({})")
    )
    return column_chunks.groupBy("file_path", "column_no", "column_name").agg(
        *columns(
            # JSON part files have no schema, so take the type from the chunk with the most non-null values.
            column_type=f"max_by(column_type, struct({n_non_null}, {n_rows}))",
            n_rows=f"sum({n_rows})",
            n_missing=f"sum({n_rows} - {n_non_null})",
            total="sum(aggregate(array_compact(numbers), double(NULL), (total, value) -> coalesce(total, 0) + value))",
            min_text="min(array_min(strings))",
            max_text="max(array_max(strings))",
        )
    )


def numeric_profile(table: DataFrame) -> DataFrame:
    """Return each column's row count, null or non-finite count, and the min, max and sum of its finite values."""
    finite_values = table.selectExpr(
        *(
            f"{finite_or_null(f'double({name})')} AS {name}"
            for name in map(quoted, table.columns)
        )
    )
    return finite_values.selectExpr(
        rows(
            {
                "column_name": literal(name),
                "n_rows": "count(*)",
                "n_missing": f"count(*) - count({quoted(name)})",
                "min_value": f"min({quoted(name)})",
                "max_value": f"max({quoted(name)})",
                "total": f"sum({quoted(name)})",
            }
            for name in table.columns
        )
    )


def convert_and_profile(
    table: DataFrame, folder: str, format_names: Sequence[str] = NUMERIC_FORMATS
) -> DataFrame:
    """Write a numeric table to ``folder/FORMAT`` for each format, then read back and profile each output."""

    def convert(format_name: str) -> DataFrame:
        profile = numeric_profile(
            round_trip(table, format_name, f"{folder}/{format_name}")
        )
        return profile.selectExpr(f"{literal(format_name)} AS format_name", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            table.sparkSession, [partial(convert, name) for name in format_names]
        ),
    )


def format_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings' floating-point measures after a round trip through each numeric format."""
    measures = repartition_small_scan(
        read_table(spark, data_dir, "press_readings").select(*press.DOUBLE_MEASURES)
    )
    return convert_and_profile(measures, new_scratch_path(spark, "formats"))


def profile_by_position(table: DataFrame) -> DataFrame:
    """Compute the ``numeric_profile`` statistics by ``column_no``, with a query plan that does not grow with table width."""
    unpivoted = table.selectExpr(
        f"posexplode({array(map(quoted, table.columns))}) AS (column_no, cell)"
    )
    values = unpivoted.selectExpr(
        "column_no", "1 AS n", f"{finite_or_null('cell')} AS value"
    )
    placeholder_rows = table.sparkSession.range(0, len(table.columns), 1, 1).selectExpr(
        "int(id)", "0", "double(NULL)"
    )
    aggregations = columns(
        n_rows="sum(n)",
        n_missing="sum(n) - count(value)",
        min_value="min(value)",
        max_value="max(value)",
        total="sum(value)",
    )
    return values.union(placeholder_rows).groupBy("column_no").agg(*aggregations)


def cross_format_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored CSV, JSON and NPY files after converting them to each of the other formats."""
    folder = new_scratch_path(spark, "conversions")
    read_files = partial(stored_files, spark, data_dir)
    wine_lines = file_lines(read_files("wine", ".csv"), wine.SEPARATOR)
    wine_types = dict(zip(wine.HEADER, wine.VALUE_TYPES.values(), strict=True))
    readers = {
        "csv": partial(numeric_csv, wine_lines, wine_types, wine.SEPARATOR),
        "json": partial(
            json_frames,
            repartition_small_scan(read_files("frames", ".json")),
            FRAME_COLUMNS,
        ),
        "npy": partial(
            npy_matrices,
            repartition_small_scan(read_files("matrix", ".npy")),
            MATRIX_WIDTH,
        ),
    }

    def convert(table: DataFrame, source_format: str, target_format: str) -> DataFrame:
        profile = profile_by_position(
            round_trip(
                table, target_format, f"{folder}/{source_format}/{target_format}"
            )
        )
        return profile.select(
            *columns(
                source_format=literal(source_format),
                target_format=literal(target_format),
            ),
            "*",
        )

    def convert_to_other_formats(
        source_format: str, read: Callable[[], ReadResult]
    ) -> DataFrame:
        table, rejected = read()
        save_table(rejected, f"{folder}/{source_format}/rejected")
        conversions = [
            partial(convert, table, source_format, name)
            for name in NUMERIC_FORMATS
            if name != source_format
        ]
        return reduce(DataFrame.union, run_concurrently(spark, conversions))

    profiles = run_concurrently(
        spark,
        [partial(convert_to_other_formats, *reader) for reader in readers.items()],
    )
    return reduce(DataFrame.union, profiles)


def typed_csv_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored press and wine lab file after converting it to each type-preserving format."""

    def infer_types(dataset: str, separator: str) -> TypedFiles:
        return TypedFiles.infer(
            file_lines(stored_files(spark, data_dir, dataset, ".csv"), separator),
            separator,
        )

    def convert(format_name: str) -> DataFrame:
        profile = _write_and_profile(files, format_name, f"{folder}/{format_name}")
        return profile.selectExpr(f"{literal(format_name)} AS target_format", "*")

    press_files, wine_files = run_concurrently(
        spark,
        [
            partial(infer_types, "press", ","),
            partial(infer_types, "wine", wine.SEPARATOR),
        ],
    )
    files = press_files.union(wine_files)
    folder = new_scratch_path(spark, "typed-files")
    save_table(files.rejected, f"{folder}/rejected")
    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(convert, name) for name in TYPED_FORMATS]),
    )


def single_file_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the readings' floating-point measures, sorted by ID, through a single file of each format."""
    readings = read_table(spark, data_dir, "press_readings")
    folder = new_scratch_path(spark, "single-files")
    measures = readings.orderBy("reading_id").select(*press.DOUBLE_MEASURES)

    def round_trip_file(format_name: str) -> DataFrame:
        path = f"{folder}/{format_name}.{format_name.partition('_')[0]}"
        save_file(measures, path, format_name)
        return load_file(spark, path, press.DOUBLE_MEASURES).selectExpr(
            f"{literal(format_name)} AS file_kind", "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(round_trip_file, name) for name in FILE_FORMATS]
        ),
    )


def annotated_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviewed readings, including free text, to CSV and read them back."""
    return round_trip(
        repartition_small_scan(read_table(spark, data_dir, "reviewed_readings")),
        "csv",
        new_scratch_path(spark, "csv"),
    )


def json_lines_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to JSON Lines and read them back."""
    return round_trip(
        repartition_small_scan(read_table(spark, data_dir, "press_readings")),
        "jsonl",
        new_scratch_path(spark, "jsonl"),
    )


def feather_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to Feather files and read them back."""
    return round_trip(
        read_table(spark, data_dir, "press_readings"),
        "feather",
        new_scratch_path(spark, "feather"),
    )
