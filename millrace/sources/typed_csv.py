"""Convert schemaless CSV files to typed formats, inferring a separate schema for each file.

A file ``NAME`` becomes ``NAME.000000.parquet``, and likewise for the other formats. Large files are split into
sequentially numbered parts, which are written by different tasks; row order is preserved across parts.
"""

import io
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import columns, literal
from millrace.runtime import arrow_schema, materialize, repartition_small_scan
from millrace.sources.codecs import (
    decode_typed_json,
    encode_feather,
    encode_parquet,
    encode_typed_json,
)
from millrace.sources.delimited import LINE_PROBLEM, fields, header_problem, infer_types
from millrace.sources.files import (
    decode_files,
    few_files_at_once,
    for_each_partition,
    list_by_suffix,
)
from millrace.sources.filesystem import task_output
from millrace.sources.store import get_current_version_path, publish

CELLS_PER_PART = 1_000_000

_TYPES = {"integer": pa.int64(), "double": pa.float64(), "string": pa.string()}
_COLUMN_SCHEMA = """column_no int, column_name string, column_type string,
    integers array<bigint>, doubles array<double>, strings array<string>"""


class _Codec(NamedTuple):
    encode: Callable[[pa.Table, int], bytes]
    decode: Callable[[bytes], pa.Table]


TYPED_FORMATS = {
    "parquet": _Codec(
        lambda table, _: encode_parquet(table),
        lambda data: pq.ParquetFile(io.BytesIO(data)).read(),
    ),
    "feather": _Codec(
        lambda table, _: encode_feather(table),
        lambda data: pa.ipc.open_file(data).read_all(),
    ),
    "json": _Codec(encode_typed_json, decode_typed_json),
}


def get_typed_codec(name: str) -> _Codec:
    """Return the codec for a format that supports both strings and numbers, or raise ``ValueError``."""
    if name not in TYPED_FORMATS:
        raise ValueError(
            f"Unknown format {name!r}; choose from {', '.join(TYPED_FORMATS)}"
        )
    return TYPED_FORMATS[name]


def _build_typed_table(column_specs: list[dict], records: pa.ListArray) -> pa.Table:
    def cast_column(position: int, type_name: str) -> pa.Array:
        values = pc.list_element(records, position)
        values = pc.if_else(pc.equal(values, ""), None, values)
        return (values if type_name == "string" else pc.ascii_ltrim(values, "+")).cast(
            _TYPES[type_name]
        )

    return pa.table(
        {
            spec["column_name"]: cast_column(spec["column_no"], spec["inferred_type"])
            for spec in column_specs
        }
    )


class TypedFiles(NamedTuple):
    """Materialized CSV parts with inferred types, and rejections as ``file_path``, ``line_no`` and ``problem``."""

    parts: DataFrame
    rejected: DataFrame

    @classmethod
    def infer(
        cls, lines_df: DataFrame, separator: str, cells_per_part: int = CELLS_PER_PART
    ) -> "TypedFiles":
        """Infer each file's column types from all of its lines, using ``infer_types``.

        Files with a missing header or an empty or duplicate column name are rejected, as are lines with the
        wrong number of fields. Empty fields become null; strings, including timestamps, are left unchanged.
        """
        header_expr = "transform(header, name -> make_valid_utf8(name)) AS header"
        checked_df = lines_df.selectExpr(
            "file_path", header_expr, "line_no", "make_valid_utf8(line) AS line"
        ).selectExpr(
            "*",
            f"{fields('line', separator)} AS fields",
            f"{header_problem('header')} AS file_problem",
        )
        checked_df = checked_df.filter("file_problem IS NULL OR line_no = 0")
        checked_df = materialize(
            checked_df.selectExpr(
                "*", f"coalesce(file_problem, {LINE_PROBLEM}) AS problem"
            ),
            "lines",
        )
        valid_df = checked_df.filter("problem IS NULL")
        part_keys = ["file_path", "part_no"]
        file_types = infer_types(
            valid_df.drop("fields"), separator, in_64_bits=True
        ).groupBy("file_path")
        file_types = file_types.agg(
            *columns(
                own="sort_array(collect_list(struct(column_no, column_name, inferred_type)))"
            )
        )
        chunked_df = valid_df.selectExpr(
            "*",
            f"line_no DIV greatest({cells_per_part} DIV size(header), 2) AS part_no",
        )
        part_metadata_df = (
            chunked_df.groupBy(*part_keys)
            .agg(*columns(n_rows="count_if(line_no > 0)"))
            .selectExpr(
                "*",
                "sum(n_rows) OVER (PARTITION BY file_path ORDER BY part_no) - n_rows AS first_row",
            )
            .join(file_types, "file_path")
        )
        records_expr = "sort_array(collect_list(if(line_no > 0, struct(line_no, fields), NULL))).fields"
        parts_df = (
            chunked_df.groupBy(*part_keys)
            .agg(*columns(records=records_expr))
            .join(part_metadata_df, part_keys)
        )
        rejected_df = checked_df.selectExpr(
            "file_path", "nullif(line_no, 0) AS line_no", "problem"
        )
        return cls(
            materialize(parts_df, "typed-parts"),
            rejected_df.filter("problem IS NOT NULL"),
        )

    def union(self, other: "TypedFiles") -> "TypedFiles":
        """Combine these files with others, such as files that use a different separator."""
        return TypedFiles(
            self.parts.union(other.parts), self.rejected.union(other.rejected)
        )

    def write(self, format_name: str, folder: str) -> None:
        """Publish the files as a new version of ``folder``. Slashes in file names are escaped as %2F."""
        encode = get_typed_codec(format_name).encode
        spark = self.parts.sparkSession

        def write_version(path: str) -> None:
            with task_output(spark, path) as output, few_files_at_once(spark):

                def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
                    file_writer = output.open()
                    for batch in batches:
                        for part, records in zip(
                            batch.drop_columns("records").to_pylist(), batch["records"]
                        ):
                            content = encode(
                                _build_typed_table(part["own"], records.values),
                                part["first_row"],
                            )
                            stem = (
                                part["file_path"]
                                .replace("%", "%25")
                                .replace("/", "%2F")
                            )
                            file_writer.write(
                                f"{stem}.{part['part_no']:06d}.{format_name}", content
                            )

                for_each_partition(repartition_small_scan(self.parts), write_partition)

        publish(spark, folder, write_version)


def read_typed_columns(spark: SparkSession, folder: str, format_name: str) -> DataFrame:
    """Read the output of ``TypedFiles.write`` as one row per source ``file_path``, ``part_no`` and column.

    A column's values are in ``integers``, ``doubles`` or ``strings``, depending on its ``column_type``.
    """
    decode = get_typed_codec(format_name).decode
    output_schema = arrow_schema(_COLUMN_SCHEMA)
    type_names = {arrow_type: name for name, arrow_type in _TYPES.items()}

    def decode_columns(payload: bytes) -> pa.Table:
        table = decode(payload)
        col_types = [type_names[arrow_type] for arrow_type in table.schema.types]
        list_arrays = []
        for type_name, element_type in _TYPES.items():
            matching_cols = [
                col
                for col, col_type in zip(table.columns, col_types, strict=True)
                if col_type == type_name
            ]
            values = pa.chunked_array(
                [chunk for col in matching_cols for chunk in col.chunks], element_type
            ).combine_chunks()
            offsets = list(
                accumulate(
                    (len(table) * (col_type == type_name) for col_type in col_types),
                    initial=0,
                )
            )
            list_arrays.append(
                pa.ListArray.from_arrays(
                    offsets,
                    values,
                    mask=pa.array([col_type != type_name for col_type in col_types]),
                )
            )
        return pa.table(
            [range(len(col_types)), table.column_names, col_types, *list_arrays],
            schema=output_schema,
        )

    path = get_current_version_path(spark, folder)
    files_df = list_by_suffix(spark, path, f".{format_name}")
    stem_expr = f"regexp_replace(file_path, {literal(r'[.][0-9]+[.][a-z]+\z')}, '')"
    return decode_files(
        files_df, decode_columns, _COLUMN_SCHEMA, strict=True, folder=path
    ).rows.selectExpr(
        f"replace(replace({stem_expr}, '%2F', '/'), '%25', '%') AS file_path",
        "bigint(split_part(file_path, '.', -2)) AS part_no",
        *output_schema.names,
    )
