"""Data quality checks. Each returns a report with a ``success`` column; use ``require`` to raise on failure."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import epoch_micros
from millrace.functions.sql import columns, literal, quoted, rows
from millrace.functions.text import TYPE_PATTERNS, matches
from millrace.operators.sampling import SPLIT_WEIGHTS, split_at_position
from millrace.runtime import create_small_dataframe
from millrace.sources.delimited import fields

_BITS_PER_WORD = 63
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


class CheckFailed(Exception):
    """Raised when data or a model fails a required check."""


def require(report_df: DataFrame, condition: str = "success") -> DataFrame:
    """Return ``report_df`` if every row satisfies ``condition``; otherwise raise with up to five failing rows."""
    failures = report_df.filter(f"({condition}) IS NOT TRUE").take(5)
    if failures:
        raise CheckFailed(
            f"{condition!r} does not hold for: {'; '.join(str(row.asDict()) for row in failures)}"
        )
    return report_df


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has all the required columns; otherwise raise ``CheckFailed``."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise CheckFailed(
            f"The table has no column {', '.join(map(repr, missing_cols))}"
        )
    return df


def schema_checks(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Compare the schema of ``df`` with ``expected_types``, which also defines the column order.

    Returns one row per expected or actual column, with ``found_type``, ``is_of_type`` and ``is_in_place``.
    """
    actual_types = dict(df.dtypes)
    matching_positions = set(enumerate(expected_types)) & set(enumerate(df.columns))
    aligned_cols = {name for _, name in matching_positions}
    results = [
        (
            name,
            actual_types.get(name),
            actual_types.get(name) == expected_types.get(name),
            name in aligned_cols,
        )
        for name in expected_types | actual_types
    ]
    schema = (
        "column_name string, found_type string, is_of_type boolean, is_in_place boolean"
    )
    return create_small_dataframe(df.sparkSession, results, schema)


def _pad_expected_splits(df: DataFrame, expected_splits: Iterable[str]) -> DataFrame:
    """Flag input rows with ``_is_row`` and add a placeholder per expected split, so empty splits are reported."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({literal(expected_splits)}) AS split_name"
    )
    return df.selectExpr("*", "TRUE AS _is_row").unionByName(
        placeholders_df, allowMissingColumns=True
    )


def split_checks(
    df: DataFrame, has_label: str, expected_splits: Iterable[str]
) -> DataFrame:
    """Check that every expected or observed split is non-empty and all its rows satisfy ``has_label``."""
    return (
        _pad_expected_splits(
            df.selectExpr("split_name", f"{has_label} AS _has_label"), expected_splits
        )
        .groupBy("split_name")
        .agg(*columns(n_rows="count(_is_row)", n_labels="count_if(_has_label)"))
        .selectExpr("*", "n_rows > 0 AND n_rows = n_labels AS success")
    )


def encode_null_bitmask(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace the given columns with a bitmask for null checks: one bit per column, set for null or NaN."""
    dtypes = dict(df.dtypes)

    def null_bit_expr(position: int, name: str) -> str:
        is_nan = (
            f"isnan({quoted(name)})" if dtypes[name] in ("double", "float") else "FALSE"
        )
        return f"if({quoted(name)} IS NULL OR {is_nan}, {1 << position}L, 0L)"

    mask_exprs = (
        " + ".join(starmap(null_bit_expr, enumerate(group)))
        for group in batched(column_names, _BITS_PER_WORD)
    )
    return df.selectExpr(
        "*", *(f"{mask} AS _missing{i}" for i, mask in enumerate(mask_exprs))
    ).drop(*column_names)


def not_null_checks(
    bitmask_df: DataFrame, column_names: Sequence[str], expected_splits: Iterable[str]
) -> DataFrame:
    """Check the output of ``encode_null_bitmask`` for missing values per split and column, in one pass."""
    per_column_expr = rows(
        {
            "column_name": literal(name),
            "n_rows": "count(_is_row)",
            "n_missing": f"count_if(getbit(_missing{i // _BITS_PER_WORD}, {i % _BITS_PER_WORD}) = 1)",
        }
        for i, name in enumerate(column_names)
    )
    counts_df = (
        _pad_expected_splits(bitmask_df, expected_splits)
        .groupBy("split_name")
        .agg(F.expr(per_column_expr))
    )
    return counts_df.selectExpr("*", "n_missing = 0 AS success")


def file_checks(
    lines_df: DataFrame,
    separator: str,
    expected_header: Sequence[str],
    numeric: Sequence[str],
    weights: Mapping[str, int] = SPLIT_WEIGHTS,
) -> DataFrame:
    """Check column order, field counts, missing values and numeric formats per raw file and positional split.

    ``lines_df`` has one row per line. Each file is parsed using its own header, so an out-of-order
    column is still validated by name.
    """
    is_non_numeric = f"field != '' AND NOT {matches('field', TYPE_PATTERNS['double'])}"
    invalid_fields = f"filter(fields, (field, at) -> {is_non_numeric} AND array_contains({literal(numeric)}, header[at]))"
    row_split = f"array({split_at_position('line_no - 1', 'n_lines', weights)})"
    is_well_formed = "line_no > 0 AND size(fields) = size(header)"
    line_checks_df = lines_df.selectExpr(
        "*", f"{fields('line', separator)} AS fields"
    ).selectExpr(
        "file_path",
        f"if(line_no = 0, {literal(list(weights))}, {row_split}) AS splits",
        "line_no > 0 AS is_data",
        f"{is_well_formed} AS is_whole",
        f"if({is_well_formed}, size(fields) - size(array_remove(fields, '')), 0) AS n_missing",
        f"if({is_well_formed}, size({invalid_fields}), 0) AS n_not_numeric",
        f"line_no = 0 AND header = {literal(expected_header)} AS has_expected_header",
    )
    return (
        line_checks_df.selectExpr("*", "explode(splits) AS split_name")
        .groupBy("file_path", "split_name")
        .agg(
            *columns(
                n_rows="count_if(is_data)",
                n_ragged="count_if(is_data AND NOT is_whole)",
                n_missing="sum(n_missing)",
                n_not_numeric="sum(n_not_numeric)",
                columns_in_order="bool_or(has_expected_header)",
            )
        )
        .selectExpr(
            "*",
            "columns_in_order AND n_ragged + n_missing + n_not_numeric = 0 AS success",
        )
    )


def time_step_checks(
    readings_df: DataFrame, series_col: str, time_col: str, step_hours: int
) -> DataFrame:
    """Check that the timestamps in each series are unique and exactly ``step_hours`` apart.

    Intervals are computed within each day of a series and then across day boundaries, so the sort
    for a heavily skewed series is spread over many tasks.
    """
    step_micros = step_hours * _MICROS_PER_HOUR

    def build_gap_counts(include_subtotals: bool) -> dict[str, str]:
        operators = {"n_regular": "=", "n_short": "<", "n_long": ">"}
        counts = {
            name: f"count_if(gap {op} {step_micros})" for name, op in operators.items()
        }
        return (
            {name: f"{count} + sum({name})" for name, count in counts.items()}
            if include_subtotals
            else counts
        )

    timestamps_df = (
        readings_df.filter(
            f"{quoted(series_col)} IS NOT NULL AND {quoted(time_col)} IS NOT NULL"
        )
        .groupBy(*columns(series=quoted(series_col), at=epoch_micros(quoted(time_col))))
        .count()
        .selectExpr("*", f"at div {24 * _MICROS_PER_HOUR} AS day")
        .selectExpr(
            "*", "at - lag(at) OVER (PARTITION BY series, day ORDER BY at) AS gap"
        )
    )
    daily_df = (
        timestamps_df.groupBy("series", "day")
        .agg(
            *columns(
                n_readings="sum(count)",
                n_times="count(*)",
                **build_gap_counts(include_subtotals=False),
            ),
            *columns(longest="max(gap)", first_at="min(at)", last_at="max(at)"),
        )
        .selectExpr(
            "*",
            "first_at - lag(last_at) OVER (PARTITION BY series ORDER BY day) AS gap",
        )
    )
    return (
        daily_df.groupBy(*columns(**{series_col: "series"}))
        .agg(
            *columns(
                n_readings="sum(n_readings)",
                n_times="sum(n_times)",
                **build_gap_counts(include_subtotals=True),
            ),
            *columns(
                longest_seconds=f"max(greatest(longest, gap)) div {_MICROS_PER_SECOND}"
            ),
        )
        .selectExpr("*", "n_readings = n_times AND n_short + n_long = 0 AS success")
    )
