"""Data quality checks to run before training. With ``strict``, a failed check raises ``CheckFailed``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace import press, wine
from millrace.operators import validation
from millrace.operators.ordering import order_by_key
from millrace.operators.sampling import SPLIT_WEIGHTS, positional_split
from millrace.plans.ingest import stored_files
from millrace.runtime import materialize, new_scratch_path
from millrace.sources.delimited import file_lines
from millrace.sources.store import save_table
from millrace.sources.tables import read_table


def check_wine_files(lines: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Validate the lines of the wine lab files and write the report to ``folder``, even if a check fails."""
    report = save_table(
        validation.file_checks(
            lines, wine.SEPARATOR, wine.HEADER, numeric=wine.HEADER[:-1]
        ),
        folder,
    )
    return validation.require(report) if strict else report


def check_table(
    table: DataFrame,
    key_col: str,
    expected_types: Mapping[str, str],
    strict: bool = False,
) -> DataFrame:
    """Check the position, type and per-split missing values of every column except the unique ``key_col``."""
    values = table.drop(key_col)
    split_rows = positional_split(
        order_by_key(validation.encode_null_bitmask(table, values.columns), key_col)
    )
    report = (
        validation.not_null_checks(split_rows, values.columns, list(SPLIT_WEIGHTS))
        .join(validation.schema_checks(values, expected_types), "column_name", "right")
        .selectExpr(
            "* EXCEPT (success)", "success AND is_of_type AND is_in_place AS success"
        )
    )
    return validation.require(report) if strict else report


def wine_table_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the typed wine table has the expected schema and no missing values in any positional split."""
    return check_table(
        read_table(spark, data_dir, "wine_samples", as_stored=True),
        wine.KEY,
        wine.VALUE_TYPES,
        strict,
    )


def wine_data_checks_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the validation report for the stored wine lab files."""
    lines = file_lines(stored_files(spark, data_dir, "wine", ".csv"), wine.SEPARATOR)
    return check_wine_files(lines, new_scratch_path(spark, "wine-checks"), strict)


def press_not_null_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count missing values per column in each positional split of the deduplicated readings."""
    null_bitmasks = validation.encode_null_bitmask(
        read_table(spark, data_dir, "press_readings"), press.VALUES
    )
    split_rows = positional_split(
        order_by_key(materialize(null_bitmasks.distinct(), "gaps"), "reading_id")
    )
    report = validation.not_null_checks(split_rows, press.VALUES, list(SPLIT_WEIGHTS))
    return validation.require(report) if strict else report


def press_step_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each press has readings at six-hour intervals."""
    readings = (
        read_table(spark, data_dir, "press_readings")
        .select("reading_id", "press_id", "reading_ts")
        .distinct()
    )
    return validation.time_step_checks(
        readings, "press_id", "reading_ts", press.STEP_HOURS
    )


def pair_split_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each split of the sentence pairs is non-empty and fully labelled."""
    pairs = read_table(spark, data_dir, "sentence_pairs")
    report = validation.split_checks(pairs, "pair_label IN (0, 1)", list(SPLIT_WEIGHTS))
    return validation.require(report) if strict else report
