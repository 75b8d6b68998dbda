"""DuckDB SQL reference queries for ``data_checks``."""

from millrace import press, wine
from millrace.plans.ingest_sql import NUMBER_PATTERN, csv_lines_cte
from millrace.plans.preparation_sql import positional_split_sql, split_name

_SPLITS = "unnest(['train', 'validation', 'test']) AS split_name"

WINE_DATA_CHECKS = f"""
WITH {csv_lines_cte("wine", ";")},
slices AS (SELECT file_path, header = {list(wine.HEADER)} AS columns_in_order, {_SPLITS} FROM wine_files),
findings AS (
    SELECT file_path, {split_name("row_no", "n_lines")} AS split_name, len(fields) = len(header) AS whole,
        len(list_filter(fields, lambda field: field = '')) AS gaps,
        len(list_filter(list_zip(header, fields), lambda cell: cell[1] IN {list(wine.HEADER[:-1])}
            AND NOT regexp_full_match(cell[2], '({NUMBER_PATTERN})?'))) AS words
    FROM wine_lines)
SELECT file_path, split_name, count(whole) AS n_rows, count(*) FILTER (NOT whole) AS n_ragged,
    coalesce(sum(gaps) FILTER (whole), 0)::BIGINT AS n_missing,
    coalesce(sum(words) FILTER (whole), 0)::BIGINT AS n_not_numeric,
    columns_in_order, columns_in_order AND n_ragged = 0 AND n_missing = 0 AND n_not_numeric = 0 AS success
FROM slices LEFT JOIN findings USING (file_path, split_name) GROUP BY file_path, split_name, columns_in_order"""


def _null_counts_sql(table: str, key_col: str, column_names: list[str]) -> str:
    null_count_exprs = ", ".join(
        f"count({key_col}) FILTER ({name} IS NULL OR {name}::VARCHAR LIKE '%nan')"
        for name in column_names
    )
    return f"""
    SELECT split_name, unnest({column_names}) AS column_name, n_rows, unnest(missing) AS n_missing FROM (
        SELECT split_name, count({key_col}) AS n_rows, [{null_count_exprs}] AS missing
        FROM (SELECT {_SPLITS}) LEFT JOIN ({positional_split_sql(table, key_col)}) USING (split_name) GROUP BY split_name)"""


PRESS_NOT_NULL_CHECKS = f"""
SELECT *, n_missing = 0 AS success
FROM ({_null_counts_sql("(SELECT DISTINCT * FROM press_readings)", "reading_id", list(press.VALUES))})"""

WINE_TABLE_CHECKS = f"""
WITH layout AS (
    SELECT column_name, lower(column_type) AS found_type, row_number() OVER () AS place
    FROM (DESCRIBE SELECT * EXCLUDE (sample_id) FROM wine_samples))
SELECT column_name, split_name, n_rows, n_missing, found_type,
    found_type = if(column_name = 'quality', 'bigint', 'double') AS is_of_type,
    {list(wine.VALUE_TYPES)}[place] = column_name AS is_in_place,
    n_missing = 0 AND is_of_type AND is_in_place AS success
FROM ({_null_counts_sql("wine_samples", "sample_id", list(wine.VALUE_TYPES))}) JOIN layout USING (column_name)"""

PRESS_STEP_CHECK = """
WITH times AS (
    SELECT press_id, count(DISTINCT reading_id) AS n,
        epoch_us(reading_ts) - lag(epoch_us(reading_ts)) OVER (PARTITION BY press_id ORDER BY reading_ts) AS step
    FROM press_readings WHERE press_id IS NOT NULL AND reading_ts IS NOT NULL GROUP BY press_id, reading_ts)
SELECT press_id, sum(n)::BIGINT AS n_readings, count(*) AS n_times,
    count(*) FILTER (step = 21600000000) AS n_regular, count(*) FILTER (step < 21600000000) AS n_short,
    count(*) FILTER (step > 21600000000) AS n_long, max(step) // 1000000 AS longest_seconds,
    n_regular = n_readings - 1 AS success
FROM times GROUP BY press_id"""

PAIR_SPLIT_CHECKS = f"""
SELECT split_name, count(pair_id) AS n_rows, count(*) FILTER (pair_label IN (0, 1)) AS n_labels,
    n_rows > 0 AND n_rows = n_labels AS success
FROM (SELECT {_SPLITS}) FULL JOIN sentence_pairs USING (split_name) GROUP BY split_name"""
