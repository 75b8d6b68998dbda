"""DuckDB SQL reference queries for ``conversion``, computed from the source tables without a round trip."""

from millrace import press
from millrace.plans.ingest_sql import NUMBER_PATTERN, csv_lines_cte


def _null_unless(predicate: str) -> str:
    return ", ".join(
        f"if({predicate}({name}), {name}, NULL) AS {name}"
        for name in press.DOUBLE_MEASURES
    )


_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
        min({name}) AS min_value, max({name}) AS max_value, fsum({name}) AS total FROM finite"""
    for name in press.DOUBLE_MEASURES
)

FORMAT_CONVERSION = f"""
WITH finite AS (SELECT {_null_unless("isfinite")} FROM press_readings)
SELECT unnest(['csv', 'parquet', 'feather', 'npy', 'json']) AS format_name, * FROM ({_PROFILES})"""

ANNOTATED_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({_null_unless("NOT isnan")}, nullif(context, '') AS context) FROM reviewed_readings"""

JSON_LINES_ROUND_TRIP = (
    f"SELECT * REPLACE ({_null_unless('isfinite')}) FROM press_readings"
)

FEATHER_ROUND_TRIP = "SELECT * FROM press_readings"

TYPED_CSV_CONVERSION = rf"""
WITH {csv_lines_cte("press", ",")}, {csv_lines_cte("wine", ";")},
names AS (
    SELECT file_path, unnest(range(len(header)))::INT AS column_no, unnest(header) AS column_name
    FROM (FROM press_files UNION ALL FROM wine_files)
    WHERE len(list_distinct(header)) = len(header) AND NOT list_contains(header, '')),
cells AS (
    SELECT file_path, unnest(range(len(fields)))::INT AS column_no, unnest(fields) AS field
    FROM (FROM press_lines UNION ALL FROM wine_lines) WHERE len(fields) = len(header)),
profiles AS (
    SELECT file_path, column_no, column_name,
        CASE WHEN count(field) = 0 OR bool_or(field != '' AND NOT regexp_full_match(field, '{NUMBER_PATTERN}')) THEN 'string'
            WHEN bool_and(regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'integer'
            ELSE 'double' END AS column_type,
        count(field) AS n_rows, count(*) FILTER (field = '') AS n_missing,
        if(column_type = 'string', NULL, fsum(try_cast(field AS DOUBLE))) AS total,
        if(column_type = 'string', min(nullif(field, '')), NULL) AS min_text,
        if(column_type = 'string', max(nullif(field, '')), NULL) AS max_text
    FROM names LEFT JOIN cells USING (file_path, column_no) GROUP BY file_path, column_no, column_name)
SELECT unnest(['parquet', 'feather', 'json']) AS target_format, * FROM profiles"""

SINGLE_FILE_EXCHANGE = f"""
WITH matrix AS (
    SELECT row_number() OVER (ORDER BY reading_id) - 1 AS row_no, {", ".join(press.DOUBLE_MEASURES)}
    FROM press_readings)
SELECT 'feather' AS file_kind, * FROM matrix
UNION ALL SELECT unnest(['npy_by_row', 'npy_by_column']), row_no,
    {", ".join(f"coalesce({name}, 'NaN')" for name in press.DOUBLE_MEASURES)} FROM matrix"""
