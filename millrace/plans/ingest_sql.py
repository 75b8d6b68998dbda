"""DuckDB reference queries for the ``ingest`` plans."""

from millrace import press, wine

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TYPE_PATTERNS = {
    "double": NUMBER_PATTERN,
    "bigint": r"[+-]?\d+",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
}


def csv_lines_cte(folder: str, separator: str) -> str:
    """Build two CTEs: ``FOLDER_files`` with each file's header, and ``FOLDER_lines`` with each line's fields."""
    return rf"""
    {folder}_files AS (
        SELECT file_path, list_transform(
            list_filter(regexp_split_to_array(decode(payload), '\r?\n'), lambda line: line != ''),
            lambda line: list_transform(
                regexp_extract_all('{separator}' || line, '{separator}("(?:[^"]|"")*"|[^{separator}]*)', 1),
                lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))) AS records,
            coalesce(records[1], []) AS header
        FROM stored_files WHERE regexp_full_match(file_path, '{folder}/[^/]*\.csv')),
    {folder}_lines AS (
        SELECT file_path, header, len(records) - 1 AS n_lines,
            unnest(range(len(records) - 1)) AS row_no, unnest(records[2:]) AS fields
        FROM {folder}_files)"""


def _typed(lines_table: str, types: dict[str, str]) -> str:
    cast_exprs = [
        f"if(regexp_full_match(fields[{index}], '{_TYPE_PATTERNS[dtype]}'),"
        f" try_cast(fields[{index}] AS {dtype.removesuffix('_ntz')}), NULL) AS {name}"
        for index, (name, dtype) in enumerate(types.items(), start=1)
    ]
    type_checks = [
        f"(fields[{index}] = '' OR {name} IS NOT NULL)"
        for index, name in enumerate(types, start=1)
    ]
    return f"SELECT *, {', '.join(cast_exprs)}, len(fields) = {len(types)} AND {' AND '.join(type_checks)} AS good FROM {lines_table}"


PRESS_ROWS_CTE = f"{csv_lines_cte('press', ',')}, press_rows AS ({_typed('press_lines', press.VALUE_TYPES)})"

PRESS_CSV_INGEST = f"""
WITH {PRESS_ROWS_CTE}
SELECT file_path, count(*) FILTER (good) AS n_loaded, count(*) FILTER (NOT good) AS n_quarantined,
    coalesce(sum(len(list_filter(fields, lambda field: field = ''))) FILTER (good), 0)::BIGINT AS n_null_values,
    min(reading_ts) FILTER (good) AS first_ts, max(reading_ts) FILTER (good) AS last_ts
FROM press_files LEFT JOIN press_rows USING (file_path) GROUP BY file_path"""

WINE_CSV_INGEST = f"""
WITH {csv_lines_cte("wine", ";")}
SELECT file_path, {", ".join(wine.VALUE_TYPES)} FROM ({_typed("wine_lines", wine.VALUE_TYPES)})
WHERE good AND header = {list(wine.HEADER)}"""

CSV_TYPE_INFERENCE = rf"""
WITH {csv_lines_cte("press", ",")}, {csv_lines_cte("wine", ";")},
names AS (
    SELECT file_path, unnest(range(len(header)))::INT AS column_no, unnest(header) AS column_name
    FROM (FROM press_files UNION ALL FROM wine_files)),
cells AS (
    SELECT file_path, unnest(range(len(fields)))::INT AS column_no, unnest(fields) AS field
    FROM (FROM press_lines UNION ALL FROM wine_lines) WHERE len(fields) = len(header))
SELECT file_path, column_no, column_name, count(*) FILTER (field = '') AS n_empty,
    CASE WHEN count(field) = 0 OR bool_or(field != '' AND NOT regexp_full_match(field, '{NUMBER_PATTERN}')) THEN 'string'
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'integer' ELSE 'double' END AS inferred_type
FROM names LEFT JOIN cells USING (file_path, column_no) GROUP BY ALL"""

COLUMN_JSON_SCAN = rf"""
WITH documents AS (
    SELECT file_path, try_cast(try_cast(decode(payload) AS JSON) AS MAP(VARCHAR, MAP(BIGINT, DOUBLE))) AS document
    FROM stored_files WHERE regexp_full_match(file_path, 'frames/[^/]*\.json')),
named AS (SELECT file_path, unnest(map_keys(document)) AS name, unnest(map_values(document)) AS cells FROM documents),
cells AS (SELECT file_path, name, unnest(map_keys(cells)) AS row_index, unnest(map_values(cells)) AS value FROM named)
SELECT file_path, row_index, {", ".join(f"max(value) FILTER (name = 'col_{index}') AS col_{index}" for index in range(10))}
FROM cells WHERE regexp_full_match(name, 'col_\d') GROUP BY ALL"""

DATASET_MANIFEST = """
SELECT file_path, octet_length(payload) AS size_bytes, 'md5' AS hash_name, md5(payload) AS content_md5
FROM stored_files"""
