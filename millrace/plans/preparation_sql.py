"""DuckDB reference queries for the ``preparation`` plans that involve no randomness."""

from millrace import wine


def split_name(row_no: str, n_rows: str) -> str:
    """Build a SQL expression that assigns a row to a split by its position."""
    return f"""CASE WHEN {row_no} < 11 * {n_rows} // 15 THEN 'train'
        WHEN {row_no} < 13 * {n_rows} // 15 THEN 'validation' ELSE 'test' END"""


def positional_split_sql(table: str, key: str) -> str:
    """Build a query that adds ``row_no`` and ``split_name`` to ``table``, numbering rows in ``key`` order."""
    return f"""SELECT *, {split_name("row_no", "count(*) OVER ()")} AS split_name
        FROM (SELECT *, row_number() OVER (ORDER BY {key}) - 1 AS row_no FROM {table})"""


def _z_score(name: str) -> str:
    over_train = (
        f"(if(split_name = 'train' AND isfinite({name}), {name}, NULL)) OVER ()"
    )
    stddev = f"if(min{over_train} = max{over_train}, 1, stddev_pop{over_train})"
    return (
        f"(if(isfinite({name}), {name}, NULL) - avg{over_train}) / {stddev} AS {name}"
    )


WINE_FEATURES_AND_LABEL = f"""
SELECT sample_id, [{", ".join(f"coalesce({name}, 'nan')" for name in wine.FEATURES)}] AS features, quality AS class_id
FROM wine_samples"""

PRESS_ROW_INDEX = """
SELECT DISTINCT reading_id, dense_rank() OVER (ORDER BY reading_id) - 1 AS row_no, row_no::VARCHAR AS doc_key
FROM press_readings"""

WINE_POSITIONAL_SPLIT = f"SELECT sample_id, row_no, split_name FROM ({positional_split_sql('wine_samples', 'sample_id')})"

WINE_STANDARD_SCALE = f"""
SELECT sample_id, split_name, {", ".join(map(_z_score, wine.FEATURES))}
FROM ({positional_split_sql("wine_samples", "sample_id")})"""
