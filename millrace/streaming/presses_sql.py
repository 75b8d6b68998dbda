"""DuckDB SQL equivalents of the final results of the ``presses`` streaming jobs."""

from millrace.plans.annotation_sql import (
    LABEL_COMPARISON_CTE,
    PRESS_FAULT_LABELS,
    RULE_LABELS,
)
from millrace.plans.ingest_sql import PRESS_ROWS_CTE

STREAM_PRESS_LABELS = (
    f"SELECT DISTINCT * EXCLUDE (n_labels) FROM ({PRESS_FAULT_LABELS})"
)

STREAM_FAULT_WINDOWS = f"""
SELECT time_bucket(INTERVAL 6 HOURS, reading_ts) AS window_start, fault_label, count(DISTINCT reading_id) AS n_readings
FROM (SELECT *, unnest({RULE_LABELS}) AS fault_label FROM press_readings WHERE reading_ts IS NOT NULL) GROUP BY ALL"""

STREAM_PRESS_CSV_FILES = f"""
WITH {PRESS_ROWS_CTE}
SELECT file_path, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad,
    count(*) FILTER (good AND len({RULE_LABELS}) > 0) AS n_labelled
FROM press_rows GROUP BY file_path"""

STREAM_ANNOTATION_AUDIT = f"""
WITH {LABEL_COMPARISON_CTE}
SELECT press_id, count(*) FILTER (expected = found) AS n_correct, count(*) FILTER (expected != found) AS n_incorrect
FROM compared GROUP BY press_id"""
