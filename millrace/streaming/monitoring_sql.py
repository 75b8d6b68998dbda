"""DuckDB SQL equivalents of the final results of the ``monitoring`` streaming jobs."""

from millrace.plans.chat_sql import NORMALISED_RESPONSE
from millrace.plans.runs_sql import BEST_EPOCH
from millrace.plans.scoring_sql import SAVED_FOREST_SCORE

STREAM_WINE_SCORING = f"SELECT sample_id, prediction FROM ({SAVED_FOREST_SCORE}) WHERE prediction IS NOT NULL"

STREAM_EARLY_STOPPING = BEST_EPOCH

STREAM_RESPONSES_DIFFER = f"""
SELECT case_id, check_kind, count(*) AS n_calls, count(DISTINCT {NORMALISED_RESPONSE}) AS n_distinct,
    n_calls > 1 AND n_calls = n_distinct AS success
FROM chat_calls WHERE check_kind IN ('directional', 'context', 'style') GROUP BY case_id, check_kind"""
