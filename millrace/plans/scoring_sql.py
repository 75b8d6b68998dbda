"""DuckDB SQL reference queries for the predictions in ``scoring``."""

from millrace import wine
from millrace.plans.runs_sql import report

MAJORITY_INFERENCE = """
SELECT sample_id, (
    SELECT quality FROM wine_samples WHERE quality IS NOT NULL GROUP BY quality ORDER BY count(*) DESC, quality LIMIT 1
) AS prediction FROM wine_samples"""

SAVED_FOREST_SCORE = f"""
WITH RECURSIVE
tree_nodes AS (
    SELECT tree_id, node_no, unnest(node),
        scaler_mean[node.feature_no + 1] AS mean, scaler_scale[node.feature_no + 1] AS scale
    FROM (SELECT *, unnest(range(len(nodes)))::INT AS node_no, unnest(nodes) AS node FROM forest_trees)),
complete AS (
    SELECT sample_id, [{", ".join(wine.FEATURES)}] AS features FROM wine_samples
    WHERE {" AND ".join(f"isfinite({name})" for name in wine.FEATURES)}),
walk AS (
    SELECT sample_id, features, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node_no FROM complete
    UNION ALL
    SELECT sample_id, features, tree_id, if((features[feature_no + 1] - mean) / scale <= threshold, left_no, right_no)
    FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE left_no IS NOT NULL),
votes AS (
    SELECT sample_id, unnest(range(3, 9)) AS class, unnest(class_counts) / list_sum(class_counts) AS share
    FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE left_no IS NULL),
winners AS (
    SELECT sample_id, class AS prediction, favg(share) AS probability FROM votes GROUP BY sample_id, class
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY round(probability, 12) DESC, class) = 1)
SELECT sample_id, prediction, probability FROM wine_samples LEFT JOIN winners USING (sample_id)"""

_OUTCOMES = f"""
SELECT 0 AS run_id, quality AS truth, prediction AS guess
FROM ({SAVED_FOREST_SCORE}) JOIN wine_samples USING (sample_id)
WHERE truth IS NOT NULL AND guess IS NOT NULL"""

SAVED_FOREST_REPORT = f"SELECT * EXCLUDE (run_id) FROM ({report(_OUTCOMES)})"
