"""DuckDB SQL reference queries for ``runs``."""


def report(predictions_sql: str) -> str:
    """Build SQL for a classification report per ``run_id`` from a query with ``truth`` and ``guess`` columns."""
    return f"""
    WITH outcomes AS ({predictions_sql}),
    classes AS (SELECT DISTINCT run_id, unnest([truth, guess]) AS class FROM outcomes),
    counts AS (
        SELECT run_id, class, count(*) FILTER (truth = class AND guess = class) AS hits,
            count(*) FILTER (guess = class) AS guesses, count(*) FILTER (truth = class) AS support
        FROM classes JOIN outcomes USING (run_id) GROUP BY ALL),
    scores AS (
        SELECT *, if(hits = 0, 0, hits / guesses) AS p, if(hits = 0, 0, hits / support) AS r,
            if(hits = 0, 0, 2 * p * r / (p + r)) AS f
        FROM counts)
    SELECT run_id, class::VARCHAR AS row_name, p AS precision_score, r AS recall, f AS f1, support FROM scores
    UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY run_id
    UNION ALL SELECT run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support)::BIGINT FROM scores GROUP BY run_id
    UNION ALL SELECT run_id, 'accuracy', NULL, NULL, avg((truth = guess)::INT), count(*)
    FROM outcomes GROUP BY run_id"""


def _latest_predictions_sql(task_name: str) -> str:
    return f"""
    SELECT *, count(DISTINCT prediction_id) OVER (PARTITION BY run_id, example_no) AS n_versions
    FROM prediction_log WHERE task_name = '{task_name}'
    QUALIFY row_number() OVER (PARTITION BY run_id, example_no ORDER BY prediction_id DESC) = 1"""


_STEPS = """
    SELECT * REPLACE (if(isfinite(batch_seconds), batch_seconds, NULL) AS batch_seconds) FROM training_log
    QUALIFY row_number() OVER (PARTITION BY run_id, phase, epoch_no, step_no ORDER BY log_id DESC) = 1"""

RUN_ACCURACY_GATE = f"""
SELECT run_id, count(*) AS n_examples, count(true_class) AS n_labelled,
    count(*) FILTER (true_class = predicted_class) / nullif(n_labelled, 0) AS accuracy,
    max(n_versions) = 1 AND count(predicted_class) = count(*) AS one_per_example,
    (accuracy > 0.5) IS TRUE AS above_50, (accuracy > 0.6) IS TRUE AS above_60
FROM ({_latest_predictions_sql("wine")}) GROUP BY run_id"""

RUN_CLASSIFICATION_REPORT = report(f"""
SELECT run_id, true_class AS truth, predicted_class AS guess FROM ({_latest_predictions_sql("wine")})
WHERE truth IS NOT NULL AND guess IS NOT NULL""")

RUN_LOGIT_METRICS = f"""
WITH guesses AS (
    SELECT run_id, true_class,
        if(true_class IN (0, 1) AND len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]),
            (logits[2] > logits[1])::INT, NULL) AS guess
    FROM ({_latest_predictions_sql("pair")}))
SELECT run_id, count(guess) AS n_scored, count(*) - count(guess) AS n_skipped,
    avg((guess = true_class)::INT) AS accuracy,
    2 * sum(guess * true_class) / greatest(sum(guess + true_class), 1) AS f1
FROM guesses GROUP BY run_id"""

RUN_LEADERBOARD = f"""
WITH training AS (
    SELECT run_id, min(loss) FILTER (phase = 'eval' AND isfinite(loss)) AS min_eval_loss,
        sum(batch_seconds) FILTER (phase = 'train') AS train_seconds
    FROM ({_STEPS}) GROUP BY run_id)
SELECT run_id, n_scored, accuracy, rank() OVER (ORDER BY accuracy DESC) AS rank_no, min_eval_loss, train_seconds
FROM ({RUN_LOGIT_METRICS}) LEFT JOIN training USING (run_id) WHERE n_scored > 0"""

EPOCH_METRICS = f"""
WITH batches AS (
    SELECT *, sum(batch_seconds) OVER run AS run_seconds, avg(batch_seconds) OVER run AS mean_batch_seconds
    FROM ({_STEPS}) WHERE phase = 'train' WINDOW run AS (PARTITION BY run_id))
SELECT run_id, epoch_no, count(*) AS n_batches,
    100 * sum(n_correct + 0 * n_samples) / nullif(sum(n_samples + 0 * n_correct), 0) AS accuracy_pct,
    last(if(isnan(loss), NULL, loss) ORDER BY step_no) AS last_loss, sum(batch_seconds) AS epoch_seconds,
    any_value(run_seconds) AS run_seconds, any_value(mean_batch_seconds) AS mean_batch_seconds
FROM batches GROUP BY run_id, epoch_no"""

BEST_EPOCH = """
WITH epochs AS (
    SELECT run_id, epoch_no, if(isfinite(loss), loss, 'inf') AS loss FROM training_log WHERE phase = 'eval'
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no ORDER BY log_id DESC) = 1),
judged AS (
    SELECT *, loss < coalesce(min(loss) OVER (
        PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM epochs),
waited AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY epoch_no ROWS 2 PRECEDING) AS idle
    FROM judged),
stopped AS (SELECT *, min(epoch_no) FILTER (idle = 3) OVER (PARTITION BY run_id) AS stop_epoch FROM waited)
SELECT run_id, stop_epoch, max(epoch_no) FILTER (improves) AS best_epoch, min(loss) FILTER (improves) AS best_loss
FROM stopped WHERE epoch_no <= stop_epoch OR stop_epoch IS NULL GROUP BY ALL"""
