"""Training log summaries. Restarted runs log steps again, so only the latest entry per step is used."""

from pyspark.sql import DataFrame

from millrace.functions.numeric import INFINITY, finite_or_null
from millrace.functions.sql import columns
from millrace.operators.ordering import get_latest_records
from millrace.runtime import materialize

EARLY_STOPPING_PATIENCE = 3


def epoch_summaries(log_df: DataFrame) -> DataFrame:
    """Return each epoch's accuracy (%), last loss and duration, with its run's total time and mean batch time."""
    step_keys = ["run_id", "epoch_no", "step_no"]
    train_df = log_df.filter("phase = 'train'").selectExpr(
        *step_keys,
        "log_id",
        "loss",
        "n_correct",
        "n_samples",
        f"{finite_or_null('batch_seconds')} AS seconds",
    )
    batches_df = get_latest_records(train_df, step_keys, "log_id")
    non_null_filter = "FILTER (WHERE n_correct IS NOT NULL AND n_samples IS NOT NULL)"
    epochs_df = batches_df.groupBy("run_id", "epoch_no").agg(
        *columns(
            n_batches="count(*)",
            accuracy_pct=f"try_divide(100D * sum(n_correct) {non_null_filter}, sum(n_samples) {non_null_filter})",
            last_loss="nanvl(max_by(loss, step_no), NULL)",
            epoch_seconds="sum(seconds)",
            n_timed="count(seconds)",
        )
    )
    epochs_df = materialize(epochs_df, "epochs")
    runs_df = epochs_df.groupBy("run_id").agg(
        *columns(
            run_seconds="sum(epoch_seconds)",
            mean_batch_seconds="try_divide(sum(epoch_seconds), sum(n_timed))",
        )
    )
    return epochs_df.drop("n_timed").join(runs_df, "run_id")


def run_summaries(log_df: DataFrame) -> DataFrame:
    """Return each run's minimum validation loss and total training time."""
    step_keys = ["run_id", "phase", "epoch_no", "step_no"]
    latest_df = get_latest_records(
        log_df.select(*step_keys, "log_id", "loss", "batch_seconds"),
        step_keys,
        "log_id",
    )
    return latest_df.groupBy("run_id").agg(
        *columns(
            min_eval_loss=f"min({finite_or_null('loss')}) FILTER (WHERE phase = 'eval')",
            train_seconds=f"sum({finite_or_null('batch_seconds')}) FILTER (WHERE phase = 'train')",
        )
    )


def filter_evaluations(log_df: DataFrame) -> DataFrame:
    """Return the log entries that report an epoch's validation loss."""
    return log_df.filter("phase = 'eval'").select(
        "run_id", "epoch_no", "log_id", "loss"
    )


def get_latest_evaluations(evaluations_df: DataFrame) -> DataFrame:
    """Return the latest entry per run and epoch from the output of ``filter_evaluations``."""
    return get_latest_records(evaluations_df, ["run_id", "epoch_no"], "log_id")


def _plateau_expr(partition_by: str, patience: int) -> str:
    """Return SQL for a struct of this epoch and the one ``patience`` earlier if the loss has plateaued, else null."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY epoch_no"
    trailing_window = (
        f"OVER ({window_spec} ROWS BETWEEN {patience - 1} PRECEDING AND CURRENT ROW)"
    )
    baseline = f"lag(finite, {patience}) OVER ({window_spec})"
    no_improvement = f"coalesce(({baseline}).loss, {INFINITY}) <= coalesce(min(finite.loss) {trailing_window}, {INFINITY})"
    return f"if(count(*) {trailing_window} = {patience} AND {no_improvement}, struct(epoch_no, {baseline} AS kept), NULL)"


def early_stopping(
    losses_df: DataFrame,
    patience: int = EARLY_STOPPING_PATIENCE,
    epochs_per_block: int = 65_536,
) -> DataFrame:
    """Return each run's best epoch and the epoch where it stops after ``patience`` epochs without improvement.

    ``losses_df`` has one row per ``run_id`` and ``epoch_no``. Until a run stops, its best loss is
    within its last ``patience`` epochs, so it stops at the first epoch where no loss has improved on
    the one ``patience`` epochs earlier. This check needs only a bounded window. It runs within blocks
    of epochs and again across block boundaries, so even very long runs are not sorted by one task.
    """
    if patience < 1:
        raise ValueError("Patience must be at least 1")
    block_window = "OVER (PARTITION BY run_id, block ORDER BY epoch_no)"
    blocks_df = losses_df.selectExpr(
        "run_id",
        "epoch_no",
        f"epoch_no div {epochs_per_block} AS block",
        f"if({finite_or_null('loss')} IS NULL, NULL, struct(loss, epoch_no)) AS finite",
    ).selectExpr(
        "*",
        f"lag(epoch_no, {patience}) {block_window} IS NULL AS opens_block",
        f"lead(epoch_no, {patience}) {block_window} IS NULL AS closes_block",
    )
    within_block_df = blocks_df.selectExpr(
        "run_id",
        "finite",
        f"if(opens_block, NULL, {_plateau_expr('run_id, block', patience)}) AS stall",
    )
    boundary_df = blocks_df.filter("opens_block OR closes_block").selectExpr(
        "run_id",
        "finite",
        f"if(opens_block, {_plateau_expr('run_id', patience)}, NULL) AS stall",
    )
    runs_df = (
        within_block_df.union(boundary_df)
        .groupBy("run_id")
        .agg(
            *columns(
                stop_epoch="min(stall).epoch_no",
                best="if(min(stall) IS NULL, min(finite), min(stall).kept)",
            )
        )
    )
    return runs_df.selectExpr(
        "run_id", "stop_epoch", "best.epoch_no AS best_epoch", "best.loss AS best_loss"
    )
