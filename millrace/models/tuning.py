"""Forest hyperparameter tuning on a single holdout split, with every trial's results persisted."""

import itertools
import json
import math
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.functions.keyed_random import content_hash
from millrace.functions.sql import literal, quoted
from millrace.models.features import Scaler, is_usable
from millrace.models.forest import Forest, prediction_at, score
from millrace.models.forest_training import (
    MAX_TRAINING_ROWS,
    GrowingForest,
    Growth,
    OutOfTime,
    TrainingSet,
    training_set,
)
from millrace.operators.metrics import classification_report
from millrace.operators.sampling import train_test_split
from millrace.runtime import run_concurrently, repartition_across_cores, materialize
from millrace.sources.store import Parts, format_part_name

TRIAL_SCHEMA = (
    "trial_no int, n_trees int, max_depth int, n_train bigint, n_test bigint, accuracy double,"
    " report array<struct<row_name: string, precision_score: double, recall: double, f1: double, support: bigint>>"
)
# For smaller test sets, loading the forest on every core costs more than the extra parallelism saves.
_REPARTITION_THRESHOLD_ROWS = 50_000


class ForestParams(NamedTuple):
    """Forest hyperparameters. A ``max_depth`` of ``None`` means unlimited depth."""

    n_trees: int = 100
    max_depth: int | None = None


@dataclass(frozen=True)
class Search:
    """A hyperparameter grid and its search budget.

    ``concurrency`` limits both concurrent trials and concurrent fits. After ``max_seconds``, no new trial or
    batch of trees starts; batches in progress finish and are checkpointed for a restart.
    """

    n_trees: Sequence[int] = (100,)
    max_depth: Sequence[int | None] = (None,)
    max_trials: int | None = None
    max_seconds: float | None = None
    concurrency: int = 4

    @classmethod
    def from_json(cls, text: str) -> "Search":
        """Parse a JSON configuration whose keys match this class's fields."""
        return cls(**json.loads(text))

    def deadline(self) -> float:
        """Return the monotonic clock deadline for a search that starts now."""
        return (
            math.inf
            if self.max_seconds is None
            else time.monotonic() + self.max_seconds
        )

    def settings(self) -> list[ForestParams]:
        """Return all parameter combinations, iterating over ``n_trees`` and then ``max_depth``."""
        return list(
            itertools.starmap(
                ForestParams, itertools.product(self.n_trees, self.max_depth)
            )
        )


@dataclass(frozen=True)
class HoldOut:
    """A holdout split: the valid samples tagged with ``split_name``, and the prepared training set."""

    samples: DataFrame
    label: str
    training: TrainingSet
    n_train: int
    n_test: int

    def predictions(self, forest: Forest, depths: Sequence[int] = ()) -> DataFrame:
        """Score the test set, adding ``prediction`` and one column per depth in ``depths``, as named by ``score``."""
        test_df = self.samples.filter("split_name = 'test'")
        test_df = (
            repartition_across_cores(test_df)
            if self.n_test > _REPARTITION_THRESHOLD_ROWS
            else test_df
        )
        return score(test_df, forest, self.training.scaler.features, depths)

    def trial(
        self, trial_no: int, params: ForestParams, predictions: DataFrame
    ) -> DataFrame:
        """Return one ``TRIAL_SCHEMA`` row with the parameters, test accuracy and classification report.

        Accuracy is derived from an integer count of correct predictions, so floating-point summation order
        cannot break a tie between trials.
        """
        return classification_report(predictions, self.label, "prediction").selectExpr(
            f"{trial_no} AS trial_no",
            *(
                f"int({literal(value)}) AS {name}"
                for name, value in params._asdict().items()
            ),
            f"{literal(self.n_train)} AS n_train",
            f"{literal(self.n_test)} AS n_test",
            "max(if(row_name = 'accuracy', rint(f1 * support) / support, NULL)) AS accuracy",
            "sort_array(collect_list(struct(*))) AS report",
        )


@contextmanager
def hold_out(
    samples: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    folder: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Iterator[HoldOut]:
    """Quarantine invalid samples, split the rest 70/30 and fit the scaler on the training set.

    All three outputs are checkpointed in ``folder`` and reused on restart, so every trial in a study
    uses the same split. A folder created from different samples is rejected.
    Trees are trained on at most ``max_training_rows`` rows; the split, scaler, counts and scores are not capped.
    """
    spark = samples.sparkSession
    is_valid = is_usable(samples, features, label)

    def write_split(path: str) -> None:
        split_df = train_test_split(samples.filter(is_valid), key)
        run_concurrently(
            spark,
            [
                partial(split_df.write.parquet, f"{path}/samples"),
                partial(
                    samples.filter(f"NOT {is_valid}").write.parquet, f"{path}/unusable"
                ),
                lambda: Scaler.fit(
                    split_df.filter("split_name = 'train'"), features
                ).save(spark, f"{path}/scaler"),
            ],
        )

    fingerprint = samples.selectExpr(content_hash([key, label, *features])).first()[0]
    split_path = Parts.for_work(spark, folder, fingerprint).add("split", write_split)
    split_df = spark.read.parquet(f"{split_path}/samples")
    counts = split_df.selectExpr(
        "count_if(split_name = 'train')", "count_if(split_name = 'test')"
    ).first()
    scaler = Scaler.load(spark, f"{split_path}/scaler")
    with training_set(
        split_df.filter("split_name = 'train'"), key, label, scaler, max_training_rows
    ) as training:
        yield HoldOut(split_df, label, training, *counts)


def _run_trials(
    holdout: HoldOut,
    param_grid: Sequence[ForestParams],
    predict: Callable[[int], DataFrame],
    folder: str,
    search: Search,
) -> DataFrame:
    """Run the trials not yet saved in ``folder``, smallest forest first, and return all saved results."""
    trial_store = Parts.for_work(
        holdout.samples.sparkSession, folder, list(dict.fromkeys(param_grid))
    )
    deadline = search.deadline()

    def run_trial(trial_no: int) -> None:
        def write_result(path: str) -> None:
            holdout.trial(
                trial_no, param_grid[trial_no], predict(trial_no)
            ).write.parquet(path)

        if time.monotonic() < deadline:
            with suppress(OutOfTime):
                trial_store.add(format_part_name(trial_no), write_result)

    trial_order = sorted(
        range(len(param_grid))[: search.max_trials],
        key=lambda trial_no: param_grid[trial_no].n_trees,
    )
    run_concurrently(
        trial_store.spark,
        [partial(run_trial, trial_no) for trial_no in trial_order],
        search.concurrency,
    )
    return trial_store.read(TRIAL_SCHEMA)


def run_grid_search(
    holdout: HoldOut, search: Search, folder: str, training_config: Growth = Growth()
) -> DataFrame:
    """Evaluate a hyperparameter grid while fitting only its largest forest.

    Smaller and shallower forests are derived from the largest, which is checkpointed in ``folder/forest``.
    The test set is scored once per ``n_trees`` value, producing predictions for all depths in one pass. The most
    accurate trial (lowest ``trial_no`` on ties) is flagged ``is_best``, and its model is saved to ``folder/best``.
    """
    param_grid = search.settings()
    training_config = replace(
        training_config,
        max_depth=None if None in search.max_depth else max(search.max_depth),
    )
    shared_forest = GrowingForest(
        holdout.training,
        f"{folder}/forest",
        max(search.n_trees),
        training_config,
        search.concurrency,
        search.deadline(),
    )
    depths = sorted(set(search.max_depth) - {None})
    cache = {}
    locks = {n_trees: threading.Lock() for n_trees in search.n_trees}

    def predict(trial_no: int) -> DataFrame:
        (n_trees, max_depth), label = param_grid[trial_no], quoted(holdout.label)
        with locks[n_trees]:
            if n_trees not in cache:
                scored_df = holdout.predictions(shared_forest.first(n_trees), depths)
                cache[n_trees] = materialize(
                    scored_df.select(label, *map(prediction_at, [None, *depths])),
                    "predictions",
                )
        return cache[n_trees].selectExpr(
            label, f"{prediction_at(max_depth)} AS prediction"
        )

    trials_df = _run_trials(holdout, param_grid, predict, f"{folder}/trials", search)
    best_trial_no = trials_df.selectExpr(
        "max_by(trial_no, struct(accuracy, -trial_no))"
    ).first()[0]
    if best_trial_no is not None:
        shared_forest.first(*param_grid[best_trial_no]).save(
            trials_df.sparkSession, f"{folder}/best"
        )
    return trials_df.selectExpr("*", f"trial_no = {literal(best_trial_no)} AS is_best")


def fit_forest(
    holdout: HoldOut,
    params: ForestParams,
    folder: str,
    training_config: Growth = Growth(),
) -> Forest:
    """Fit a forest on the training set, save it with its scaler in ``folder`` and return the reloaded model."""
    trainer = GrowingForest(
        holdout.training,
        folder,
        params.n_trees,
        replace(training_config, max_depth=params.max_depth),
    )
    return trainer.first(params.n_trees)


def run_repeated_trials(
    holdout: HoldOut,
    params: ForestParams,
    n_runs: int,
    folder: str,
    training_config: Growth = Growth(),
) -> DataFrame:
    """Fit and evaluate the same parameters ``n_runs`` times, saving the model of run N to ``folder/models/N``."""

    def fit_and_predict(run_no: int) -> DataFrame:
        return holdout.predictions(
            fit_forest(holdout, params, f"{folder}/models/{run_no}", training_config)
        )

    return _run_trials(
        holdout,
        [params] * n_runs,
        fit_and_predict,
        f"{folder}/runs",
        Search(concurrency=3),
    )
