"""Training, hyperparameter tuning and release validation for random forests.

Every job takes ``max_training_rows``, the maximum number of labelled rows used for training.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from millrace import press, wine
from millrace.functions.numeric import finite_or_null
from millrace.functions.rules import label_set
from millrace.functions.sql import columns, literal
from millrace.models.features import Scaler
from millrace.models.forest import score
from millrace.models.forest_training import (
    MAX_TRAINING_ROWS,
    GrowingForest,
    Growth,
    training_set,
)
from millrace.models.shapley import attributions, rank_features
from millrace.models.tuning import (
    HoldOut,
    Search,
    ForestParams,
    fit_forest,
    hold_out,
    run_repeated_trials,
    run_grid_search,
)
from millrace.operators.metrics import accuracy, accuracy_gates, classification_report
from millrace.operators.sampling import train_test_split
from millrace.operators.validation import CheckFailed, require, split_checks
from millrace.plans.ingest import load_wine_files, stored_files
from millrace.runtime import materialize, new_scratch_path, repartition_small_scan
from millrace.sources.delimited import file_lines
from millrace.sources.store import FileLoads, save_table
from millrace.sources.tables import read_table

N_RUNS = 5
GRID_SEARCH = Search(n_trees=(50, 100, 200), max_depth=(None, 10, 20, 30))
BUDGETED_SEARCH = Search(
    n_trees=(50, 100, 150, 200),
    max_depth=(None, 10, 20, 30),
    max_trials=100,
    max_seconds=24 * 3600,
    concurrency=2,
)

# A fault is a single measure crossing a threshold, often far into the tail of its distribution. A few
# trees are therefore enough, but each split should consider all features and fine-grained thresholds.
_FAULT_TREES = 10
_FAULT_GROWTH = Growth(
    max_depth=14, features_per_split="all", thresholds_per_feature=128
)


def wine_hold_out(
    samples: DataFrame, folder: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> AbstractContextManager[HoldOut]:
    """Return a context manager for the persisted 70/30 train/test split used by the jobs in ``folder``."""
    return hold_out(
        samples, wine.KEY, wine.FEATURES, wine.LABEL, folder, max_training_rows
    )


def load_lab_file_samples(lines: DataFrame, folder: str) -> DataFrame:
    """Load lab file lines into ``folder`` and return the samples, keyed by file path and line number.

    Files with an invalid header are recorded there and skipped. Raises ``CheckFailed`` if no file is accepted.
    """
    loads = load_wine_files(lines, folder)
    if loads.read(FileLoads.FILES).filter("accepted").isEmpty():
        raise CheckFailed(
            f"No lab file has the eleven features followed by the column {wine.LABEL!r}"
        )
    return loads.read("samples").selectExpr(
        f"file_path || ':' || string(line_no) AS {wine.KEY}", *wine.VALUE_TYPES
    )


def run_experiment(
    samples: DataFrame,
    folder: str,
    n_runs: int = N_RUNS,
    setting: ForestParams = ForestParams(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit and evaluate the wine forest ``n_runs`` times, and return the run table stored in ``folder``."""
    with wine_hold_out(samples, folder, max_training_rows) as data:
        return run_repeated_trials(data, setting, n_runs, folder).withColumnRenamed(
            "trial_no", "run_no"
        )


def run_search(
    samples: DataFrame,
    folder: str,
    search: Search = GRID_SEARCH,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Tune the wine forest's hyperparameters within the search budget and save the best result to ``folder/best``."""
    with wine_hold_out(samples, folder, max_training_rows) as data:
        return run_grid_search(data, search, folder)


def train_and_predict(
    samples: DataFrame,
    folder: str,
    setting: ForestParams = ForestParams(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a wine forest, save it to ``folder/model``, and score the raw train and test rows with the reloaded model."""
    with wine_hold_out(samples, folder, max_training_rows) as data:
        return score(
            repartition_small_scan(data.samples),
            fit_forest(data, setting, f"{folder}/model"),
            wine.FEATURES,
        )


def check_model(
    samples: DataFrame,
    folder: str,
    setting: ForestParams = ForestParams(),
    strict: bool = False,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a wine forest and return one row of checks on its split sizes, prediction count and accuracy.

    The classification report is written to ``folder/report``. With ``strict``, a failed check raises an error.
    """
    with wine_hold_out(samples, folder, max_training_rows) as data:
        predictions = materialize(
            data.predictions(fit_forest(data, setting, f"{folder}/model")),
            "predictions",
        )
    save_table(
        classification_report(predictions, wine.LABEL, "prediction"), f"{folder}/report"
    )
    split_results = split_checks(
        data.samples, f"{wine.LABEL} IS NOT NULL", ["train", "test"]
    )
    splits_ok = split_results.filter("NOT success").isEmpty()
    summary = predictions.agg(
        *columns(
            n_train=literal(data.n_train),
            n_test=literal(data.n_test),
            splits_ok=literal(splits_ok),
            n_predictions="count(prediction)",
            accuracy=f"if(count(prediction) > 0, {accuracy(wine.LABEL, 'prediction')}, NULL)",
        )
    ).select("*", *columns(**accuracy_gates("accuracy")))
    return (
        require(
            summary, "splits_ok AND n_predictions = n_test AND above_50 AND above_60"
        )
        if strict
        else summary
    )


def train_fault_classifier(
    reviewed_readings: DataFrame,
    folder: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a fault classifier on human-labelled readings and return a prediction for every row.

    Missing measures are imputed with the training median, which does not indicate a fault. The
    medians are saved with the forest in ``folder/model`` as its scaler's means. Test accuracy
    and per-class metrics are written to ``folder/report``.
    """
    examples = reviewed_readings.selectExpr(
        "review_id",
        f"size({label_set('context')}) > 0 AS faulty",
        *(f"{finite_or_null(f'double({name})')} AS {name}" for name in press.MEASURES),
    )
    split = train_test_split(examples, "review_id")
    scaler = Scaler.centring_on_medians(
        split.filter("split_name = 'train'"), press.MEASURES
    )
    imputed = scaler.fill_gaps(split)
    train = imputed.filter("split_name = 'train'").selectExpr(
        "*", "int(faulty) AS label"
    )
    with training_set(train, "review_id", "label", scaler, max_training_rows) as data:
        forest = GrowingForest(
            data, f"{folder}/model", _FAULT_TREES, _FAULT_GROWTH
        ).first(_FAULT_TREES)

    scored = score(imputed, forest, press.MEASURES)
    predictions = scored.selectExpr(
        "review_id", "faulty", "split_name", "prediction <=> 1 AS prediction"
    )
    report = classification_report(
        predictions.filter("split_name = 'test'"), "faulty", "prediction"
    )
    save_table(report, f"{folder}/report")
    return predictions


def _read_wine_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples", as_stored=True)


def wine_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of five identically configured runs, to show that training is reproducible."""
    return run_experiment(
        _read_wine_samples(spark, data_dir), new_scratch_path(spark, "experiment")
    ).drop("report")


def wine_grid_search_job(
    spark: SparkSession, data_dir: str, search: Search = GRID_SEARCH
) -> DataFrame:
    """Return the hold-out accuracy for each combination of tree count and maximum depth in the grid."""
    return run_search(
        _read_wine_samples(spark, data_dir), new_scratch_path(spark, "grid"), search
    ).drop("report", "is_best")


def wine_budgeted_search_job(
    spark: SparkSession, data_dir: str, search: Search = BUDGETED_SEARCH
) -> DataFrame:
    """Return the trials run within the search budget, with the most accurate one flagged."""
    trials = run_search(
        _read_wine_samples(spark, data_dir), new_scratch_path(spark, "search"), search
    )
    return trials.drop("report", "n_train").withColumnRenamed("trial_no", "setting_no")


def wine_model_checks_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Train a wine forest and return the results of its release checks."""
    return check_model(
        _read_wine_samples(spark, data_dir),
        new_scratch_path(spark, "release"),
        strict=strict,
    )


def wine_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of a saved and reloaded wine forest for every usable sample."""
    scored = train_and_predict(
        _read_wine_samples(spark, data_dir), new_scratch_path(spark, "forest")
    )
    return scored.select(wine.KEY, wine.LABEL, "split_name", "prediction")


def wine_lab_file_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the raw lab files and rank its features by Shapley attribution on the test split."""
    folder = new_scratch_path(spark, "lab-forest")
    lines = file_lines(stored_files(spark, data_dir, "wine", ".csv"), wine.SEPARATOR)
    with wine_hold_out(load_lab_file_samples(lines, f"{folder}/loads"), folder) as data:
        forest = fit_forest(
            data, ForestParams(n_trees=50, max_depth=10), f"{folder}/model"
        )
    test = repartition_small_scan(data.samples.filter("split_name = 'test'"))
    return rank_features(
        attributions(test, forest, wine.KEY, wine.FEATURES), wine.FEATURES
    )


def press_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted fault label for each reviewed reading."""
    return train_fault_classifier(
        read_table(spark, data_dir, "reviewed_readings"),
        new_scratch_path(spark, "faults"),
    )
