"""Command-line interface for the jobs. Each command takes paths and prints the first rows of its result."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from millrace import wine
from millrace.functions.keyed_random import content_hash
from millrace.models import hosted, pretrained, stand_ins
from millrace.models.forest import score
from millrace.models.forest_pipeline import save_pipeline
from millrace.models.forest_training import load_forest
from millrace.models.tuning import Search
from millrace.operators.collection import DIMENSIONS, VectorCollection
from millrace.operators.completion import CallPolicy, Client
from millrace.operators.inference import BATCH_SIZE
from millrace.operators.sampling import SEED
from millrace.operators.validation import CheckFailed
from millrace.plans import (
    annotation,
    chat,
    conversion,
    data_checks,
    forests,
    images,
    ingest,
    linear_models,
    retrieval,
    scoring,
    sentence_pairs,
    synthetic,
)
from millrace.runtime import create_small_dataframe
from millrace.sources import large_files
from millrace.sources.delimited import read_lines
from millrace.sources.files import (
    compute_folder_checksums,
    stream_files,
    list_skipped_files,
)
from millrace.sources.image_folders import read_image_tree
from millrace.sources.shards import ShardedDataset
from millrace.sources.store import FileLoads, Parts, load_table, save_table
from millrace.streaming.presses import annotate_arrivals

COMMANDS: dict[str, Callable[..., DataFrame]] = {}

_LISTING_INTERVAL_SECONDS = 900


def command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a CLI command. Parameters with a default become options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _load_wine_samples(
    spark: SparkSession, source: str, target: str, csv: bool
) -> DataFrame:
    if csv:
        return forests.load_lab_file_samples(
            read_lines(spark, source, wine.SEPARATOR), f"{target}/lab-files"
        )
    return load_table(spark, source)


def _get_required_setting(spark: SparkSession, key: str) -> str:
    if not (value := spark.conf.get(key, None)):
        raise CheckFailed(
            f"Set {key} to name a model, or pass --stand-in for a dry run without one"
        )
    return value


def _make_client_factory(
    spark: SparkSession, target: str, stand_in: Client | None
) -> Callable[[], Client]:
    """Return a factory for the stub client if one is given, otherwise for the session's hosted model.

    ``target`` is bound to that model so that a rerun cannot reuse responses from a different model.
    """
    if stand_in is None:
        _get_required_setting(spark, hosted.URL_CONF_KEY)
    client = stand_in or hosted.HostedChat.configured(spark)
    Parts.for_work(spark, target, "stand-in" if stand_in else client.model)
    return lambda: client


def _build_call_policy(stand_in: bool, retry_failed: bool) -> CallPolicy:
    return replace(
        CallPolicy() if stand_in else chat.HOSTED_POLICY, retry_failed=retry_failed
    )


def _report_rejected(spark: SparkSession, target: str) -> None:
    rejected_df = load_table(spark, f"{target}/rejected")
    n_files, n_lines = rejected_df.selectExpr(
        "count_if(line_no IS NULL)", "count(line_no)"
    ).first()
    print(
        f"Rejected: {n_files} files and {n_lines} lines; see {target}/rejected",
        file=sys.stderr,
    )


@command
def annotate(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Label a folder of press CSV files using the fault rules."""
    return annotation.annotate_files(read_lines(spark, source, ","), target)


@command
def watch_press(
    spark: SparkSession, source: str, target: str, every: str | None = None
) -> DataFrame:
    """Incrementally label new press CSV files in a folder; with --every '1 minute', keep polling.

    Files that are empty or named like in-progress uploads are skipped and listed in TARGET/passed-over.
    """
    job = annotate_arrivals(stream_files(spark, source, "*.csv"), target)
    query = job.follow(every) if every else None
    skipped_stats = None
    while True:
        skipped_df = list_skipped_files(spark, source, ".csv")
        if skipped_stats != (
            skipped_stats := skipped_df.selectExpr(
                "count(*)", content_hash(["file_path"])
            ).first()
        ):
            save_table(skipped_df, f"{target}/passed-over")
            print(
                f"Files passed over: {skipped_stats[0]}; see {target}/passed-over",
                file=sys.stderr,
            )
        if query is None or query.awaitTermination(_LISTING_INTERVAL_SECONDS):
            return job.catch_up()


@command
def audit(
    spark: SparkSession, source: str, target: str, csv: bool = False
) -> DataFrame:
    """Audit the stored labels in a Parquet table or in annotated CSV files."""
    return annotation.audit_annotations(
        (annotation.read_annotated if csv else load_table)(spark, source), target
    )


@command
def repair(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a table of reviewed readings and fix its incorrect labels."""
    save_table(load_table(spark, source), target)
    return annotation.repair_annotations(spark, target).filter("repaired")


@command
def load_press(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a folder of press CSV files into a typed table."""
    return ingest.press_load_report(
        ingest.load_press_files(read_lines(spark, source, ","), target)
    )


@command
def load_wine(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a folder of wine lab files into a typed table."""
    return ingest.load_wine_files(
        read_lines(spark, source, wine.SEPARATOR), target
    ).read(FileLoads.FILES)


@command
def check_wine(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Validate a folder of wine lab files."""
    return data_checks.check_wine_files(
        read_lines(spark, source, wine.SEPARATOR), target, strict
    )


@command
def convert(
    spark: SparkSession,
    source: str,
    format_name: str,
    target: str,
    source_format: str = "parquet",
    separator: str = ",",
    layout: str | None = None,
) -> DataFrame:
    """Union a folder of parquet, csv, feather, npy or json files into one table in any of those formats or jsonl.

    Unreadable files and lines are listed in TARGET/rejected. --layout 'a bigint, b string' declares the schema.
    """
    converted_df = conversion.convert_folder(
        spark, source, source_format, target, format_name, separator, layout
    )
    _report_rejected(spark, target)
    return converted_df


@command
def convert_each(
    spark: SparkSession,
    source: str,
    format_name: str,
    target: str,
    separator: str = ",",
) -> DataFrame:
    """Convert each CSV file in a folder to parquet, feather or json, inferring the schema per file."""
    profile_df = conversion.convert_csv_files(
        spark, source, target, separator, format_name
    )
    _report_rejected(spark, target)
    return profile_df


@command
def save_file(
    spark: SparkSession,
    source: str,
    kind: str,
    target: str,
    order_by: str | None = None,
) -> DataFrame:
    """Save a Parquet table as a single file in feather, npy_by_row or npy_by_column format."""
    df = load_table(spark, source)
    large_files.save_file(
        df.orderBy(order_by.split(",")) if order_by else df, target, kind
    )
    return large_files.load_file(spark, target)


@command
def load_file(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a single NPY or Feather file of any size into a Parquet table with row numbers."""
    return save_table(large_files.load_file(spark, source), target)


@command
def manifest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write a manifest with the path, size and MD5 checksum of every file under a folder."""
    return ingest.write_manifest(compute_folder_checksums(spark, source), target)


@command
def verify(
    spark: SparkSession, source: str, manifest: str, target: str, strict: bool = False
) -> DataFrame:
    """Verify the files under a folder against a manifest and list mismatches in TARGET/differences."""
    ingest.verify_dataset(spark, source, manifest, target, strict)
    return load_table(spark, f"{target}/summary")


@command
def decode_images(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Decode the JPEG, PNG, GIF and BMP files under a folder into a table of channel-first pixels."""
    return save_table(read_image_tree(spark, source), target).drop("pixels")


@command
def export_images(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Export the labelled images from a folder with images/ and labels/, numbering them sequentially."""
    return images.export_images(images.read_image_folder(spark, source), target, strict)


@command
def pack_images(
    spark: SparkSession,
    source: str,
    target: str,
    samples_per_shard: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Pack the labelled images from a folder with images/ and labels/ into shards."""
    return images.pack_images(
        images.read_image_folder(spark, source), target, samples_per_shard, strict
    ).index


@command
def serve_shards(
    spark: SparkSession, source: str, target: str, seed: int = SEED
) -> DataFrame:
    """Write one shuffled epoch of a sharded dataset, resuming any previous run."""
    return images.write_shuffled_epoch(spark, source, target, seed)


@command
def fetch_sample(spark: SparkSession, source: str, sample_no: int) -> DataFrame:
    """Look up one sample in a sharded dataset by sample number."""
    return ShardedDataset(spark, source).lookup([sample_no])


@command
def fetch_samples(
    spark: SparkSession, source: str, requests: str, target: str
) -> DataFrame:
    """Look up a sample in a sharded dataset for each row of a request table, keyed by sample_no."""
    return save_table(
        ShardedDataset(spark, source).fetch(load_table(spark, requests)), target
    )


@command
def synthesize(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build a CSV dataset of press readings from a table of model responses."""
    return synthetic.build_dataset(load_table(spark, source), target)


@command
def generate(
    spark: SparkSession,
    target: str,
    count: int = synthetic.N_REQUESTS,
    stand_in: bool = False,
    retry_failed: bool = False,
) -> DataFrame:
    """Generate synthetic press readings with the chat model and write them as CSV, resuming any previous run."""
    client_factory = _make_client_factory(
        spark, target, stand_ins.make_up_reading if stand_in else None
    )
    policy = replace(
        synthetic.POLICY,
        concurrency=chat.HOSTED_POLICY.concurrency,
        retry_failed=retry_failed,
    )
    return synthetic.generate_readings(spark, client_factory, target, count, policy)


@command
def upsert_vectors(
    spark: SparkSession,
    source: str,
    collection: str,
    batches: int = 1,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Upsert a table of vector updates into a collection and count the updates by status."""
    vector_store = VectorCollection(spark, collection, dimensions)
    updates_df = load_table(spark, source)
    retrieval.upsert_backlog(vector_store, updates_df, batches)
    return vector_store.reconcile(updates_df).groupBy("status").count()


@command
def fetch_vectors(
    spark: SparkSession, collection: str, requests: str, target: str
) -> DataFrame:
    """Look up collection entries by the doc_key column of a request table."""
    return save_table(
        VectorCollection(spark, collection).lookup(load_table(spark, requests)), target
    )


@command
def search(
    spark: SparkSession,
    readings: str,
    queries: str,
    target: str,
    k: int = 1,
    index: bool = False,
    stand_in: bool = False,
) -> DataFrame:
    """Upsert readings into a collection and find each query's nearest neighbours; --index uses approximate search."""
    encoder_factory = retrieval.token_counts
    if not stand_in:
        encoder_factory = pretrained.make_encoder_loader(
            spark, _get_required_setting(spark, pretrained.PATH_CONF_KEY)
        )
    input_dfs = load_table(spark, readings), load_table(spark, queries)
    results_df = retrieval.search_readings(
        *input_dfs, encoder_factory, f"{target}/collection", k, use_index=index
    )
    return save_table(results_df, f"{target}/results")


@command
def baseline(
    spark: SparkSession,
    source: str,
    target: str,
    csv: bool = False,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Fit a majority-class baseline on wine samples and score them with it."""
    samples_df = _load_wine_samples(spark, source, target, csv)
    return save_table(
        scoring.score_with_baseline(samples_df, wine.LABEL, batch_size), target
    )


@command
def experiment(
    spark: SparkSession,
    source: str,
    target: str,
    csv: bool = False,
    runs: int = forests.N_RUNS,
) -> DataFrame:
    """Train and evaluate the wine random forest over multiple runs."""
    return forests.run_experiment(
        _load_wine_samples(spark, source, target, csv), target, runs
    )


@command
def tune(
    spark: SparkSession,
    source: str,
    target: str,
    csv: bool = False,
    config: Path | None = None,
    max_trials: int | None = None,
) -> DataFrame:
    """Tune the wine random forest's hyperparameters using the default grid, or the grid and limits in a JSON file."""
    grid = Search.from_json(config.read_text()) if config else forests.GRID_SEARCH
    limited_grid = grid if max_trials is None else replace(grid, max_trials=max_trials)
    return forests.run_search(
        _load_wine_samples(spark, source, target, csv), target, limited_grid
    )


@command
def check_model(
    spark: SparkSession,
    source: str,
    target: str,
    csv: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Train the wine random forest and validate it against the release gates."""
    return forests.check_model(
        _load_wine_samples(spark, source, target, csv), target, strict=strict
    )


@command
def predict(
    spark: SparkSession, model: str, source: str, target: str, csv: bool = False
) -> DataFrame:
    """Score wine samples with a saved random forest."""
    forest = load_forest(spark, model, wine.CLASSES)
    return save_table(
        score(_load_wine_samples(spark, source, target, csv), forest, wine.FEATURES),
        target,
    )


@command
def export_model(spark: SparkSession, model: str, target: str) -> DataFrame:
    """Export a wine random forest and its scaler as an MLlib pipeline that any Spark application can load."""
    path = save_pipeline(
        spark, load_forest(spark, model, wine.CLASSES), wine.FEATURES, target
    )
    return create_small_dataframe(
        spark, [(path.rpartition("/")[2],)], "subfolder string"
    )


@command
def explain(
    spark: SparkSession,
    model: str,
    source: str,
    target: str,
    csv: bool = False,
    n: int = 100,
) -> DataFrame:
    """Compute feature attributions for a saved random forest's predictions on random wine samples."""
    forest = load_forest(spark, model, wine.CLASSES)
    samples = _load_wine_samples(spark, source, target, csv)
    return save_table(
        scoring.explain_random_samples(samples, forest, f"{target}/ranking", n),
        f"{target}/attributions",
    )


@command
def train_linear(
    spark: SparkSession, source: str, target: str, csv: bool = False
) -> DataFrame:
    """Train the linear wine model for three shuffled epochs."""
    features_df = linear_models.prepare_wine_features(
        _load_wine_samples(spark, source, target, csv), target
    )
    return linear_models.train_by_epochs(features_df, wine.KEY, wine.FEATURES, target)


@command
def train_pairs(
    spark: SparkSession, source: str, target: str, stand_in: bool = False
) -> DataFrame:
    """Train and evaluate the sentence-pair classifier using the sentence encoder's tokenizer."""
    make_tokenizer = sentence_pairs.hashed_words
    if not stand_in:
        make_tokenizer = pretrained.make_tokenizer_loader(
            spark, _get_required_setting(spark, pretrained.PATH_CONF_KEY)
        )
    sentence_pairs.train_pair_classifier(
        load_table(spark, source), make_tokenizer, target
    )
    return load_table(spark, f"{target}/metrics")


@command
def judge_chat(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Evaluate all six behaviour test types on a table of recorded chat calls."""
    chat.evaluate_behaviour_tests(load_table(spark, source), target, strict)
    return load_table(spark, f"{target}/summary")


@command
def complete(
    spark: SparkSession,
    source: str,
    target: str,
    turns: bool = False,
    stand_in: bool = False,
    retry_failed: bool = False,
) -> DataFrame:
    """Send a table of chat calls (or conversation turns, with --turns) to the chat model, resuming any previous run."""
    complete_fn = chat.answer_conversations if turns else chat.answer_calls
    client_factory = _make_client_factory(
        spark, target, stand_ins.reverse_prompt if stand_in else None
    )
    completions_df = complete_fn(
        load_table(spark, source),
        client_factory,
        f"{target}/calls",
        _build_call_policy(stand_in, retry_failed),
    )
    return save_table(completions_df, f"{target}/completions")


@command
def test_chat(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    stand_in: bool = False,
    retry_failed: bool = False,
) -> DataFrame:
    """Build behaviour test prompts, send them to the chat model and evaluate it, resuming any previous run."""
    client_factory = _make_client_factory(
        spark, target, stand_ins.reverse_messages if stand_in else None
    )
    chat.run_behaviour_tests(
        load_table(spark, source),
        client_factory,
        target,
        _build_call_policy(stand_in, retry_failed),
        strict,
    )
    return load_table(spark, f"{target}/summary")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            elif arg_type is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(flag, type=arg_type, default=parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a blocking validation check fails."""
    options = vars(_build_parser().parse_args(argv))
    command_name = options.pop("command")
    spark = (
        SparkSession.builder.appName(f"millrace {command_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        COMMANDS[command_name](spark, **options).show(truncate=40)
    except CheckFailed as error:
        print(error, file=sys.stderr)
        return 1
    return 0
