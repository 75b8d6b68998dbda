"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input
tables. All stages except the last preserve the input columns, regardless of their names. Every stage processes
texts of any length without truncation and returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.frames import settle
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import filter_by_quality
from millrace.llm.queries import read_corpus_table, standard_mix, token_checksums
from millrace.runtime import new_scratch_path, repartition_small_scan
from millrace.sources.store import Parts, save_table
from millrace.sources.tables import fingerprint_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, including null and empty texts.

    Each row is evaluated on its own text, so duplicate rows are all kept or all dropped. Thresholds are inclusive.
    """
    return filter_by_quality(repartition_small_scan(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest doc_id, from each cluster of exact and near duplicates.

    Texts without words and rows with a null doc_id are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null texts and uncontaminated duplicate rows are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share. Copies keep their doc_id.

    Ties in document size are broken by a hash of doc_id, so reruns are deterministic and duplicates are treated alike.
    """
    return standard_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return the position and checksum of each stored document.

    Duplicate rows are stored consecutively, rows with a null doc_id last, and a null text as just the end token ID.
    """
    return token_checksums(docs, new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def publish_corpus(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Like ``run``, but write the token files to ``output/tokens`` and the document index to ``output/contents``.

    Intermediate results are checkpointed in ``output/stages``. A rerun on unchanged tables resumes after the
    last completed stage and publishes a new version of the token files and the index.
    """

    def write_stage(stage: Callable, docs: DataFrame, path: str) -> None:
        stage(spark, docs, tables).write.parquet(path)

    docs = read_corpus_table(spark, tables)
    fingerprint = "-".join(
        fingerprint_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    checkpoints = Parts(spark, f"{output}/stages/{fingerprint}")
    for name, stage in STAGES[:-1]:
        docs = spark.read.schema(docs.schema).parquet(
            checkpoints.add(name, partial(write_stage, stage, docs))
        )
    return save_table(token_checksums(docs, f"{output}/tokens"), f"{output}/contents")


def main(argv: Sequence[str] | None = None) -> None:
    """Publish a corpus from the command line and print its document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the token files and their table of contents"
    )
    options = vars(parser.parse_args(argv))
    spark = (
        SparkSession.builder.appName("millrace corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    publish_corpus(spark, **options).selectExpr(
        "count(*) AS n_docs", "coalesce(sum(n_tokens), 0) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
