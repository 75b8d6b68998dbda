"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). Each query returns one row per input row, with digests in place of long outputs.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import literal
from millrace.llm.decontamination import find_contamination
from millrace.llm.language_model import NgramSettings, score_documents
from millrace.llm.licenses import scan_licenses
from millrace.llm.main_text import extract_main_text, fit_block_tree
from millrace.llm.mixing import MixPlan, cycled_weights, plan_mix
from millrace.llm.near_duplicates import near_duplicate_components
from millrace.llm.page_examples import generate_labelled_pages
from millrace.llm.quality import evaluate_quality
from millrace.llm.repeated_passages import remove_repeats
from millrace.llm.secret_examples import generate_labelled_findings
from millrace.llm.secret_scan import fit_secret_forest, scan_secrets
from millrace.llm.token_files import read_tokens, write_tokens
from millrace.llm.web_archive import write_archive
from millrace.runtime import new_scratch_path, repartition_small_scan

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
HELD_OUT_CONDITION = "crc32(binary(string(doc_id))) % 7 = 2"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix the same size as the corpus, with source weights cycling through 5, 2 and 1."""
    return plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHT_CYCLE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    return standard_mix(read_corpus_table(spark, data_dir)).allocation()


def token_checksums(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``folder``, read them back, and return each document's offset and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    write_tokens(
        docs,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    tokens_df = read_tokens(docs.sparkSession, folder, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and return each document's offset and checksum in the token files."""
    return token_checksums(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "tokens")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_components(read_corpus_table(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in ten-word benchmark windows and a digest of the matched items."""
    docs = repartition_small_scan(read_corpus_table(spark, data_dir))
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every candidate secret with a forest model trained only on the synthetic findings."""
    return scan_secrets(
        read_corpus_table(spark, data_dir),
        fit_secret_forest(generate_labelled_findings(spark)),
    )


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a digest of the remaining words."""
    normalized_text_expr = f"trim(regexp_replace(text, {literal(r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]')}, ' '))"
    return remove_repeats(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up every URL in the index and read its records back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = write_archive(
        pages, new_scratch_path(spark, "archive"), datetime.now(UTC)
    )
    records = archive.read(archive.lookup(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    scores = score_documents(
        read_corpus_table(spark, data_dir), HELD_OUT_CONDITION, NgramSettings(order=3)
    )
    return scores.withColumnRenamed("unigram_score", "base_score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes the quality rules."""
    return evaluate_quality(repartition_small_scan(read_corpus_table(spark, data_dir)))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The three stock phrases count even when their rules are suppressed."""
    licenses_df = scan_licenses(read_corpus_table(spark, data_dir))
    return licenses_df.withColumnRenamed("stock_phrases", "base").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate with a decision tree trained on the example pages."""
    return extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages")),
        fit_block_tree(generate_labelled_pages(spark)),
    )
