"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `pages` (page_id, url, html). Each query returns a compact per-row report.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.llm.decontamination import contamination_report
from slowfleet.llm.exact_dedup import find_duplicate_groups
from slowfleet.llm.line_dedup import remove_repeated_lines
from slowfleet.llm.mixing import compute_sampling_rates, replicate
from slowfleet.llm.simhash import find_near_duplicate_groups
from slowfleet.llm.substring_dedup import remove_repeated_substrings
from slowfleet.llm.token_files import read_token_files, write_token_files
from slowfleet.llm.tokenization import Vocabulary
from slowfleet.llm.toxicity import ToxicityModel, fit_toxicity
from slowfleet.llm.warc import read_index, read_pages, write_archives
from slowfleet.scaling.staging import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other numbers, names and units."""
    return contamination_report(
        *(
            read_corpus_table(spark, corpus_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def repeated_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the rest."""
    return remove_repeated_substrings(
        read_corpus_table(spark, corpus_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the 20% `held_out` split."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    scored = fit_toxicity_model(spark, corpus_dir).score(docs.select("doc_id", "text"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return replicate(docs, compute_sampling_rates(docs))


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, corpus_dir, "pages"), archive_dir)
    pages = read_pages(read_index(spark, archive_dir), archive_dir)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document with duplicate three-line windows removed, keeping the first occurrence."""
    cleaned = remove_repeated_lines(
        read_corpus_table(spark, corpus_dir, "documents"), window_lines=3
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        F.size("removed_spans").alias("n_spans"),
        "text",
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the size and representative of each document's exact-duplicate group."""
    return find_duplicate_groups(read_corpus_table(spark, corpus_dir, "documents"))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 3."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents"),
        shingle_words=3,
        max_distance=3,
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def encoded_tokens(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return each document's metadata."""
    return write_and_verify_tokens(
        read_corpus_table(spark, corpus_dir, "documents"), output_dir
    )


def fit_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding those held out for evaluation."""
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return (doc_id, start, n_tokens, ids_crc32).

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    tokens_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, tokens_dir, Vocabulary(tokenizer_file, END_ID))
    tokens = read_token_files(docs.sparkSession, tokens_dir)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
