"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve the input columns. See each
stage's operator for how it handles nulls, empty texts, empty tables and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.llm.decontamination import drop_contaminated
from slowfleet.llm.mixing import compute_sampling_rates, replicate
from slowfleet.llm.queries import (
    read_corpus_table,
    fit_toxicity_model,
    write_and_verify_tokens,
)
from slowfleet.llm.simhash import drop_near_duplicates
from slowfleet.scaling.staging import stage


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. `docs` may differ from the labeled training set."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Replicated documents keep their original id."""
    return replicate(docs, compute_sampling_rates(docs), numbered=False)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's location, length and checksum."""
    return write_and_verify_tokens(docs, output_dir)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages from `documents` to token files in `output_dir`, staging intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, encode) = STAGES
    for _, preprocess in preprocessing_stages:
        docs = stage(preprocess(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir, output_dir)
