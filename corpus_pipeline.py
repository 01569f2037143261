"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns. Edge cases are handled as described in :mod:`shoptide.llm.documents`, and empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from shoptide.llm.contamination import drop_contaminated
from shoptide.llm.documents import eager_shuffle_cleanup
from shoptide.llm.lines import remove_duplicate_lines
from shoptide.llm.mixing import explode_copies
from shoptide.llm.queries import (
    MIN_QUALITY,
    read_corpus_table,
    fit_and_score_quality,
    build_standard_mix,
)
from shoptide.llm.simhash import drop_near_duplicates
from shoptide.sources.scratch import materialize_result, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled table."""
    score = fit_and_score_quality(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and update ``n_chars``."""
    metadata_df = docs.drop("text")
    packed_df = docs.select("doc_id", "text", struct(metadata_df["*"]).alias("others"))
    return (
        remove_duplicate_lines(packed_df)
        .filter((col("n_lines_removed") == 0) | col("text").rlike(r"(?U)\S"))
        .select("others.*", "text")
        .withColumn("n_chars", length("text").cast("long"))
        .to(docs.schema.toNullable())
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each SimHash group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled copy of a document."""
    return explode_copies(build_standard_mix(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Once a stage's result is written, its intermediate tables and the previous result are released.
    """
    docs = read_corpus_table(spark, sf_dir)
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize_result(
                spark, partial(stage, spark, docs, sf_dir)
            )
            release(previous_docs)
    return docs
