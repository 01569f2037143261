"""Predefined corpus queries. Each takes a SparkSession and the directory containing the tables."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, sha2, size

from shoptide.llm.contamination import mark_contamination
from shoptide.llm.documents import total_span_length, bytes_or_empty
from shoptide.llm.extraction import extract_main_text
from shoptide.llm.fingerprints import text_fingerprints
from shoptide.llm.lines import remove_duplicate_lines
from shoptide.llm.mixing import assign_cyclic_weights, mix_sources
from shoptide.llm.passages import remove_duplicate_passages
from shoptide.llm.pseudonyms import pseudonymise
from shoptide.llm.quality import fit_quality_model, quality_score
from shoptide.llm.simhash import find_near_duplicate_groups
from shoptide.llm.tokens import count_tokens

logger = logging.getLogger(__name__)

SOURCE_WEIGHTS = (3, 1, 2)
MIN_QUALITY = 0.3
# One in this many documents is held out of training to evaluate the quality model.
HOLDOUT_MODULUS = 5
VOCABULARY_FILE = "piece_bpe_32k.model"
SECRET_CONF_KEY = "spark.shoptide.pseudonyms.secret"
# Public and therefore insecure. Only a fallback for trying the query without a configured secret.
TRIAL_SECRET = "trial"

# DuckDB query for the deterministic columns of source_mix.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the quality model's holdout set. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on the non-holdout labels and return its score column."""
    return quality_score(fit_quality_model(docs, labels.filter(~is_held_out())))


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2 to 150% of the word count, capped at two copies."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.5, max_copies=2
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics for duplicate passages of at least 100 bytes."""
    return remove_duplicate_passages(
        read_corpus_table(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        length(bytes_or_empty()).cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix = build_standard_mix(read_corpus_table(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    deduplicated = remove_duplicate_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in each document, using the secret from the session config."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONF_KEY
        )
    pseudonymised = pseudonymise(
        read_corpus_table(spark, data_dir), secret or TRIAL_SECRET
    )
    return pseudonymised.select("doc_id", "text", "n_replaced", "kinds")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, up to two substitutions."""
    flagged = mark_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_words_matched", "item_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count unigram tokens per document, using the vocabulary in ``TOKENIZER_DIR`` by default."""
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return count_tokens(read_corpus_table(spark, data_dir), model_path).select(
        "doc_id", "n_tokens"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the ``MIN_QUALITY`` threshold."""
    docs = read_corpus_table(spark, data_dir)
    score = fit_and_score_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's signature from weighted word samples."""
    return text_fingerprints(read_corpus_table(spark, data_dir))
