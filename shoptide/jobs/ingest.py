"""Ingest raw text files into typed tables. The log is loaded separately by ``LogTable``."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from shoptide.operators import parsing
from shoptide.sources.folders import make_folder, publishing, require_absent
from shoptide.sources.scratch import materialized
from shoptide.sources.sinks import write_and_read_table
from shoptide.sources.tables import Tables
from shoptide.sources.text import numbered_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PairTables:
    """The ingested pair tables, and the ``file_id, header`` of each rejected file."""

    labelled: DataFrame
    unlabelled: DataFrame
    rejected_files: DataFrame


@dataclass(frozen=True)
class QuarantineResult:
    """The quarantined lines with their rejection ``reason``, and the valid lines."""

    quarantine: DataFrame
    sound: DataFrame


def ingest_profiles(spark: SparkSession, profile_files: str, output: str) -> DataFrame:
    """Parse every profile line, add the flags used by reports, and write and return the table."""
    require_absent(spark, output)
    with numbered_lines(spark, profile_files) as lines:
        return write_and_read_table(
            parsing.with_profile_flags(parsing.parse_profiles(lines)), output
        )


def ingest_pairs(spark: SparkSession, pair_files: str, data_dir: str) -> PairTables:
    """Load pair files with any column order into ``train_pairs`` and ``test_pairs``.

    Files whose header lacks an id column are listed in a third table, and a warning is logged.
    """
    table_names = "train_pairs", "test_pairs", "rejected_pair_files"
    labelled_path, unlabelled_path, rejected_path = map(
        Tables(spark, data_dir).path, table_names
    )
    require_absent(spark, labelled_path, unlabelled_path, rejected_path)
    with numbered_lines(spark, pair_files) as numbered_df, materialized(
        spark, numbered_df
    ) as lines:
        pairs = parsing.parse_pairs(lines)
        invalid_headers = parsing.pair_headers(lines).filter(~col("usable"))
        pair_tables = PairTables(
            write_and_read_table(pairs.filter(col("kind") == "train"), labelled_path),
            write_and_read_table(
                pairs.filter(col("kind") == "test").drop("label"), unlabelled_path
            ),
            write_and_read_table(
                invalid_headers.select("file_id", "header"), rejected_path
            ),
        )
    if n_rejected := pair_tables.rejected_files.count():
        logger.warning(
            "%d pair files lack an id column. They are listed in %s.",
            n_rejected,
            rejected_path,
        )
    return pair_tables


def quarantine_log_lines(lines: DataFrame, output: str) -> QuarantineResult:
    """Partition numbered log lines into ``status=quarantine`` and ``status=sound`` in one pass."""
    spark = lines.sparkSession
    validated_df = parsing.with_log_errors(lines)
    status = when(isnull("reason"), "sound").otherwise("quarantine")
    with publishing(spark, output) as staging_path:
        validated_df.withColumn("status", status).write.partitionBy("status").parquet(
            staging_path
        )
        for partition in ("quarantine", "sound"):
            make_folder(spark, f"{staging_path}/status={partition}")
    return QuarantineResult(
        quarantine=spark.read.schema(validated_df.schema).parquet(
            f"{output}/status=quarantine"
        ),
        sound=spark.read.schema(lines.schema).parquet(f"{output}/status=sound"),
    )


def quarantine_log_files(
    spark: SparkSession, log_files: str, output: str
) -> QuarantineResult:
    """Read raw log files and apply :func:`quarantine_log_lines`."""
    with numbered_lines(spark, log_files) as lines:
        return quarantine_log_lines(lines, output)
