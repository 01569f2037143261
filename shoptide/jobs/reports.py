"""Jobs that build the sale day's text reports from raw text files."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.codes import ENGAGEMENT_ACTIONS, PAIR_KEYS, PURCHASE, SALE_DAY
from shoptide.functions.report_lines import format_rank_line
from shoptide.operators import popularity, reports
from shoptide.operators.ranking import ranking_order
from shoptide.sources.folders import publishing, require_absent
from shoptide.sources.scratch import materialize
from shoptide.sources.sinks import write_lines
from shoptide.sources.tables import small_table
from shoptide.sources.text import read_lines

logger = logging.getLogger(__name__)


class ShortLinesError(ValueError):
    """Raised in strict mode when the log has lines with fewer than seven fields."""


@dataclass(frozen=True)
class ReportOptions:
    """Options for the report jobs. ``compression`` is the output codec.

    Log lines with fewer than seven fields are skipped and their count is logged as a warning. They
    are also written to the ``short_lines`` directory if set, and fail the job if ``strict`` is set.
    """

    day: str = SALE_DAY
    k: int = popularity.DEFAULT_TOP_K
    compression: str | None = None
    strict: bool = False
    short_lines: str | None = None


DEFAULT_OPTIONS = ReportOptions()


def write_hot_items(
    spark: SparkSession,
    log_files: str,
    output_path: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write ``rank:item,count`` for the day's top items in rank order, and return the rows."""
    require_absent(spark, output_path)
    with _aggregate_log_counts(
        spark, log_files, ["item_id"], ENGAGEMENT_ACTIONS, options
    ) as item_counts:
        report = reports.hot_items_report(item_counts, options.k)
        return _write_top_k(report, ["rank"], output_path, options)


def write_young_merchants(
    spark: SparkSession,
    log_files: str,
    profile_files: str,
    output_path: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the top merchants among young users by descending count, and return the rows."""
    require_absent(spark, output_path)
    profile_lines = read_lines(spark, profile_files)
    with _aggregate_log_counts(
        spark, log_files, PAIR_KEYS, ENGAGEMENT_ACTIONS, options
    ) as pair_counts:
        report = reports.young_merchants_report(pair_counts, profile_lines, options.k)
        return _write_top_k(
            report, ranking_order("n", "merchant"), output_path, options
        )


def write_buyer_shares(
    spark: SparkSession,
    log_files: str,
    profile_files: str,
    output_path: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the gender shares of the day's buyers, then their age shares, and return the rows."""
    require_absent(spark, output_path)
    profile_lines = read_lines(spark, profile_files)
    with _aggregate_log_counts(
        spark, log_files, ["user_id"], [PURCHASE], options
    ) as buyers:
        # Buckets are raw input strings, so this report's row count is unbounded.
        report = materialize(reports.buyer_share_report(buyers, profile_lines))
    sort_columns = [col("dim") != "gender", "bucket"]
    write_lines(report, col("line"), sort_columns, output_path, options.compression)
    return report


def write_item_ranking(
    log_df: DataFrame, output_path: str, day: str = SALE_DAY
) -> DataFrame:
    """Write ``rank:item,count`` for all the day's items as gzip files, and return the ranking."""
    require_absent(log_df.sparkSession, output_path)
    ranking = popularity.item_ranking(log_df, day)
    write_lines(ranking, format_rank_line(), ["rank"], output_path, compression="gzip")
    return ranking


@contextmanager
def _aggregate_log_counts(
    spark: SparkSession,
    log_files: str,
    keys: Sequence[str],
    actions: Sequence[int],
    options: ReportOptions,
) -> Iterator[DataFrame]:
    """Aggregate the log in one scan, report any short lines, and yield the counts by ``keys``."""
    lines = read_lines(spark, log_files)
    counts = reports.count_log_lines(lines, keys, options.day, actions).persist()
    try:
        for row in counts.filter("short").collect():
            _report_short_lines(lines, row.n, options)
        yield counts.filter(~col("short")).drop("short")
    finally:
        counts.unpersist()


def _report_short_lines(lines: DataFrame, count: int, options: ReportOptions) -> None:
    if options.short_lines:
        with publishing(lines.sparkSession, options.short_lines) as staging_path:
            lines.filter(reports.is_short_log_line()).write.text(staging_path)
    message = f"Log lines with fewer than seven fields: {count}."
    if options.strict:
        raise ShortLinesError(message)
    logger.warning(message)


def _write_top_k(
    report: DataFrame,
    sort_columns: Sequence[Column | str],
    output_path: str,
    options: ReportOptions,
) -> DataFrame:
    """Write and return a top-k report. It has at most k rows, so collect it to avoid recomputing."""
    top_k_df = small_table(report.sparkSession, report.collect(), report.schema)
    write_lines(
        top_k_df.coalesce(1),
        col("line"),
        sort_columns,
        output_path,
        options.compression,
    )
    return top_k_df
