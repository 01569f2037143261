"""Read raw text files into DataFrames with one row per line."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from shoptide.session import settings, filter_unset_settings
from shoptide.sources.scratch import materialized

# Broadcast the line offsets for up to this many input splits (over 100 TB of text).
MAX_BROADCAST_SPLITS = 1_000_000
# Config key for an explicit line separator, for inputs whose lines may contain a carriage return.
LINE_SEP_SETTING = "spark.shoptide.lineSep"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or compressed UTF-8 text from files, folders or globs as ``raw_line`` rows.

    Lines end at CR, LF or CRLF, unless ``LINE_SEP_SETTING`` is set in the session.
    """
    line_sep = spark.conf.get(LINE_SEP_SETTING, None)
    reader = spark.read.schema("raw_line string")
    return reader.text(paths, lineSep=line_sep, recursiveFileLookup=True)


@contextmanager
def numbered_lines(spark: SparkSession, paths: str | list[str]) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``file_id`` (the file path), ``line_no`` (1-based) and ``raw_line``.

    Large files are read in parallel. The first pass counts the lines in each input split, and the
    second adds the line count of the file's preceding splits to each line's position in its split.
    This avoids sorting the lines or processing a whole file in one task.

    Both passes must use the same splits. Spark's split size depends on the number of active cores,
    so that value is pinned within the ``with`` block, and the DataFrame must be consumed there.
    """
    pinned_conf = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    with settings(spark, filter_unset_settings(spark, pinned_conf)):
        lines = read_lines(spark, paths).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            "raw_line",
        )
        split_stats = lines.groupBy("file_id", "split").agg(
            count("*").alias("n"), F.max("place").alias("last_place")
        )
        last_line_no = F.sum("n").over(Window.partitionBy("file_id").orderBy("split"))
        offset = last_line_no - col("last_place")
        split_offsets = split_stats.select("file_id", "split", offset.alias("shift"))
        with materialized(spark, split_offsets) as offsets:
            lookup = (
                broadcast(offsets)
                if offsets.count() <= MAX_BROADCAST_SPLITS
                else offsets
            )
            yield lines.join(lookup, ["file_id", "split"], "left").select(
                "file_id", (col("place") + col("shift")).alias("line_no"), "raw_line"
            )
