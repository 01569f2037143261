"""The typed log table, partitioned by day and loaded incrementally from source files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from shoptide.functions.days import DATES, day_of_year, is_on_day
from shoptide.operators.parsing import fail_on_log_errors, parse_log
from shoptide.sources.folders import list_files, escape_glob, publishing
from shoptide.sources.schemas import LOG_RENAMES, LONG, TEXT, USER_LOG, schema_of
from shoptide.sources.scratch import materialized
from shoptide.sources.tables import UNDATED, small_table
from shoptide.sources.text import numbered_lines
from shoptide.stores.keyed_table import Versions

logger = logging.getLogger(__name__)

# Stored column names match the user_log schema, so every query can read this table.
LOG_TABLE_SCHEMA = schema_of(schema_of(file_id=TEXT, line_no=LONG), USER_LOG)
LOADED_FILES_SCHEMA = schema_of(file=TEXT, size=LONG, modified=LONG)
# Location of each load's file manifest. The leading underscore hides it from data readers.
MANIFEST_PATH = "_load/files"
# Larger inputs are loaded in batches, so the full file list is never held in memory.
FILES_PER_LOAD = 100_000


class LogTable:
    """One ``version=N/day=MMdd`` partition per load and day. Rows record their source file and line.

    Each load is committed atomically with its manifest, and a file in any manifest is never
    reloaded. Reruns are therefore idempotent, whether the previous run was interrupted or succeeded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.loads = Versions(spark, path, schema_of(LOG_TABLE_SCHEMA, day=TEXT))

    def load(self, source_path: str, strict: bool = False) -> int:
        """Load new, non-empty files and return the number loaded.

        Logs a warning if the size or modification time of a previously loaded file has changed.
        With ``strict``, a changed file or a malformed line raises an error.
        """
        source_files = list_files(self.spark, source_path)
        count = 0
        last_file = ""
        with materialized(
            self.spark, self._not_loaded(source_files, strict)
        ) as new_files:
            while (
                batch := new_files.filter(col("file") > last_file)
                .orderBy("file")
                .take(FILES_PER_LOAD)
            ):
                self._load(batch, strict)
                count, last_file = count + len(batch), batch[-1].file
        return count

    def read(self, day: str | None = None) -> DataFrame:
        """Read all rows, or only those of one ``time_stamp``, pruning the other day partitions."""
        df = self.loads.read()
        if day is not None:
            df = df.filter(
                (col("day") == (day if day in DATES else UNDATED)) & is_on_day(day)
            )
        return df.select(*LOG_TABLE_SCHEMA.names).withColumnsRenamed(LOG_RENAMES)

    def _load(self, new_files: Sequence[Row], strict: bool) -> None:
        folder = self.loads.folder(max(self.loads.numbers(), default=-1) + 1)
        paths = [escape_glob(row.file) for row in new_files]
        with numbered_lines(self.spark, paths) as lines, publishing(
            self.spark, folder
        ) as staging_path:
            day = when(day_of_year().isNotNull(), col("time_stamp")).otherwise(UNDATED)
            parsed_df = parse_log(fail_on_log_errors(lines) if strict else lines)
            log_df = parsed_df.toDF(*LOG_TABLE_SCHEMA.names).withColumn("day", day)
            # Rebalancing coalesces a low-volume day into one file and splits the sale day across tasks.
            log_df.hint("rebalance", "day").write.partitionBy("day").parquet(
                staging_path
            )
            manifest = small_table(self.spark, new_files, LOADED_FILES_SCHEMA)
            manifest.coalesce(1).write.parquet(f"{staging_path}/{MANIFEST_PATH}")

    def _not_loaded(self, source_files: DataFrame, strict: bool) -> DataFrame:
        manifest_paths = [
            escape_glob(f"{self.loads.folder(n)}/{MANIFEST_PATH}")
            for n in self.loads.numbers()
        ]
        if not manifest_paths:
            return source_files
        file_metadata = struct("size", "modified")
        loaded_files = self.spark.read.schema(LOADED_FILES_SCHEMA).parquet(
            *manifest_paths
        )
        if not loaded_files.filter(isnull("size")).isEmpty():
            raise FileExistsError(
                f"{self.loads.path} lists its files in an older form."
            )
        joined_df = source_files.join(
            loaded_files.select("file", file_metadata.alias("loaded")), "file", "left"
        )
        changed_files = joined_df.filter(file_metadata != col("loaded"))
        count, example = changed_files.agg(F.count("*"), F.min("file")).first()
        if count:
            message = f"Files that changed after they were loaded: {count}, such as {example}."
            if strict:
                raise FileExistsError(message)
            logger.warning("%s They are not loaded again.", message)
        return joined_df.filter(isnull("loaded")).drop("loaded")
