"""Readers for the marketplace's Parquet tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptide.sources.folders import list_folder_numbers
from shoptide.sources.schemas import LOG_RENAMES, STORED_TABLES, TEXT, schema_of

# Ingested log rows with a missing or malformed day go to the ``day=undated`` partition, so that
# invalid values never end up in a partition path.
UNDATED = "undated"


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the named Parquet table from ``path``, renaming ``seller_id`` to ``merchant_id``.

    For an ingested log, a predicate links ``time_stamp`` to the ``day`` partition column. This
    lets Spark prune the other days' partitions when a query filters on a single ``time_stamp``.
    """
    schema = STORED_TABLES[name]
    if name == "user_log" and list_folder_numbers(spark, path, "version"):
        day = col("day")
        log_df = spark.read.schema(schema_of(schema, day=TEXT)).parquet(path)
        df = log_df.where((day == col("time_stamp")) | (day == UNDATED)).select(
            *schema.names
        )
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.withColumnsRenamed(LOG_RENAMES)


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored under one folder as ``<name>.parquet`` files or subfolders."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """Read a table without renaming its columns."""
        return self.spark.read.schema(STORED_TABLES[name]).parquet(self.path(name))

    @property
    def log(self) -> DataFrame:
        """The activity log, with one row per action. Identical rows are separate actions."""
        return read_table(self.spark, "user_log", self.path("user_log"))

    @property
    def feed(self) -> DataFrame:
        """The raw action feed from the collector. Rows sharing a ``record_id`` are duplicates."""
        return read_table(self.spark, "log_feed", self.path("log_feed"))

    @property
    def profiles(self) -> DataFrame:
        """User age and gender codes. A user may have zero, one or multiple rows."""
        return self.stored("user_info")

    @property
    def labelled_pairs(self) -> DataFrame:
        """Pairs of new buyer and merchant. A non-zero label indicates a repeat purchase."""
        return self.stored("train_pairs")

    @property
    def unlabelled_pairs(self) -> DataFrame:
        """Pairs of new buyer and merchant to score for repeat purchases."""
        return self.stored("test_pairs")

    @property
    def training_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The labelled pairs, the log and the profiles."""
        return self.labelled_pairs, self.log, self.profiles

    @property
    def model_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The labelled pairs, the unlabelled pairs, the log and the profiles."""
        return self.labelled_pairs, self.unlabelled_pairs, self.log, self.profiles

    @property
    def ballots(self) -> DataFrame:
        """Logged per-tree votes on held-out pairs."""
        return self.stored("tree_votes")


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Convert a few local rows, e.g. model coefficients, to a DataFrame without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
