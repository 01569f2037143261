"""Ingest the feed into a typed landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoptide.functions.actions import is_late
from shoptide.sources.folders import exists
from shoptide.sources.schemas import FLAG, LOG, RECORD_METADATA, schema_of
from shoptide.sources.tables import small_table
from shoptide.streaming.feed import FeedJob, deduplicate_records

LANDED_SCHEMA = schema_of(RECORD_METADATA, LOG, is_late=FLAG)


def build_append_writer(records_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet stream writer. The file sink's metadata log ensures exactly-once appends."""
    return records_df.writeStream.format("parquet").option("path", path)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`build_append_writer`, which is empty before the first write."""
    if not exists(spark, path):
        return small_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


class LogLanding(FeedJob):
    """Append each record, unchanged, to a log table exactly once and flag late arrivals."""

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        flagged_df = deduplicate_records(feed_df).withColumn("is_late", is_late())
        return {"log": build_append_writer(flagged_df, f"{self.folder}/log")}

    def read(self) -> DataFrame:
        return read_appended(self.spark, f"{self.folder}/log", LANDED_SCHEMA)
