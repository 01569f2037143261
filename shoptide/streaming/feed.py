"""Streaming feed reader and base classes for exactly-once streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptide.session import settings, filter_unset_settings
from shoptide.sources.folders import is_file, escape_glob
from shoptide.sources.schemas import FEED, LOG_RENAMES
from shoptide.stores.keyed_table import Buckets, KeyedTable

# RocksDB stores state on executor disks, so the state can far exceed executor memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Split a large backlog into bounded micro-batches, so a restart reprocesses at most one.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": 64 << 30}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet feed files, or a single file, as a streaming DataFrame."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )
    reader = spark.readStream.schema(FEED).options(**rate_limit)
    # The streaming file source requires a directory or a glob, so convert a file path to a glob.
    pattern = f"{escape_glob(path[:-1])}[{path[-1]}]" if is_file(spark, path) else path
    return reader.parquet(pattern).withColumnsRenamed(LOG_RENAMES)


def first_seen(df: DataFrame, key_columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, which defaults to all columns.

    Filter before calling this, as every key is retained in the state store. Streaming
    ``dropDuplicates`` has no partial aggregation and would shuffle all duplicates of a hot key to
    one task, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    locally_deduplicated_df = df.mapInArrow(deduplicate_batches, df.schema.toNullable())
    return locally_deduplicated_df.dropDuplicates(list(key_columns or df.columns))


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Drop redelivered records by deduplicating on ``record_id``."""
    return first_seen(records_df, ["record_id"])


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Execute a replayed batch whose output is already written, so its state still advances."""
    batch_df.write.format("noop").mode("append").save()


class FeedJob(ABC):
    """A resumable streaming job that stores its checkpoints and output in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def start(
        self,
        feed_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the streaming queries with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, the queries process all available data and then stop.
        ``state_partitions`` defaults to the session's shuffle partition count and cannot be changed
        after the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf_overrides = filter_unset_settings(self.spark, STATE_SETTINGS)
        if state_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = state_partitions
        writers = self.writers(feed_df)
        checkpoint_dir = f"{self.folder}/checkpoints"
        with settings(self.spark, conf_overrides):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(
        self,
        feed_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Call :meth:`start`, await termination and return the output.

        If any query fails, all queries are stopped.
        """
        queries = self.start(feed_df, interval, state_partitions)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.read()


class TableJob(FeedJob):
    """A job that commits each micro-batch as one version of a :class:`KeyedTable`."""

    schema: StructType
    keys: Sequence[str]

    def __init__(
        self, spark: SparkSession, folder: str, buckets: Buckets | None = None
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.keys, buckets
        )

    @abstractmethod
    def changes(self, feed_df: DataFrame) -> DataFrame:
        """Return a stream of the rows inserted or updated in each micro-batch."""

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df`` as table version ``batch_id``.

        Overrides must evaluate ``changes_df`` only once and commit the version as their last step.
        """
        self.table.upsert(batch_id, changes_df)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.changes(feed_df).writeStream.outputMode("update")
        return {"table": writer.foreachBatch(self._publish_once)}

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish_once(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.latest_version():
            self.publish(changes_df, batch_id)
        else:
            write_to_noop_sink(changes_df)
