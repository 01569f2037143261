"""Versioned Parquet tables that support appends and upserts without rewriting existing data."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, pmod, xxhash64
from pyspark.sql.types import StructType

from shoptide.operators.joins import skew_join
from shoptide.operators.ranking import top_k_per_group
from shoptide.sources.folders import (
    escape_glob,
    make_folder,
    glob_paths,
    list_folder_numbers,
    publishing,
)
from shoptide.sources.schemas import INT, LONG, schema_of
from shoptide.sources.sinks import write_table
from shoptide.sources.tables import small_table

# Compaction threshold: readers never have to merge more than this many change sets.
CHANGES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec: partitions rows by ``number`` modulo ``count``, sorted by ``order``."""

    number: Column
    count: int
    order: Sequence[str]

    @classmethod
    def by_hash(
        cls, spark: SparkSession, path: str, count: int, order: Sequence[str]
    ) -> "Buckets":
        """Bucket by the hash of ``order[0]``. An existing store at ``path`` keeps its bucket count."""
        if not list_folder_numbers(spark, path, "buckets"):
            if glob_paths(spark, f"{escape_glob(path)}/*/snapshots"):
                raise FileExistsError(
                    f"{path} holds a store without buckets. Start a new one."
                )
            make_folder(spark, f"{path}/buckets={count}")
        return cls(
            xxhash64(order[0]), list_folder_numbers(spark, path, "buckets")[0], order
        )

    def column(self) -> Column:
        return pmod(self.number, self.count).cast("int")

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``bucket`` and rebalance, so a small bucket goes to one task and a skewed one is split."""
        return df.withColumn("bucket", self.column()).hint("rebalance", "bucket")

    def of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return [bucket for (bucket,) in df.select(self.column()).distinct().collect()]


class Versions:
    """A folder of immutable ``version=N`` Parquet folders, each written atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: Buckets | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.buckets = buckets

    def numbers(self, before: int | None = None) -> list[int]:
        versions = list_folder_numbers(self.spark, self.path, "version")
        return [version for version in versions if before is None or version < before]

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version. Input with a ``bucket`` column is assumed partitioned and not reshuffled."""
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        if self.buckets is None:
            write_table(df.select(*columns), self.folder(version))
            return
        if "bucket" in df.columns:
            bucketed_df = df.select(*columns, "bucket")
        else:
            bucketed_df = self.buckets.deal(df.select(*columns))
        sorted_df = bucketed_df.sortWithinPartitions("bucket", *self.buckets.order)
        with publishing(self.spark, self.folder(version)) as staging_path:
            sorted_df.write.partitionBy("bucket").parquet(staging_path)

    def read(
        self,
        versions: Sequence[int] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the given versions (all by default), including the ``version`` column.

        If ``buckets`` is given, all other buckets are pruned from the scan.
        """
        schema = schema_of(self.schema, version=LONG)
        versions = self.numbers() if versions is None else versions
        if not versions:
            return small_table(self.spark, [], schema)
        folders = [escape_glob(self.folder(version)) for version in versions]
        reader = self.spark.read.schema(
            schema_of(schema, bucket=INT) if self.buckets else schema
        )
        df = reader.option("basePath", self.path).parquet(*folders)
        if buckets is not None:
            df = df.filter(col("bucket").isin(list(buckets)))
        return df.select(*schema.names)


class LayeredTable(ABC):
    """A merge-on-read table made up of the latest snapshot and the change sets written since.

    Versions are immutable, so an interrupted write always leaves a readable table and readers are
    isolated from later writes. The cost of writing a change set depends only on its own size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: Buckets | None = None,
    ):
        self.snapshots = Versions(spark, f"{path}/snapshots", schema, buckets)
        self.changes = Versions(spark, f"{path}/changes", schema, buckets)

    @abstractmethod
    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current table, optionally restricted to ``buckets``."""

    def latest_version(self) -> int:
        """Return the highest version written, or -1 for a new table."""
        return max(self.snapshots.numbers() + self.changes.numbers(), default=-1)

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents with a snapshot of ``df``. Duplicate keys are allowed."""
        self.snapshots.write(version, df)

    def superseded(self) -> list[str]:
        """Return the obsolete version folders, for a retention policy to remove."""
        snapshot_versions, change_versions = self._current()
        return [
            layer.folder(version)
            for layer, active_versions in (
                (self.snapshots, snapshot_versions),
                (self.changes, change_versions),
            )
            for version in layer.numbers()
            if version not in active_versions
        ]

    def _fold_changes(self) -> None:
        change_versions = self._current()[1]
        if len(change_versions) >= CHANGES_PER_SNAPSHOT:
            self.replace(change_versions[-1], self.read())

    def _current(self, before: int | None = None) -> tuple[list[int], list[int]]:
        snapshot_versions = self.snapshots.numbers(before)[-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version
            for version in self.changes.numbers(before)
            if version > base_version
        ]


class AppendOnlyTable(LayeredTable):
    """A table whose change sets append rows. The latest change set is always readable on its own."""

    def append(self, version: int, df: DataFrame) -> None:
        self._fold_changes()
        self.changes.write(version, df)

    def read(
        self, buckets: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` its latest version."""
        snapshot_versions, change_versions = self._current(before)
        df = self.snapshots.read(snapshot_versions, buckets).union(
            self.changes.read(change_versions, buckets)
        )
        return df.drop("version")


class KeyedTable(LayeredTable):
    """A table whose change sets upsert rows by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: Buckets | None = None,
    ):
        super().__init__(spark, path, schema, buckets)
        self.keys = list(keys)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, replacing all rows with a matching key. Its keys must be unique and non-null."""
        self.changes.write(version, df)
        self._fold_changes()

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        snapshot_versions, change_versions = self._current()
        snapshot_df = self.snapshots.read(snapshot_versions, buckets).drop("version")
        if not change_versions:
            return snapshot_df
        changes_df = self.changes.read(change_versions, buckets)
        if len(change_versions) > 1:
            changes_df = top_k_per_group(changes_df, self.keys, [desc("version")], 1)
        unchanged_df = skew_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(*snapshot_df.columns).union(
            changes_df.select(*snapshot_df.columns)
        )


def superseded_folders(spark: SparkSession, store: str) -> list[str]:
    """Return the :meth:`LayeredTable.superseded` folders of all tables in a store or streaming job."""
    patterns = [f"{escape_glob(store)}{'/*' * depth}/snapshots" for depth in range(3)]
    paths = [path for pattern in patterns for path in glob_paths(spark, pattern)]
    tables = [
        AppendOnlyTable(spark, path.removesuffix("/snapshots"), StructType())
        for path in paths
    ]
    return [folder for table in tables for folder in table.superseded()]
