"""Scratch space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoptide.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder in local mode only."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    path = f"{get_checkpoint_folder(spark)}/shoptide-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint to shared storage to truncate lineage, preserving partitioning and row order."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))
    return table.checkpoint()


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics for deciding whether to use a broadcast join.
    """
    return _round_trip_parquet(table.sparkSession, table)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build``, then delete its materialized intermediates."""
    intermediate_folders: list[str] = []
    token = _working_folders.set(intermediate_folders)
    try:
        try:
            result = build()
        finally:
            _working_folders.reset(token)
        return _round_trip_parquet(spark, result)
    finally:
        for folder in intermediate_folders:
            _delete_folder(spark, folder)


def release(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`, ignoring other DataFrames."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            _delete_folder(table.sparkSession, folder)


@contextmanager
def materialized(spark: SparkSession, table: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Intended for long-running jobs."""
    materialized_df = _round_trip_parquet(spark, table)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def _round_trip_parquet(spark: SparkSession, table: DataFrame) -> DataFrame:
    folder = create_scratch_folder(spark)
    try:
        table.write.parquet(f"{folder}/rows")
    except Exception:
        _delete_folder(spark, folder)
        raise
    materialized_df = spark.read.schema(table.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    _working_folders.get([]).append(folder)
    return materialized_df


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)
