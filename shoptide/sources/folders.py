"""File and folder utilities for Hadoop-compatible file systems."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_folder_numbers(
    spark: SparkSession, path: str, partition_key: str
) -> list[int]:
    """Return the sorted integer values of the ``<partition_key>=N`` folders under ``path``."""
    folders = glob_paths(spark, f"{escape_glob(path)}/{partition_key}=*")
    return sorted(int(folder.rpartition("=")[2]) for folder in folders)


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return ``file, size, modified`` for each non-empty file, without opening any of them."""
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    metadata = files.select("path", "length", unix_millis("modificationTime"))
    return metadata.toDF("file", "size", "modified")


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten."""
    count, digest = (
        list_files(spark, paths).agg(F.count("*"), bit_xor(xxhash64("*"))).first()
    )
    return f"{count} files, digest {digest}"


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path exists. Jobs never overwrite prior results."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"The output folder {path} already exists.")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    Any existing output is therefore complete, so an interrupted job can resume. The staging name
    starts with an underscore, so Spark's readers ignore it if a killed job leaves it behind.
    """
    require_absent(spark, path)
    file_system, target = resolve_hadoop_path(spark, path)
    parent = file_system.makeQualified(target).getParent().toString().rstrip("/")
    staging_path = f"{parent}/_draft-{uuid4().hex}"
    _, staging = resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        require_absent(spark, path)
        if not file_system.rename(staging, target):
            raise OSError(f"Could not rename {staging_path} to {path}.")
    finally:
        file_system.delete(staging, True)


def claim_workspace(spark: SparkSession, path: str, description: str) -> None:
    """Write a run marker to a resumable workspace, or raise if it belongs to a different run."""
    marker_path = f"{path}/_run.txt"
    file_system, marker = resolve_hadoop_path(spark, marker_path)
    if not file_system.exists(marker):
        with publishing(spark, marker_path) as staging_path:
            with closing(
                file_system.create(resolve_hadoop_path(spark, staging_path)[1])
            ) as stream:
                stream.write(description.encode())
    with closing(file_system.open(marker)) as stream:
        if stream.readAllBytes() != description.encode():
            raise FileExistsError(f"{path} holds a run with other inputs or settings.")
