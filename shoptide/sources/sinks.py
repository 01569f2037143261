"""Output writers. Each fails if the target exists and publishes its output only when complete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptide.sources.folders import escape_glob, publishing


def write_lines(
    table: DataFrame,
    line_col: Column,
    sort_cols: Sequence[Column | str],
    path: str,
    compression: str | None = None,
) -> None:
    """Write one UTF-8 line per row, sorted by ``sort_cols`` across part files in filename order."""
    with publishing(table.sparkSession, path) as staging_path:
        table.orderBy(*sort_cols).select(line_col).write.text(
            staging_path, compression=compression
        )


def write_csv(table: DataFrame, path: str, single_file: bool = False) -> None:
    """Write UTF-8 CSV with a header, encoding nulls as empty fields.

    ``single_file`` writes all rows in one task, so use it only for output consumed by a
    single-machine tool. Upstream stages still run in parallel.
    """
    with publishing(table.sparkSession, path) as staging_path:
        (table.repartition(1) if single_file else table).write.csv(
            staging_path, header=True
        )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header or type mismatch."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_table(table: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet."""
    with publishing(table.sparkSession, path) as staging_path:
        table.write.parquet(staging_path)


def write_and_read_table(table: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with :func:`write_table` and read it back from ``path``."""
    write_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(escape_glob(path))
