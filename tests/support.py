"""Helpers that build small tables and compare results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptide.sources.schemas import STORED_TABLES
from shoptide.stores.keyed_table import Versions

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(folder_end: str, after_writing: bool = False) -> Iterator[None]:
    """Raise `Stopped` just before or after writing a version whose path ends with `folder_end`."""
    original_write = Versions.write

    def write_or_fail(versions: Versions, version: int, df: DataFrame) -> None:
        should_fail = versions.folder(version).endswith(folder_end)
        if after_writing or not should_fail:
            original_write(versions, version, df)
        if should_fail:
            raise Stopped

    with patch.object(Versions, "write", write_or_fail):
        yield


def write_parquet(path: Path, records: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all stored tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in STORED_TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(directory: Path | str) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each stored table."""
    connection = duckdb.connect()
    for name in STORED_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float columns, then their float columns, with nulls first."""

    def sort_key(record: tuple) -> tuple:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in record
        ]
        return non_float_key, [value for value in record if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
