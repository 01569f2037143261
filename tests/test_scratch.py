"""Tests that intermediate tables are deleted once the result that uses them is materialized."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from shoptide.sources.scratch import materialize, materialize_result


def get_storage_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_result_deletes_intermediate_tables_but_keeps_input(spark):
    input_df = materialize(spark.range(10))
    intermediate_dirs = []

    def build_evens() -> DataFrame:
        evens_df = materialize(input_df.filter("id % 2 = 0"))
        intermediate_dirs.append(get_storage_dir(evens_df))
        return evens_df

    def build_large_evens() -> DataFrame:
        evens_df = materialize_result(spark, build_evens)
        intermediate_dirs.append(get_storage_dir(evens_df))
        assert [path.exists() for path in intermediate_dirs] == [False, True]
        return evens_df.filter("id > 4")

    result_df = materialize_result(spark, build_large_evens)
    assert not any(path.exists() for path in intermediate_dirs)
    assert sorted(result_df.collect()) == [(6,), (8,)] and input_df.count() == 10


def test_materialize_result_deletes_intermediate_tables_on_failure(spark):
    intermediate_dirs = []

    def failing_build() -> DataFrame:
        intermediate_dirs.append(get_storage_dir(materialize(spark.range(3))))
        raise ValueError("Stopped halfway.")

    with pytest.raises(ValueError, match="halfway"):
        materialize_result(spark, failing_build)
    assert not intermediate_dirs[0].exists()
