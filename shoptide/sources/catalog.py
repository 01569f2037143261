"""Register files as tables or views so that analysts can query them with SQL."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Input CSV files have a header row and use no quoting.
FORMAT_OPTIONS = {"parquet": {}, "orc": {}, "csv": {"header": "true", "quote": ""}}


def declare_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    file_format: str = "parquet",
    permanent: bool = False,
) -> None:
    """Register the files at ``path`` under the given name and schema, without copying them.

    Creates a session-scoped temporary view by default. If ``permanent`` is set, creates an
    external table in the session catalog instead, so dropping it does not delete the files.
    """
    options = FORMAT_OPTIONS[file_format]
    if permanent:
        spark.catalog.createTable(name, path, file_format, schema, **options)
    else:
        spark.read.load(path, file_format, schema, **options).createOrReplaceTempView(
            name
        )
