"""Column expressions for null checks."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def present(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def null_count(*columns: str) -> Column:
    """Count how many of the columns are null in each row."""
    return reduce(
        operator.add, (col(column).isNull().cast("int") for column in columns)
    )
