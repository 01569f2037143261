"""Column expressions for tree ensemble votes. Classes are 1 (positive) and -1 (negative)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, when


def as_sign(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise -1."""
    return when(condition, 1).otherwise(-1)


def count_positive_votes(votes: Column) -> Column:
    """Count votes above 0. Null elements are ignored, and a null array returns 0."""
    return coalesce(array_size(F.filter(votes, lambda vote: vote > 0)), lit(0))


def count_negative_votes(votes: Column) -> Column:
    """Count votes below 0. Null elements are ignored, and a null array returns 0."""
    return coalesce(array_size(F.filter(votes, lambda vote: vote < 0)), lit(0))
