"""Field parsing for raw comma-separated lines, with no quoting or trimming.

Spark's CSV reader is too permissive for these files. It would parse ``+7`` and full-width digits
as numbers and skip empty lines, which hides corrupt data and shifts line numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    rtrim,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StringType

SEPARATOR = ","


def split_fields(line: Column) -> Column:
    """Split a line into fields, including empty ones."""
    return split(line, SEPARATOR)


def strip_trailing_empty_fields(line: Column) -> Column:
    """Remove trailing empty fields from a line."""
    return when(line.endswith(SEPARATOR), rtrim(line, lit(SEPARATOR))).otherwise(line)


def has_fewer_fields(line: Column, min_fields: int) -> Column:
    """Return whether the line has fewer than ``min_fields`` fields, without splitting it."""
    return substring_index(line, SEPARATOR, min_fields - 1) == line


def first_field(line: Column) -> Column:
    """Return the text before the first comma."""
    return substring_index(line, SEPARATOR, 1)


def is_numeric_line(line: Column) -> Column:
    """Return whether the line has only ASCII digits and commas, so needs no per-field regex."""
    return line.rlike(r"\A[0-9,]*\z")


def cast_field(field: Column, data_type: DataType, line_is_numeric: Column) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or invalid for the type.

    Strings are kept as is. Integers must be ASCII digits with an optional leading minus sign.
    ``line_is_numeric`` is the result of :func:`is_numeric_line` for the field's line.
    """
    if isinstance(data_type, StringType):
        return when(field != "", field)
    is_integer = (field != "") & (line_is_numeric | field.rlike(r"\A-?[0-9]+\z"))
    return when(is_integer, field.try_cast(data_type))


def with_pushdown_barrier(*columns: Column) -> Column:
    """Project the named columns while blocking predicate pushdown through the projection.

    Otherwise Spark pushes downstream filters below it and re-splits the line for each condition.
    """
    return inline(array(struct(*columns)))
