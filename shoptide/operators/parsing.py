"""Parse raw lines into typed rows.

The input is a DataFrame with a ``raw_line`` column. Other columns, such as ``file_id`` and
``line_no``, are passed through. A malformed field becomes null without affecting the other fields.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    format_string,
    get,
    least,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from shoptide.codes import ACTIONS, PAIR_KEYS
from shoptide.functions.days import day_of_year
from shoptide.functions.fields import (
    with_pushdown_barrier,
    first_field,
    is_numeric_line,
    split_fields,
    cast_field,
)
from shoptide.functions.profiles import is_not_young, is_valid_profile
from shoptide.operators.joins import skew_join
from shoptide.sources.schemas import LABELLED_PAIRS, LOG, LONG, PROFILES

HEADER_PREFIX = "user_id"
# Errors on lines that contain no action, and so cannot affect results.
IGNORABLE_ERRORS = ("blank", "repeated_header")


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse lines into the log's seven typed columns, skipping empty lines and headers."""
    return _parse_by_position(lines, LOG)


def parse_profiles(lines: DataFrame) -> DataFrame:
    """``user_id, age_range, gender`` for each line that is neither empty nor a header."""
    return _parse_by_position(lines, PROFILES)


def with_profile_flags(profiles: DataFrame) -> DataFrame:
    """Add flags showing how the merchant ranking and the buyer shares filter each profile."""
    return profiles.withColumns(
        {"not_young": is_not_young(), "valid_for_shares": is_valid_profile()}
    )


def pair_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (line 1), its column positions, and whether it is ``usable``.

    Positions are 1-based, and 0 means absent. A header is usable if it contains both id columns.
    """
    column_names = split_fields(col("raw_line"))
    positions = [
        array_position(column_names, name).cast("int").alias(name)
        for name in LABELLED_PAIRS.names
    ]
    headers = lines.filter(col("line_no") == 1).select(
        "file_id", col("raw_line").alias("header"), struct(*positions).alias("places")
    )
    return headers.withColumn(
        "usable", least(*(f"places.{name}" for name in PAIR_KEYS)) > 0
    )


def parse_pairs(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, kind, user_id, merchant_id, label``, found by each file's own header.

    ``kind`` is ``train`` for files with a label column and ``test`` for the others. Files without
    a usable header give no rows, and neither do empty lines and repeats of the header.
    """
    line = col("raw_line")
    with_headers = skew_join(lines, pair_headers(lines).filter("usable"), "file_id")
    split_df = _split_lines(with_headers.filter((line != "") & (line != col("header"))))
    kind = when(col("places.label") > 0, "train").otherwise("test")
    values = [
        _parse_field(col("places")[field.name] - 1, field) for field in LABELLED_PAIRS
    ]
    return split_df.select(
        "file_id", "line_no", kind.alias("kind"), with_pushdown_barrier(*values)
    )


def with_log_errors(lines: DataFrame) -> DataFrame:
    """Validate numbered log lines and add an error ``reason``, which is null for valid lines.

    Only the first matching reason is reported. An empty field is a missing value, not an error.
    """
    line = col("raw_line")
    raw_fields = {name: get("fields", index) for index, name in enumerate(LOG.names)}
    is_header = first_field(line) == HEADER_PREFIX
    id_cols = [col(field.name) for field in LOG if field.dataType == LONG]
    bad_id_checks = [
        (raw_id != "") & cast_field(raw_id, LONG, col("plain")).isNull()
        for raw_id in id_cols
    ]
    reason = (
        when(is_header & (col("line_no") == 1), None)
        .when(line == "", "blank")
        .when(is_header, "repeated_header")
        .when(size("fields") < len(LOG), "too_few_fields")
        .when(size("fields") > len(LOG), "too_many_fields")
        .when(reduce(operator.or_, bad_id_checks), "bad_id")
        .when((col("time_stamp") != "") & day_of_year().isNull(), "bad_day")
        .when(~col("action_type").isin("", *map(str, ACTIONS)), "bad_action")
    )
    split_df = _split_lines(lines).withColumns(raw_fields)
    return split_df.select(
        *lines.columns, with_pushdown_barrier(reason.alias("reason"))
    )


def fail_on_log_errors(lines: DataFrame) -> DataFrame:
    """Pass numbered lines through, failing with the file and line number when a malformed one is read."""
    reason = col("reason")
    message = format_string("Malformed line %d of %s: %s", "line_no", "file_id", reason)
    raise_if_malformed = when(~reason.isin(*IGNORABLE_ERRORS), raise_error(message))
    return (
        with_log_errors(lines)
        .withColumn("raw_line", raise_if_malformed.otherwise(col("raw_line")))
        .drop("reason")
    )


def _parse_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    line = col("raw_line")
    passthrough_cols = [column for column in lines.columns if column != "raw_line"]
    values = [_parse_field(index, field) for index, field in enumerate(schema)]
    split_df = _split_lines(
        lines.filter((line != "") & (first_field(line) != HEADER_PREFIX))
    )
    return split_df.select(*passthrough_cols, with_pushdown_barrier(*values))


def _split_lines(lines: DataFrame) -> DataFrame:
    line = col("raw_line")
    return lines.withColumns(
        {"fields": split_fields(line), "plain": is_numeric_line(line)}
    )


def _parse_field(index: Column | int, field: StructField) -> Column:
    return cast_field(get("fields", index), field.dataType, col("plain")).alias(
        field.name
    )
