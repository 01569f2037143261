"""The operators' shared document schema, and helpers for joining results back to input rows.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Unless an operator
states otherwise:

- Null text is treated as an empty string.
- Documents are ordered by ``doc_id``, nulls last. A hash of the text breaks ties.
- Rows with the same id and text are duplicates of one document. Each receives its result.
- Other columns pass through, unless a result column with the same name overwrites them.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shoptide.operators.joins import skew_join
from shoptide.session import settings

# Composite key that identifies a document and defines its sort order. Both columns are non-null.
DOC_KEY = ["id_key", "text_key"]
# Language-agnostic word pattern: any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def key_columns(content_columns: Sequence[str] = ("text",)) -> list[Column]:
    """Build the ``DOC_KEY`` columns from ``doc_id`` and a content hash that breaks id ties."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id_key"),
        xxhash64(doc_id.isNull(), *content_columns).alias("text_key"),
    ]


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def bytes_or_empty(column: str = "text") -> Column:
    """Return the column's UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(column, lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often a lambda references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Left join ``results`` onto ``docs`` by ``DOC_KEY``. Unmatched rows get nulls."""
    result_columns = [name for name in results.columns if name not in DOC_KEY]
    keyed_df, original_columns = _key_and_alias_columns(docs, content_columns)
    passthrough_columns = [
        column
        for name, column in original_columns
        if name.lower() not in result_columns
    ]
    return skew_join(keyed_df, results, DOC_KEY, "left").select(
        *passthrough_columns, *result_columns
    )


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``DOC_KEY`` is not in ``keys`` (anti join)."""
    keyed_df, original_columns = _key_and_alias_columns(docs, ("text",))
    return skew_join(keyed_df, keys, DOC_KEY, "left_anti").select(
        *(column for _, column in original_columns)
    )


def select_unique_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is in ``keys``, deduplicated deterministically."""
    keyed_df, original_columns = _key_and_alias_columns(docs, ("text",))
    tiebreaker = xxhash64(
        *(column.cast("string") for name, column in original_columns if name != "text")
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker))
    deduplicated_df = keyed_df.withColumn("listing", row_number).filter(
        col("listing") == 1
    )
    return deduplicated_df.join(keys, DOC_KEY, "left_semi").select(
        *(column for _, column in original_columns)
    )


def merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into sorted ``spans`` per ``DOC_KEY``."""
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window))
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when a write finishes instead of waiting for GC."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _key_and_alias_columns(
    docs: DataFrame, content_columns: Sequence[str]
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Return keyed rows with positional aliases, and ``(name, column)`` pairs to restore the names."""
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    keyed_df = docs.select(*key_columns(content_columns), "*").toDF(*DOC_KEY, *aliases)
    name_pairs = zip(docs.columns, aliases, strict=True)
    return keyed_df, [(name, col(alias).alias(name)) for name, alias in name_pairs]
