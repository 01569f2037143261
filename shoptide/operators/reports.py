"""The three text reports, computed directly from raw lines.

Fields are compared as strings and never cast, so ``007`` and ``7`` are different items and reports
show ids exactly as they appear in the source file. Trailing empty fields are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, length, size, when

from shoptide.codes import UNKNOWN_AGE, UNKNOWN_GENDER, YOUNG_AGES
from shoptide.functions.days import is_on_day
from shoptide.functions.fields import (
    with_pushdown_barrier,
    has_fewer_fields,
    split_fields,
    strip_trailing_empty_fields,
)
from shoptide.functions.report_lines import (
    format_merchant_line,
    format_rank_line,
    format_share_line,
)
from shoptide.operators.demographics import shares
from shoptide.operators.popularity import (
    DEFAULT_TOP_K,
    audience_counts,
    count_by,
    top_merchants,
)
from shoptide.operators.ranking import ranking_order, top_k
from shoptide.sources.schemas import LOG, PROFILES


def is_short_log_line() -> Column:
    """Return whether the line has fewer than seven fields, making it unusable for any report."""
    return has_fewer_fields(strip_trailing_empty_fields(col("raw_line")), len(LOG))


def count_log_lines(
    log_lines: DataFrame, keys: Sequence[str], day: str, actions: Sequence[int]
) -> DataFrame:
    """Return the count ``n`` of lines matching ``day`` and ``actions``, grouped by ``keys``.

    Lines with too few fields are counted in the same pass, in a single row where ``short`` is true.
    """
    # Prefilter with a substring match on the day to avoid splitting most lines.
    candidates = log_lines.filter(
        col("raw_line").contains(f",{day},") | is_short_log_line()
    )
    is_short = col("n_fields") < len(LOG)
    is_match = is_on_day(day) & col("action_type").isin(*map(str, actions))
    filtered_df = _named_fields(candidates, LOG.names).filter(is_short | is_match)
    keyed_df = filtered_df.withColumns({key: when(~is_short, col(key)) for key in keys})
    return count_by(keyed_df.withColumn("short", is_short), "short", *keys)


def hot_items_report(item_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return ``rank, item, n, line`` for the top ``k`` items by count."""
    return top_k(item_counts, ranking_order("n", "item_id"), k).select(
        "rank", col("item_id").alias("item"), "n", format_rank_line().alias("line")
    )


def young_merchants_report(
    pair_counts: DataFrame, profile_lines: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``merchant, n, line`` for the top ``k`` merchants by young users' action count.

    A user is excluded if any of their profiles has a single-character age outside ``YOUNG_AGES``.
    """
    age = col("age_range")
    is_not_young = (length(age) == 1) & ~age.isin(*map(str, YOUNG_AGES))
    excluded_users = (
        _parse_profile_lines(profile_lines).filter(is_not_young).select("user_id")
    )
    return top_merchants(
        audience_counts(pair_counts, excluded_users, exclude=True), k
    ).select(
        col("merchant_id").alias("merchant"), "n", format_merchant_line().alias("line")
    )


def buyer_share_report(buyers: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """``dim, bucket, n, ratio, line`` for each gender and age bucket among the buyers."""
    age, gender = col("age_range"), col("gender")
    is_valid = ~age.isin("", str(UNKNOWN_AGE)) & (gender != str(UNKNOWN_GENDER))
    return shares(
        buyers, _parse_profile_lines(profile_lines).filter(is_valid)
    ).withColumn("line", format_share_line())


def _parse_profile_lines(profile_lines: DataFrame) -> DataFrame:
    return _named_fields(profile_lines, PROFILES.names).filter(
        col("n_fields") == len(PROFILES)
    )


def _named_fields(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    split_df = lines.select(
        split_fields(strip_trailing_empty_fields(col("raw_line"))).alias("fields")
    )
    field_cols = [
        get("fields", index).alias(name) for index, name in enumerate(column_names)
    ]
    return split_df.select(
        with_pushdown_barrier(*field_cols, size("fields").alias("n_fields"))
    )
