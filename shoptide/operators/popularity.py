"""Rank items and merchants by add-to-cart, purchase and favourite counts.

Log rows are not deduplicated, and ties are broken by ascending id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, try_divide, when

from shoptide.codes import (
    ENGAGEMENT_ACTIONS,
    PAIR_KEYS,
    SALE_DAY,
    SEGMENT_KEYS,
    YOUNG_AGES,
)
from shoptide.functions.actions import is_action
from shoptide.functions.days import is_on_day
from shoptide.functions.nulls import present
from shoptide.functions.profiles import is_not_young, is_valid_profile, is_young
from shoptide.operators.joins import skew_join
from shoptide.operators.ranking import ranking_order, rank_all, top_k, top_k_per_group

DEFAULT_TOP_K = 100


def engagements(
    log: DataFrame, day: str = SALE_DAY, actions: Sequence[int] = ENGAGEMENT_ACTIONS
) -> DataFrame:
    """Filter the log to the given ``actions`` on ``day``. Clicks are excluded by default."""
    return log.filter(is_on_day(day) & is_action(actions))


def count_by(actions: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` per key, including null keys."""
    return actions.groupBy(*keys).agg(count("*").alias("n"))


def hot_items(
    log: DataFrame,
    day: str = SALE_DAY,
    actions: Sequence[int] = ENGAGEMENT_ACTIONS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return ``rank, item_id, n`` for the top ``k`` items on ``day``."""
    counts = count_by(engagements(log, day, actions), "item_id")
    return top_k(counts, ranking_order("n", "item_id"), k)


def item_ranking(
    log: DataFrame, day: str = SALE_DAY, actions: Sequence[int] = ENGAGEMENT_ACTIONS
) -> DataFrame:
    """Rank items as in :func:`hot_items`, without the top-k limit."""
    counts = count_by(engagements(log, day, actions), "item_id")
    return rank_all(counts, ranking_order("n", "item_id"))


def daily_hot_items(
    log: DataFrame, actions: Sequence[int] = ENGAGEMENT_ACTIONS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute :func:`hot_items` for every non-null ``time_stamp``, valid or not, in one pass."""
    dated_actions = log.filter(present("time_stamp") & is_action(actions))
    counts = count_by(dated_actions, "time_stamp", "item_id")
    return top_k_per_group(counts, ["time_stamp"], ranking_order("n", "item_id"), k)


def category_hot_items(log: DataFrame, day: str = SALE_DAY, k: int = 10) -> DataFrame:
    """Return the top ``k`` items per category, with each item's ``ratio`` to the category total."""
    valid_actions = engagements(log, day).filter(present("cat_id", "item_id"))
    counts = count_by(valid_actions, "cat_id", "item_id")
    totals = counts.groupBy("cat_id").agg(F.sum("n").alias("total"))
    top_items = top_k_per_group(counts, ["cat_id"], ranking_order("n", "item_id"), k)
    ratio = col("n") / col("total")
    return top_items.join(totals, "cat_id").select(
        *top_items.columns, ratio.alias("ratio")
    )


def not_young_users(profiles: DataFrame, ages: Sequence[int] = YOUNG_AGES) -> DataFrame:
    """Return the ``user_id`` of every profile that excludes its user from the young audience."""
    return profiles.filter(is_not_young(ages)).select("user_id")


def audience_counts(
    pair_counts: DataFrame, users: DataFrame, exclude: bool
) -> DataFrame:
    """Return ``merchant_id, n`` summed over ``users``, or over all other users if ``exclude`` is set.

    The input is pre-aggregated by user and merchant, so very active users add few rows to the join.
    """
    how = "left_anti" if exclude else "left_semi"
    filtered_counts = skew_join(pair_counts, users.distinct(), "user_id", how)
    return filtered_counts.groupBy("merchant_id").agg(F.sum("n").alias("n"))


def top_merchants(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` rows of ``merchant_id, n`` with the highest count."""
    return counts.orderBy(*ranking_order("n", "merchant_id")).limit(k)


def young_merchants(
    log: DataFrame,
    profiles: DataFrame,
    day: str = SALE_DAY,
    actions: Sequence[int] = ENGAGEMENT_ACTIONS,
    ages: Sequence[int] = YOUNG_AGES,
    k: int = DEFAULT_TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Return ``merchant_id, n`` for the ``k`` merchants most popular with young users.

    By default, users count as young unless a profile excludes them, even if they have no profile.
    With ``strict``, only users with a young age in a profile are counted.
    """
    if strict:
        users = profiles.filter(is_young(ages)).select("user_id")
    else:
        users = not_young_users(profiles, ages)
    pair_counts = count_by(engagements(log, day, actions), *PAIR_KEYS)
    return top_merchants(audience_counts(pair_counts, users, exclude=not strict), k)


def young_rule_breakdown(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Break down each merchant's engagements by the user's age status.

    In order of precedence, a user is excluded, young, unclear (any other profile) or has no profile.
    ``known_ratio`` is the confirmed young share of what :func:`young_merchants` counts by default.
    """
    user_statuses = profiles.groupBy("user_id").agg(
        when(bool_or(is_not_young()), "excluded")
        .when(bool_or(is_young()), "young")
        .otherwise("unclear")
        .alias("standing")
    )
    counts = count_by(engagements(log, day).filter(present("merchant_id")), *PAIR_KEYS)
    age_status = coalesce("standing", lit("no_profile"))
    totals = [
        F.sum(when(age_status == name, col("n")).otherwise(0)).alias(f"n_{name}")
        for name in ("excluded", "young", "unclear", "no_profile")
    ]
    audience_total = col("n_young") + col("n_unclear") + col("n_no_profile")
    return (
        skew_join(counts, user_statuses, "user_id", "left")
        .groupBy("merchant_id")
        .agg(*totals)
        .withColumn("known_ratio", try_divide("n_young", audience_total))
    )


def top_merchants_by_segment(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` merchants per age and gender. Users are deduplicated within a segment."""
    user_segments = (
        profiles.filter(is_valid_profile()).select("user_id", *SEGMENT_KEYS).distinct()
    )
    counts = count_by(engagements(log, day).filter(present(*PAIR_KEYS)), *PAIR_KEYS)
    totals = (
        skew_join(counts, user_segments, "user_id")
        .groupBy(*SEGMENT_KEYS, "merchant_id")
        .agg(F.sum("n").alias("n"))
    )
    return top_k_per_group(totals, SEGMENT_KEYS, ranking_order("n", "merchant_id"), k)
