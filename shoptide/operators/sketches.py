"""Approximate aggregations using sketches whose size does not grow with the log."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
)

from shoptide.codes import ENGAGEMENT_ACTIONS
from shoptide.functions.actions import is_action, is_purchase
from shoptide.functions.days import day_of_year
from shoptide.functions.nulls import present
from shoptide.sources.schemas import ACTIVITY

# A HyperLogLog sketch of precision p has 2**p registers and a standard error of 1.04 / 2**(p / 2):
# 1.6% in 4 KiB for a merchant, and 0.8% in 16 KiB for a day.
MERCHANT_PRECISION = 12
DAY_PRECISION = 14
DAYS_PER_WEEK = 7
# Per-partition frequent-item sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256
# Tracking TRACKED_PER_SHARE / min_share items keeps count error under min_share / 4 of the total.
TRACKED_PER_SHARE = 14


def merchant_reach(log: DataFrame, precision: int = MERCHANT_PRECISION) -> DataFrame:
    """Return exact ``n_actions`` and approximate distinct visitor and buyer counts per merchant."""

    def estimate_distinct(user_ids: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(user_ids, precision))

    user_id = col("user_id")
    return (
        log.filter(present("merchant_id"))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("n_actions"),
            estimate_distinct(user_id).alias("users_est"),
            estimate_distinct(when(is_purchase(), user_id)).alias("buyers_est"),
        )
    )


def heavy_items(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy-hitter items in a single pass, without keeping a count for every item.

    The result includes every item with at least ``min_share`` of all engagements and none with
    under half that share. The error in ``n_est`` is less than ``min_share * n_total / 4``.
    """
    max_items_tracked = lit(math.ceil(TRACKED_PER_SHARE / min_share))
    top_k = lit(math.ceil(2 / min_share))
    sketch = col("sketch")
    merged = (
        log.filter(is_action(ENGAGEMENT_ACTIONS) & present("item_id"))
        .groupBy((spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("item_id"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("n_total"),
        )
        # Spark cannot combine zero sketches. Group by a constant so an empty log yields no groups.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", sketch, max_items_tracked).alias(
                "sketch"
            ),
            F.sum("n_total").alias("n_total"),
        )
    )
    return (
        merged.select(
            inline(call_function("approx_top_k_estimate", sketch, top_k)), "n_total"
        )
        .toDF("item_id", "n_est", "n_total")
        .filter(col("n_est") >= 0.75 * min_share * col("n_total"))
    )


def activity_quantiles(
    activity: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return percentiles of the eight activity counts as ``feature, pct, n_pairs, estimate``.

    Percentiles are computed from a histogram. Counts that sum to N have fewer than sqrt(2 N)
    distinct values, so the histogram is as small as a quantile sketch, merges faster, and is exact.
    """
    histogram = activity.unpivot([], ACTIVITY.names, "feature", "value").groupBy(
        "feature", "value"
    )
    feature_window = Window.partitionBy("feature")
    cumulative_counts = histogram.count().withColumns(
        {
            "at_most": F.sum("count").over(feature_window.orderBy("value")),
            "n_pairs": F.sum("count").over(feature_window),
        }
    )
    return (
        cumulative_counts.withColumn("pct", explode(lit(list(percentiles))))
        .filter(col("at_most") * 100 >= col("n_pairs") * col("pct"))
        .groupBy("feature", "pct", "n_pairs")
        .agg(F.min("value").alias("estimate"))
    )


def daily_buyer_sketches(log: DataFrame, precision: int = DAY_PRECISION) -> DataFrame:
    """Return ``n_purchases`` and a mergeable HyperLogLog sketch of ``buyers`` per valid date."""
    return (
        log.filter(is_purchase() & present("user_id") & day_of_year().isNotNull())
        .groupBy("time_stamp")
        .agg(
            count("*").alias("n_purchases"),
            hll_sketch_agg("user_id", precision).alias("buyers"),
        )
    )


def rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and year-to-date buyers from :func:`daily_buyer_sketches`."""
    date_window = Window.orderBy(day_of_year())

    def estimate_buyers_since(start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("buyers").over(date_window.rangeBetween(start, 0))
        )

    return sketches.select(
        "time_stamp",
        "n_purchases",
        hll_sketch_estimate("buyers").alias("day_est"),
        estimate_buyers_since(1 - DAYS_PER_WEEK).alias("week_est"),
        estimate_buyers_since(Window.unboundedPreceding).alias("to_date_est"),
    )


def buyers_between(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Merge :func:`daily_buyer_sketches` in an inclusive date range into one ``buyers_est`` row."""
    sketches_in_range = sketches.filter(col("time_stamp").between(first_day, last_day))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_est")
    )
