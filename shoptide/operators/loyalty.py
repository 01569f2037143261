"""Loyalty metrics: new buyers on the sale day, repeat rates, retention and repurchase intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    get,
    getbit,
    lit,
    posexplode,
    sequence,
    sort_array,
    try_divide,
    when,
)

from shoptide.codes import (
    PAIR_KEYS,
    SALE_DAY,
    SEGMENT_KEYS,
    UNKNOWN_AGE,
    UNKNOWN_GENDER,
)
from shoptide.functions.actions import is_purchase
from shoptide.functions.days import (
    MONTH_LENGTHS,
    is_before_day,
    day_of_year,
    month,
    is_on_day,
)
from shoptide.functions.nulls import present
from shoptide.operators.demographics import count_profile_copies
from shoptide.sources.schemas import LABELLED_PAIRS, PROFILES


def pair_purchases(log: DataFrame) -> DataFrame:
    """Return purchases with non-null user and merchant ids."""
    return log.filter(is_purchase() & present(*PAIR_KEYS))


def new_buyers(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Return the user-merchant pairs with a purchase on ``day`` and none before it.

    ``n_earlier_actions`` and ``first_seen`` describe the user's prior activity with the merchant.
    """
    is_earlier = ~is_on_day(day)
    return (
        log.filter(present(*PAIR_KEYS) & (is_on_day(day) | is_before_day(day)))
        .groupBy(*PAIR_KEYS)
        .agg(
            count_if(is_purchase() & ~is_earlier).alias("n_purchases"),
            count_if(is_earlier).alias("n_earlier_actions"),
            # A min over strings would force a sort aggregation instead of a hash aggregation.
            format_string("%04d", F.min(col("time_stamp").cast("int"))).alias(
                "first_seen"
            ),
            count_if(is_purchase() & is_earlier).alias("n_earlier_purchases"),
        )
        .filter((col("n_purchases") > 0) & (col("n_earlier_purchases") == 0))
        .drop("n_earlier_purchases")
    )


def merchant_repeat_history(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Count each merchant's prior buyers, and those who bought on 2+ prior days or again on ``day``."""
    earlier_day = when(~is_on_day(day), col("time_stamp").cast("int"))
    buyers = (
        pair_purchases(log)
        .filter(is_on_day(day) | is_before_day(day))
        .groupBy(*PAIR_KEYS)
        .agg(
            (F.min(earlier_day) < F.max(earlier_day)).alias("repeated"),
            bool_or(is_on_day(day)).alias("returned"),
        )
        .filter(present("repeated"))
    )
    return buyers.groupBy("merchant_id").agg(
        count("*").alias("n_buyers"),
        count_if("repeated").alias("n_repeat"),
        (count_if("repeated") / count("*")).alias("repeat_rate"),
        count_if("returned").alias("n_returned"),
    )


def repeat_rate_by_segment(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute labelled pairs' repeat rate per age and gender, and its ``lift`` over the overall rate.

    A pair counts once per complete profile row of its user, or under the unknown codes if none exists.
    """
    user_counts = (
        pairs.filter(present(*LABELLED_PAIRS.names))
        .groupBy("user_id")
        .agg(count("*").alias("n"), count_if(col("label") != 0).alias("n_repeat"))
    )
    profile_counts = count_profile_copies(profiles.filter(present(*PROFILES.names)))
    segments = (
        user_counts.join(profile_counts, "user_id", "left")
        .fillna({"age_range": UNKNOWN_AGE, "gender": UNKNOWN_GENDER, "copies": 1})
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *(
                F.sum(col(name) * col("copies")).alias(name)
                for name in ("n", "n_repeat")
            )
        )
    )
    rate = col("n_repeat") / col("n")
    global_window = Window.partitionBy()
    pooled_rate = F.sum("n_repeat").over(global_window) / F.sum("n").over(global_window)
    return segments.withColumns(
        {"repeat_rate": rate, "lift": try_divide(rate, pooled_rate)}
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute monthly retention of pairs, grouped into cohorts by first purchase month.

    Each pair's purchase months are encoded as a bitmask, so all pairs reduce to at most 4096 rows.
    """
    month_bit = call_function("shiftleft", lit(1), month())
    bitmask_counts = (
        _dated_purchases(log)
        .groupBy(*PAIR_KEYS)
        .agg(F.min(month()).alias("cohort_month"), bit_or(month_bit).alias("months"))
        .groupBy("cohort_month", "months")
        .count()
    )
    remaining_months = sequence("cohort_month", lit(len(MONTH_LENGTHS)))
    counts = (
        bitmask_counts.withColumn("month", explode(remaining_months))
        .filter(getbit("months", "month") == 1)
        .groupBy(
            "cohort_month", (col("month") - col("cohort_month")).alias("months_later")
        )
        .agg(F.sum("count").alias("n_pairs"))
    )
    cohort_size = F.max("n_pairs").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", col("n_pairs") / cohort_size)


def repurchase_gaps(log: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and maximum of repurchase gaps in days, per merchant.

    A pair has at most 365 dates and a merchant at most 364 distinct gap lengths, regardless of
    volume. The median is computed from the histogram of gap lengths.
    """
    purchase_dates = (
        _dated_purchases(log)
        .groupBy(*PAIR_KEYS)
        .agg(sort_array(collect_set("date")).alias("dates"))
    )
    gap = col("date") - get("dates", col("place") - 1)
    gap_counts = (
        purchase_dates.select(
            "merchant_id", "dates", posexplode("dates").alias("place", "date")
        )
        .filter(col("place") > 0)
        .groupBy("merchant_id", gap.alias("gap"))
        .agg(count("*").alias("n"))
    )
    merchant_window = Window.partitionBy("merchant_id")
    cumulative_counts = gap_counts.withColumns(
        {
            "so_far": F.sum("n").over(merchant_window.orderBy("gap")),
            "total": F.sum("n").over(merchant_window),
        }
    )

    def min_gap_where(condition: Column) -> Column:
        return F.min(when(condition, col("gap")))

    midpoint_offset = 2 * col("so_far") - col("total")
    return cumulative_counts.groupBy("merchant_id").agg(
        F.sum("n").alias("n_gaps"),
        (F.sum(col("gap") * col("n")) / F.sum("n")).alias("mean_days"),
        (
            (min_gap_where(midpoint_offset >= 0) + min_gap_where(midpoint_offset > 0))
            / 2
        ).alias("median_days"),
        F.max("gap").alias("max_days"),
    )


def _dated_purchases(log: DataFrame) -> DataFrame:
    return pair_purchases(log).withColumn("date", day_of_year()).filter(present("date"))
