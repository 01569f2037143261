"""Sessionization of shopper actions by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lit,
    make_dt_interval,
    when,
)

from shoptide.functions.actions import is_purchase
from shoptide.functions.nulls import present
from shoptide.operators.joins import skew_join
from shoptide.sources.schemas import MOMENT
from shoptide.sources.scratch import materialize

USER_SLOT_KEY = ["user_id", "slot"]


def shopper_sessions(feed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap_minutes``.

    Records are deduplicated, and those with a null user or event time are dropped. Events are
    bucketed into time slots as long as the gap, so a slot never spans two sessions. The window
    sorts each user's slots rather than raw events, which avoids skew from hot keys like crawlers.
    """
    acted_at = col("acted_at")
    minutes = (
        (acted_at - lit("0001-01-01").cast(MOMENT)).cast("interval minute").cast("long")
    )
    records = feed.filter(present("user_id", "acted_at")).select(
        "record_id", "user_id", "merchant_id", "acted_at", "action_type"
    )
    partial_aggs = materialize(
        records.distinct()
        .groupBy("user_id", floor(minutes / gap_minutes).alias("slot"), "merchant_id")
        .agg(
            F.min(acted_at).alias("first"),
            F.max(acted_at).alias("last"),
            count("*").alias("n_actions"),
            count_if(is_purchase()).alias("n_purchases"),
            F.min(when(is_purchase(), acted_at)).alias("first_bought_at"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    inactivity_gap = col("first") - lag("last").over(user_window)
    is_same_session = inactivity_gap <= make_dt_interval(mins=lit(gap_minutes))
    session_starts = (
        partial_aggs.groupBy(*USER_SLOT_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .select(*USER_SLOT_KEY, F.max("opening").over(user_window).alias("started_at"))
    )
    return (
        skew_join(partial_aggs, session_starts, USER_SLOT_KEY)
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("n_actions").alias("n_actions"),
            F.sum("n_purchases").alias("n_purchases"),
            count_distinct("merchant_id").alias("n_merchants"),
            F.min("first_bought_at").alias("first_bought_at"),
        )
    )
