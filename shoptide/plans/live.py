"""Streaming jobs that run over a stored feed until all available data is processed."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.repeat_buyers import train_forest
from shoptide.ml.forest import Forest
from shoptide.plans import sql_parts as sql
from shoptide.plans.models import load_examples
from shoptide.session import run_concurrently
from shoptide.sources.folders import size_in_bytes
from shoptide.sources.scratch import create_scratch_folder
from shoptide.sources.tables import Tables
from shoptide.streaming.activity import LivePairActivity, MerchantHours
from shoptide.streaming.boards import (
    BuyerSharesBoard,
    HotItemsBoard,
    YoungMerchantsBoard,
)
from shoptide.streaming.buyers import LiveNewBuyers, LivePairScores
from shoptide.streaming.carts import CartOutcomes
from shoptide.streaming.feed import FeedJob, read_feed
from shoptide.streaming.landing import LogLanding

FEED_BYTES_PER_STATE_PARTITION = 64 << 20


def _run_to_completion(job: FeedJob, data_dir: str) -> DataFrame:
    """Run the job with state partitions based on feed size, since AQE cannot repartition state."""
    spark = job.spark
    feed_path = Tables(spark, data_dir).path("log_feed")
    min_partitions = math.ceil(
        size_in_bytes(spark, feed_path) / FEED_BYTES_PER_STATE_PARTITION
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return job.run(read_feed(spark, feed_path), state_partitions=num_partitions)


def stream_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a typed table, deduplicating records and flagging late arrivals."""
    return _run_to_completion(LogLanding(spark, create_scratch_folder(spark)), data_dir)


LANDED_LOG_SQL = """
SELECT DISTINCT * RENAME (seller_id AS merchant_id),
    coalesce(received_at > acted_at + INTERVAL 24 HOURS, false) AS is_late
FROM log_feed
"""


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming leaderboard of the 100 most popular sale-day items."""
    return _run_to_completion(
        HotItemsBoard(spark, create_scratch_folder(spark)), data_dir
    )


FEED_HOT_ITEMS_SQL = f"{sql.item_ranks(sql.DEDUPLICATED_FEED)} QUALIFY rank <= 100"


def stream_young_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming leaderboard of the 100 merchants most popular with young users."""
    profiles = Tables(spark, data_dir).profiles
    return _run_to_completion(
        YoungMerchantsBoard(spark, create_scratch_folder(spark), profiles), data_dir
    )


FEED_YOUNG_MERCHANTS_SQL = sql.young_merchant_ranks(sql.DEDUPLICATED_FEED)


def stream_buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender and age shares of sale-day buyers from the stream."""
    profiles = Tables(spark, data_dir).profiles
    return _run_to_completion(
        BuyerSharesBoard(spark, create_scratch_folder(spark), profiles), data_dir
    )


FEED_BUYER_DEMOGRAPHICS_SQL = sql.buyer_shares("log_feed")


def stream_pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity counts per user-merchant pair from the stream."""
    return _run_to_completion(
        LivePairActivity(spark, create_scratch_folder(spark)), data_dir
    )


FEED_PAIR_ACTIVITY_SQL = sql.pair_counts(sql.DEDUPLICATED_FEED)


def stream_merchant_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, purchases and buyers per merchant and hour, excluding late records."""
    return _run_to_completion(
        MerchantHours(spark, create_scratch_folder(spark)), data_dir
    )


MERCHANT_HOURS_SQL = f"""
SELECT seller_id AS merchant_id, date_trunc('hour', acted_at) AS hour_start, count(*) AS n_actions,
    count(*) FILTER (action_type = 2) AS n_purchases,
    count(DISTINCT user_id) FILTER (action_type = 2) AS n_buyers
FROM {sql.DEDUPLICATED_FEED} WHERE seller_id IS NOT NULL AND received_at <= acted_at + INTERVAL 24 HOURS
GROUP BY ALL
"""


def stream_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each merchant's new sale-day buyers from the stream."""
    log = Tables(spark, data_dir).log
    return _run_to_completion(
        LiveNewBuyers(spark, create_scratch_folder(spark), log), data_dir
    )


FEED_NEW_BUYERS_SQL = f"""
SELECT user_id, seller_id AS merchant_id, count(*) AS n_purchases, min(acted_at) AS first_bought_at
FROM {sql.DEDUPLICATED_FEED}
ANTI JOIN (SELECT user_id, seller_id FROM (FROM user_log UNION ALL BY NAME FROM log_feed)
           WHERE action_type = 2 AND {sql.IS_BEFORE_SALE_DAY}) USING (user_id, seller_id)
WHERE {sql.IS_SALE_DAY_PURCHASE} AND {sql.IS_KNOWN_PAIR} GROUP BY ALL
"""


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-cart event to its first purchase in the next 24 hours, if any."""
    return _run_to_completion(
        CartOutcomes(spark, create_scratch_folder(spark)), data_dir
    )


CART_OUTCOMES_SQL = f"""
SELECT record_id, user_id, item_id, acted_at AS carted_at,
    (SELECT min(p.acted_at) FROM log_feed p
     WHERE p.action_type = 2 AND p.user_id = cart.user_id AND p.item_id = cart.item_id
        AND p.acted_at BETWEEN cart.acted_at AND cart.acted_at + INTERVAL 24 HOURS) AS bought_at
FROM {sql.DEDUPLICATED_FEED} cart
WHERE action_type = 1 AND user_id IS NOT NULL AND item_id IS NOT NULL AND acted_at IS NOT NULL
"""


def stream_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest, then score sale-day buyers as their actions arrive."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    model_path = f"{scratch_dir}/model"

    def train() -> Forest | None:
        return train_forest(load_examples(spark, data_dir), model_path)

    create_job = partial(
        LivePairScores, spark, scratch_dir, model_path, tables.log, tables.profiles
    )
    forest, job = run_concurrently(spark, [train, create_job])
    return job.read() if forest is None else _run_to_completion(job, data_dir)
