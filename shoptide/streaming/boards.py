"""Streaming versions of the three sale-day reports. Each batch publishes a full snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from shoptide.codes import PAIR_KEYS, SALE_DAY
from shoptide.functions.profiles import is_valid_profile
from shoptide.operators.demographics import (
    bucket_counts,
    buyer_profiles,
    purchases,
    with_ratio,
)
from shoptide.operators.joins import prefilter_by_keys
from shoptide.operators.popularity import (
    DEFAULT_TOP_K,
    audience_counts,
    count_by,
    engagements,
    not_young_users,
)
from shoptide.operators.ranking import ranking_order, top_k
from shoptide.session import shuffle_partitions
from shoptide.sources.schemas import DOUBLE, INT, LONG, TEXT, schema_of
from shoptide.sources.scratch import materialized
from shoptide.stores.keyed_table import Buckets, KeyedTable
from shoptide.streaming.feed import TableJob, first_seen, deduplicate_records

# The key is the merchant ID as a string, so a null merchant still gets a non-null key.
TOTALS_SCHEMA = schema_of(key=TEXT, merchant_id=LONG, n=LONG)


class HotItemsBoard(TableJob):
    """The day's top items by engagement count. Counts for all items are kept in streaming state."""

    schema = schema_of(rank=LONG, item_id=LONG, n=LONG)
    keys = ("rank",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day: str = SALE_DAY,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder)
        self.day, self.k = day, k

    def changes(self, feed: DataFrame) -> DataFrame:
        records = engagements(feed, self.day).select("record_id", "item_id")
        return count_by(deduplicate_records(records), "item_id")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rerank the current top k with the changed items. Counts only increase, so no others qualify."""
        candidates = batch_df.unionByName(self.table.read().drop("rank"))
        counts = candidates.groupBy("item_id").agg(F.max("n").alias("n"))
        self.table.replace(
            batch_id, top_k(counts, ranking_order("n", "item_id"), self.k)
        )


class YoungMerchantsBoard(TableJob):
    """The top merchants by engagement count, excluding users that any profile marks as not young."""

    schema = schema_of(rank=LONG, merchant_id=LONG, n=LONG)
    keys = ("rank",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: DataFrame,
        day: str = SALE_DAY,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder)
        self.excluded = not_young_users(profiles)
        self.day = day
        self.k = k
        self.buckets = Buckets.by_hash(
            spark, folder, shuffle_partitions(spark), ["merchant_id"]
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, ["key"], self.buckets
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_records(
            engagements(feed, self.day).select("record_id", *PAIR_KEYS)
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Read and upsert only the totals that change, since no others can enter the top k.

        Profiles are joined here, per batch, because a stateful query cannot split a skewed user key.
        """
        key = concat_ws("", "merchant_id")
        with materialized(self.spark, batch_df) as actions:
            excluded_users = prefilter_by_keys(self.excluded, actions, ["user_id"])
            counts = audience_counts(
                count_by(actions, *PAIR_KEYS), excluded_users, exclude=True
            )
            with materialized(self.spark, counts.withColumn("key", key)) as increments:
                self._add(increments, batch_id)

    def _add(self, increments: DataFrame, batch_id: int) -> None:
        buckets = self.buckets.of(increments)

        def read_affected_totals() -> DataFrame:
            return self.totals.read(buckets).join(increments, "key", "left_semi")

        if batch_id > self.totals.latest_version():
            by_merchant = increments.unionByName(read_affected_totals()).groupBy(
                "key", "merchant_id"
            )
            self.totals.upsert(batch_id, by_merchant.agg(F.sum("n").alias("n")))
        candidates = (
            read_affected_totals()
            .drop("key")
            .unionByName(self.table.read().drop("rank"))
        )
        counts = candidates.groupBy("merchant_id").agg(F.max("n").alias("n"))
        self.table.replace(
            batch_id, top_k(counts, ranking_order("n", "merchant_id"), self.k)
        )


class BuyerSharesBoard(TableJob):
    """The gender and age distribution of the day's buyers. Each batch adds only unseen buyers."""

    schema = schema_of(dim=TEXT, bucket=INT, n=LONG, ratio=DOUBLE)
    keys = ("dim", "bucket")

    def __init__(
        self, spark: SparkSession, folder: str, profiles: DataFrame, day: str = SALE_DAY
    ):
        super().__init__(spark, folder)
        self.profiles = profiles.filter(is_valid_profile())
        self.day = day

    def changes(self, feed: DataFrame) -> DataFrame:
        return first_seen(purchases(feed, self.day).select("user_id"))

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, batch_df) as new_buyers:
            profiles = prefilter_by_keys(self.profiles, new_buyers, ["user_id"])
            increments = bucket_counts(buyer_profiles(new_buyers, profiles))
            combined_df = increments.unionByName(self.table.read().drop("ratio"))
            counts = combined_df.groupBy(*self.keys).agg(F.sum("n").alias("n"))
            self.table.replace(batch_id, with_ratio(counts))
