"""Streaming tables of the sale day's new buyers and of repeat-purchase probabilities."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from shoptide.codes import PAIR_KEYS, SALE_DAY
from shoptide.functions.days import is_before_day, is_on_day
from shoptide.ml.forest import Forest, load_forest, score_pairs
from shoptide.operators.activity import complete_actions
from shoptide.operators.features import FeatureSource
from shoptide.operators.joins import prefilter_by_keys
from shoptide.operators.loyalty import pair_purchases
from shoptide.sources.folders import exists
from shoptide.sources.schemas import DOUBLE, FLAG, LONG, MOMENT, PAIRS, schema_of
from shoptide.sources.scratch import materialized
from shoptide.sources.sinks import write_table
from shoptide.stores.activity import ActivityStore
from shoptide.streaming.feed import TableJob, deduplicate_records


class LiveNewBuyers(TableJob):
    """Pairs with a sale-day purchase in the feed and no earlier purchase in the feed or the log.

    A late-arriving earlier purchase retracts its pair. The log is read once, on the first run, to
    persist the pairs with prior purchases.
    """

    schema = schema_of(PAIRS, n_purchases=LONG, first_bought_at=MOMENT, withdrawn=FLAG)
    keys = PAIR_KEYS

    def __init__(
        self, spark: SparkSession, folder: str, log: DataFrame, day: str = SALE_DAY
    ):
        super().__init__(spark, folder)
        self.day = day
        path = f"{folder}/earlier_buyers"
        if not exists(spark, path):
            write_table(
                pair_purchases(log)
                .filter(is_before_day(day))
                .select(*PAIR_KEYS)
                .distinct(),
                path,
            )
        self.earlier_buyers = spark.read.schema(PAIRS).parquet(path)

    def changes(self, feed: DataFrame) -> DataFrame:
        purchases = pair_purchases(feed).filter(
            is_on_day(self.day) | is_before_day(self.day)
        )
        records = purchases.select(
            "record_id", *PAIR_KEYS, "acted_at", is_on_day(self.day).alias("today")
        )
        is_sale_day = col("today")
        return (
            deduplicate_records(records)
            .groupBy(*PAIR_KEYS)
            .agg(
                count_if(is_sale_day).alias("n_purchases"),
                F.min(when(is_sale_day, col("acted_at"))).alias("first_bought_at"),
                bool_or(~is_sale_day).alias("withdrawn"),
            )
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            self.spark, batch_df.filter(col("n_purchases") > 0)
        ) as buyers:
            prior_buyers = prefilter_by_keys(self.earlier_buyers, buyers, PAIR_KEYS)
            self.table.upsert(
                batch_id, buyers.join(prior_buyers, list(PAIR_KEYS), "left_anti")
            )

    def read(self) -> DataFrame:
        return self.table.read().filter(~col("withdrawn")).drop("withdrawn")


class LivePairScores(TableJob):
    """The saved forest model's ``prob`` for each pair with a sale-day purchase in the feed.

    Features cover both the log and the feed. They come from an :class:`ActivityStore`, which is
    initialised from the log on the first run and also deduplicates redelivered records.
    """

    schema = schema_of(PAIRS, total_logs=LONG, prob=DOUBLE)
    keys = PAIR_KEYS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        log: DataFrame,
        profiles: DataFrame,
        day: str = SALE_DAY,
    ):
        self.activity = ActivityStore(spark, f"{folder}/activity")
        super().__init__(spark, folder, self.activity.buckets)
        self.model_path = model_path
        self.profiles = profiles
        self.day = day
        self.activity.initialise(log)

    @cached_property
    def forest(self) -> Forest:
        return load_forest(self.spark, self.model_path)

    def changes(self, feed: DataFrame) -> DataFrame:
        return complete_actions(feed)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, batch_df) as records:
            self.activity.merge(records)
            purchase_pairs = (
                pair_purchases(records).filter(is_on_day(self.day)).select(*PAIR_KEYS)
            )
            buckets = self.activity.buckets.of(records)
            affected_pairs = records.select(*PAIR_KEYS).distinct()
            existing_scores = prefilter_by_keys(
                self.table.read(buckets), records, PAIR_KEYS
            )
            pairs_to_rescore = affected_pairs.join(
                existing_scores, list(PAIR_KEYS), "left_semi"
            )
            source = FeatureSource(
                prefilter_by_keys(self.activity.read(buckets), records, PAIR_KEYS),
                prefilter_by_keys(self.profiles, records, ["user_id"]),
            )
            features = source.scoring_features(purchase_pairs.union(pairs_to_rescore))
            self.table.upsert(batch_id, score_pairs(self.forest, features))
