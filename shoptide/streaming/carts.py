"""Match add-to-cart events to the purchases that follow within 24 hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, lit, unix_date, when

from shoptide.codes import CART, PURCHASE
from shoptide.functions.actions import is_action, is_purchase, one_day_interval
from shoptide.functions.nulls import present
from shoptide.operators.joins import prefilter_by_keys, skew_join
from shoptide.sources.schemas import INT, LONG, MOMENT, schema_of
from shoptide.stores.keyed_table import Buckets, AppendOnlyTable
from shoptide.streaming.feed import TableJob, write_to_noop_sink, deduplicate_records

USER_ITEM_KEY = ["user_id", "item_id"]
EVENTS_SCHEMA = schema_of(
    record_id=LONG, user_id=LONG, item_id=LONG, acted_at=MOMENT, action_type=INT
)
# Events are partitioned by day modulo this value, so bad timestamps cannot create extra partitions.
DAY_FOLDERS = 366


def match_carts(events: DataFrame) -> DataFrame:
    """Return each cart event with ``bought_at``, the time of its matching purchase, or null.

    The match is the user's first purchase of the item within 24 hours. The next purchase is computed
    once per distinct timestamp, which avoids a many-to-many join between carts and purchases.
    """
    join_keys = [*USER_ITEM_KEY, "acted_at"]
    timestamps = events.groupBy(*join_keys).agg(bool_or(is_purchase()).alias("bought"))
    is_within_24h = col("next_purchase") <= col("acted_at") + one_day_interval()
    carts = events.filter(is_action([CART]))
    return skew_join(carts, _with_next_purchase(timestamps), join_keys, "left").select(
        "record_id",
        *USER_ITEM_KEY,
        col("acted_at").alias("carted_at"),
        when(is_within_24h, col("next_purchase")).alias("bought_at"),
    )


def _with_next_purchase(timestamps: DataFrame) -> DataFrame:
    """Find ``next_purchase`` with two running minimums: within each second, then over later seconds.

    The latter has one row per second, which limits skew for a user and item with very many events.
    """
    second = (col("acted_at") - lit("2000-01-01").cast(MOMENT)).cast("long")
    timestamps = timestamps.withColumn("second", second)
    partition_keys = [*USER_ITEM_KEY, "second"]
    first_purchase = F.min(when(col("bought"), col("acted_at")))

    same_second_min = first_purchase.over(
        Window.partitionBy(*partition_keys).orderBy(desc("acted_at"))
    )
    desc_window = Window.partitionBy(*USER_ITEM_KEY).orderBy(desc("second"))
    later_min = F.min("first").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seconds_df = (
        timestamps.groupBy(*partition_keys)
        .agg(first_purchase.alias("first"))
        .withColumn("after", later_min)
    )
    return skew_join(
        timestamps.withColumn("within", same_second_min), seconds_df, partition_keys
    ).select(
        *USER_ITEM_KEY, "acted_at", coalesce("within", "after").alias("next_purchase")
    )


class CartOutcomes(TableJob):
    """Cart events with their matching purchases. Each is inserted immediately and updated later.

    A stream-stream join could only emit an unmatched cart once the watermark had passed, and would
    then miss late-arriving purchases. Instead, events are persisted and each batch recomputes the
    matches for its own users and items, reading only the relevant day partitions.
    """

    schema = schema_of(
        record_id=LONG, user_id=LONG, item_id=LONG, carted_at=MOMENT, bought_at=MOMENT
    )
    keys = ("record_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = Buckets(
            unix_date(col("acted_at").cast("date")), DAY_FOLDERS, USER_ITEM_KEY
        )
        self.events = AppendOnlyTable(
            spark, f"{folder}/events", EVENTS_SCHEMA, self.days
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        valid_df = feed.filter(
            is_action([CART, PURCHASE]) & present(*USER_ITEM_KEY, "acted_at")
        )
        return deduplicate_records(valid_df.select(*EVENTS_SCHEMA.names))

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.events.latest_version():
            self.events.append(batch_id, batch_df)
        else:
            write_to_noop_sink(batch_df)
        new_events = self.events.changes.read([batch_id])
        # A purchase can match a cart from the previous day, and a cart can convert on the next day.
        cart_days = {
            (day - offset) % DAY_FOLDERS
            for day in self.days.of(new_events)
            for offset in (0, 1)
        }
        days_to_read = cart_days | {(day + 1) % DAY_FOLDERS for day in cart_days}
        prior_events = self.events.read(days_to_read, before=batch_id)
        candidate_events = prior_events.filter(
            is_purchase() | self.days.column().isin(list(cart_days))
        )
        related_events = prefilter_by_keys(candidate_events, new_events, USER_ITEM_KEY)
        self.table.upsert(
            batch_id,
            match_carts(new_events.drop("version").unionByName(related_events)),
        )
