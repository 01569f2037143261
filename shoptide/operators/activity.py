"""Eight activity counts, aggregated by user-merchant pair, by merchant and by shopper.

``total_logs`` counts actions; ``unique_item_ids``, ``categories`` and ``browse_days`` count
distinct items, categories and days; the other four each count one action type. Actions with any
null field are excluded, and duplicates are counted.

Distinct counts are exact, and no task ever holds all the values of a hot key. The log is first
pre-aggregated to *facets*, one row for each distinct item, category and day of a group, which are
partitioned across the cluster by value. Counting a group's facets is then a plain sum. A pair known
to be small skips that shuffle and has its facets counted in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from shoptide.codes import CART, CLICK, FAVOURITE, PAIR_KEYS, PURCHASE, SALE_DAY
from shoptide.functions.days import is_on_day
from shoptide.functions.nulls import present
from shoptide.operators.pair_load import PairLoad
from shoptide.session import settings
from shoptide.sources.schemas import LOG
from shoptide.sources.scratch import materialize

DISTINCT_COUNTS = {
    "unique_item_ids": "item_id",
    "categories": "cat_id",
    "browse_days": "time_stamp",
}
ACTION_COUNTS = {
    "one_clicks": CLICK,
    "shopping_carts": CART,
    "purchase_times": PURCHASE,
    "favourite_times": FAVOURITE,
}
FACETS = tuple(DISTINCT_COUNTS.values())
# About a million actions per task. With four facets each, aggregating them takes about 300 MB.
SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def complete_actions(log: DataFrame) -> DataFrame:
    """Drop actions with a null in any of the log's seven columns, including the brand."""
    return log.filter(present(*LOG.names))


def action_counts() -> list[Column]:
    """Return aggregate expressions that count the rows of each action type."""
    action = col("action_type")
    return [
        count_if(action == code).alias(name) for name, code in ACTION_COUNTS.items()
    ]


def facets(
    actions: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Return action counts for each group and distinct value of a facet column.

    In each row, one facet column is set and the others are null.
    """
    columns = [*FACETS, *extra]
    # One split of a compressed log expands to gigabytes of facets. Rebalance to bound the partition
    # size, colocating each group's duplicates and splitting hot keys across tasks.
    rebalanced = actions.select(*keys, *columns, "action_type").hint("rebalance", *keys)
    return _count_facets(rebalanced, keys, columns)


def _count_facets(
    actions: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    prepartitioned: bool = False,
) -> DataFrame:
    """Count actions per facet, avoiding the grouping sets shuffle if ``prepartitioned`` by key."""
    if prepartitioned:
        exploded = actions.withColumn("facet", explode(lit(list(range(len(columns))))))
        masked_columns = {
            name: when(col("facet") == i, col(name)) for i, name in enumerate(columns)
        }
        grouped = exploded.withColumns(masked_columns).groupBy(*keys, *columns)
    else:
        grouped = actions.groupingSets(
            [[*keys, column] for column in columns], *keys, *columns
        )
    return grouped.agg(count("*").alias("total_logs"), *action_counts())


def facet_count_aggregates(is_new: Column | None = None) -> list[Column]:
    """Return aggregate expressions that roll up a group's facets into the eight activity counts.

    Every action is in exactly one day facet, so totals are summed over those. If ``is_new`` is
    given, only facets that match it contribute to the distinct counts.
    """

    def sum_over_days(name: str) -> Column:
        return F.sum(when(present("time_stamp"), col(name))).alias(name)

    def count_distinct(name: str, facet: str) -> Column:
        return count(facet if is_new is None else when(is_new, col(facet))).alias(name)

    return [
        sum_over_days("total_logs"),
        *(count_distinct(name, facet) for name, facet in DISTINCT_COUNTS.items()),
        *(sum_over_days(name) for name in ACTION_COUNTS),
    ]


def pair_activity(log: DataFrame) -> DataFrame:
    """Compute the activity counts for every user-merchant pair in the log."""
    return count_pair_actions(complete_actions(log), PairLoad.of(log))


def count_pair_actions(
    actions: DataFrame, pair_load: PairLoad | None = None
) -> DataFrame:
    """Compute :func:`pair_activity` for actions that are known to have no nulls.

    Given the log's ``pair_load``, only hot pairs are partitioned by facet. The remaining actions
    are shuffled once into fixed-size partitions and aggregated locally.
    """

    def aggregate_pairs(df: DataFrame, prepartitioned: bool = False) -> DataFrame:
        return (
            _count_facets(df, PAIR_KEYS, FACETS, prepartitioned)
            .groupBy(*PAIR_KEYS)
            .agg(*facet_count_aggregates())
        )

    if pair_load is None:
        return aggregate_pairs(actions)
    non_hot_counts = aggregate_pairs(
        pair_load.gather_others(actions), prepartitioned=True
    )
    return non_hot_counts.union(aggregate_pairs(actions.filter(pair_load.is_hot())))


def merchant_activity(log: DataFrame) -> DataFrame:
    """Compute the activity counts per merchant, plus exact distinct visitor and buyer counts."""
    is_buyer = present("user_id") & (col("purchase_times") > 0)
    return (
        facets(complete_actions(log), ["merchant_id"], extra=["user_id"])
        .groupBy("merchant_id")
        .agg(
            *facet_count_aggregates(),
            count("user_id").alias("n_users"),
            count_if(is_buyer).alias("n_buyers"),
        )
    )


def shopper_activity(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Compute activity and merchant counts per user, and flag users who bought only on ``day``."""
    is_sale_only = bool_and(when(col("purchase_times") > 0, is_on_day(day)))
    shoppers = (
        facets(complete_actions(log), ["user_id"], extra=["merchant_id"])
        .groupBy("user_id")
        .agg(
            *facet_count_aggregates(),
            count("merchant_id").alias("n_merchants"),
            coalesce(is_sale_only, lit(False)).alias("sale_only"),
        )
    )
    with settings(log.sparkSession, SMALL_PARTITION_SETTINGS):
        return materialize(shoppers)
