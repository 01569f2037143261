"""Market basket analysis: co-purchased items, and merchants with overlapping buyers.

A basket is the set of distinct items that one user bought on one day. No basket or buyer is
excluded for being too large.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, struct

from shoptide.codes import PAIR_KEYS
from shoptide.functions.actions import is_purchase
from shoptide.functions.nulls import present
from shoptide.operators import cooccurrence
from shoptide.operators.graph import connected_components
from shoptide.operators.loyalty import pair_purchases
from shoptide.sources.scratch import materialize


def items_bought_together(log: DataFrame) -> DataFrame:
    """Return item pairs that share at least two baskets, with their ``lift`` over independence."""
    basket_items = _basket_items(log)
    n_baskets = basket_items.agg(count_distinct("group")).scalar()
    lift = (
        col("n_both").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    pairs = cooccurrence.repeated_pairs(cooccurrence.with_size_and_degree(basket_items))
    return pairs.withColumnsRenamed({"a": "item_a", "b": "item_b"}).withColumn(
        "lift", lift
    )


def copurchase_item_groups(log: DataFrame) -> DataFrame:
    """Return the co-purchase graph's connected components as ``item_id, group_id, group_size``."""
    edges = cooccurrence.spanning_edges(
        cooccurrence.with_size_and_degree(_basket_items(log))
    )
    return connected_components(edges).toDF("item_id", "group_id", "group_size")


def merchant_buyer_overlap(log: DataFrame, k: int = 10) -> DataFrame:
    """Return each merchant's top ``k`` other merchants by Jaccard index of their buyer sets."""
    buyers = materialize(
        pair_purchases(log).select(*PAIR_KEYS).distinct().toDF("group", "member")
    )
    neighbours = cooccurrence.top_k_similar_members(
        cooccurrence.with_size_and_degree(buyers), k
    )
    return neighbours.withColumnsRenamed({"member": "merchant_id", "other": "other_id"})


def _basket_items(log: DataFrame) -> DataFrame:
    columns = ["user_id", "time_stamp", "item_id"]
    purchases_df = (
        log.filter(is_purchase() & present(*columns)).select(*columns).distinct()
    )
    basket_key = struct("user_id", "time_stamp")
    return materialize(
        purchases_df.select(basket_key, "item_id").toDF("group", "member")
    )
