"""Frequent itemset mining over the categories that each user buys from.

Only frequent itemsets are extended, one category at a time. Each itemset size is one aggregation,
which can spill to disk and scale to any number of tasks. MLlib's FP-growth would hold the tree for
all buyers of a category in a single task's memory.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    split,
)

from shoptide.functions.actions import is_purchase
from shoptide.functions.nulls import present
from shoptide.operators.joins import skew_join
from shoptide.sources.scratch import materialize, release


def frequent_category_sets(
    log: DataFrame, min_users: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Return ``cat_ids, set_size, n_users, support`` for every frequent itemset, of any size.

    A frequent itemset has at least ``min_users`` buyers and ``support >= 1 / support_denominator``.
    """
    purchases = log.filter(is_purchase() & present("user_id", "cat_id"))
    user_categories = materialize(purchases.select("user_id", "cat_id").distinct())
    n_buyers = user_categories.select("user_id").distinct().count()
    is_frequent = (col("n_users") >= min_users) & (
        col("n_users") * support_denominator >= n_buyers
    )

    categories = user_categories.groupBy("cat_id").agg(count("*").alias("n_users"))
    categories = materialize(categories.filter(is_frequent))
    levels = [
        categories.select(col("cat_id").cast("string").alias("cat_ids"), "n_users")
    ]
    itemsets = _materialize_extendable_itemsets(
        _extend_itemsets(_weighted_transactions(user_categories, categories))
    )
    while not levels[-1].isEmpty():
        candidates = _extend_itemsets(itemsets)
        counts = candidates.groupBy("cat_ids").agg(F.sum("n_users").alias("n_users"))
        levels.append(materialize(counts.filter(is_frequent)))
        previous_itemsets = itemsets
        itemsets = _materialize_extendable_itemsets(
            skew_join(candidates, levels[-1], "cat_ids", "left_semi")
        )
        release(previous_itemsets)

    return reduce(DataFrame.union, levels).select(
        "cat_ids",
        size(split("cat_ids", ",")).alias("set_size"),
        "n_users",
        (col("n_users") / n_buyers).alias("support"),
    )


def _weighted_transactions(
    user_categories: DataFrame, frequent_categories: DataFrame
) -> DataFrame:
    """Return each distinct sorted list of a user's frequent categories, weighted by ``n_users``.

    List length is bounded by ``support_denominator`` times the mean number of categories per buyer,
    regardless of data volume. Each row starts with an empty itemset and the full list in ``rest``.
    """
    return (
        skew_join(user_categories, frequent_categories, "cat_id", "left_semi")
        .groupBy("user_id")
        .agg(sort_array(collect_list("cat_id")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("n_users"))
        .withColumn("cat_ids", lit(None).cast("string"))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each category in ``rest``, leaving only later categories in ``rest``."""
    return itemsets.select("*", posexplode("rest").alias("place", "cat_id")).select(
        concat_ws(",", "cat_ids", "cat_id").alias("cat_ids"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "n_users",
    )


def _materialize_extendable_itemsets(itemsets: DataFrame) -> DataFrame:
    """Materialize extendable itemsets, merging duplicates and redistributing heavy buyers' rows."""
    extendable = itemsets.filter(size("rest") > 0).groupBy("cat_ids", "rest")
    return materialize(extendable.agg(F.sum("n_users").alias("n_users")))
