"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators import sketches
from shoptide.operators.activity import pair_activity
from shoptide.plans import sql_parts as sql
from shoptide.sources.scratch import create_scratch_folder
from shoptide.sources.sinks import write_and_read_table
from shoptide.sources.tables import Tables


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor and buyer counts per merchant."""
    return sketches.merchant_reach(Tables(spark, data_dir).log)


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items account for at least 0.1% of all carts, purchases and favourites."""
    return sketches.heavy_items(Tables(spark, data_dir).log)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 of each activity count across all user-merchant pairs."""
    return sketches.activity_quantiles(pair_activity(Tables(spark, data_dir).log))


ACTIVITY_QUANTILES_SQL = f"""
SELECT feature, unnest([50, 90, 99]) AS pct, count(*) AS n_pairs,
    unnest(quantile_disc(amount, [0.5, 0.9, 0.99])) AS estimate
FROM (UNPIVOT ({sql.pair_counts("user_log")}) ON {sql.COUNT_NAMES} INTO NAME feature VALUE amount)
GROUP BY feature
"""


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate daily, weekly and cumulative buyers from them alone."""
    daily_sketches = sketches.daily_buyer_sketches(Tables(spark, data_dir).log)
    return sketches.rolling_buyers(
        write_and_read_table(
            daily_sketches, f"{create_scratch_folder(spark)}/daily_buyers"
        )
    )
