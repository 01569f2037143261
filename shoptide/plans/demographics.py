"""Queries for buyer gender and age distributions."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.sql_shares import query_buyer_shares
from shoptide.operators import demographics
from shoptide.plans import sql_parts as sql
from shoptide.sources.tables import Tables


def buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender and age shares of sale-day buyers in a single table."""
    tables = Tables(spark, data_dir)
    return demographics.buyer_demographics(tables.log, tables.profiles)


def buyer_demographics_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`buyer_demographics` in Spark SQL by registering both inputs as tables."""
    tables = Tables(spark, data_dir)
    return query_buyer_shares(spark, tables.path("user_log"), tables.path("user_info"))


BUYER_DEMOGRAPHICS_SQL = sql.buyer_shares("user_log")


def buyer_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sale-day buyers by gender."""
    tables = Tables(spark, data_dir)
    return demographics.buyer_share(tables.log, tables.profiles, by="gender")


BUYER_GENDER_SHARE_SQL = f"""
SELECT bucket AS gender, n, ratio FROM ({BUYER_DEMOGRAPHICS_SQL}) WHERE dim = 'gender'
"""


def buyer_age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sale-day buyers by age bucket."""
    tables = Tables(spark, data_dir)
    return demographics.buyer_share(tables.log, tables.profiles, by="age_range")


BUYER_AGE_SHARE_SQL = f"""
SELECT bucket AS age_range, n, ratio FROM ({BUYER_DEMOGRAPHICS_SQL}) WHERE dim = 'age_range'
"""


def daily_buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender and age shares of buyers per day."""
    tables = Tables(spark, data_dir)
    return demographics.daily_buyer_demographics(tables.log, tables.profiles)


DAILY_BUYER_DEMOGRAPHICS_SQL = sql.buyer_shares(
    "user_log", "action_type = 2 AND time_stamp IS NOT NULL", group="time_stamp"
)


def merchant_buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's sale-day gender and age shares, with lift over the marketplace."""
    tables = Tables(spark, data_dir)
    return demographics.merchant_buyer_demographics(tables.log, tables.profiles)


MERCHANT_BUYER_DEMOGRAPHICS_SQL = f"""
SELECT seller_id AS merchant_id, dim, bucket, own.n, own.ratio, own.ratio / market.ratio AS lift
FROM ({sql.buyer_shares("user_log", group="seller_id")}) own
JOIN ({BUYER_DEMOGRAPHICS_SQL}) market USING (dim, bucket)
WHERE seller_id IS NOT NULL
"""


def sampled_buyer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale-day gender and age shares from a deterministic 10% sample of users."""
    tables = Tables(spark, data_dir)
    return demographics.sampled_buyer_shares(tables.log, tables.profiles)


def sale_day_purchase_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of sale-day purchase and buyer counts by category, age and gender."""
    tables = Tables(spark, data_dir)
    return demographics.purchase_cube(tables.log, tables.profiles)


SALE_DAY_PURCHASE_CUBE_SQL = f"""
SELECT cat_id, age_range, gender, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers
FROM user_log JOIN user_info USING (user_id)
WHERE {sql.IS_SALE_DAY_PURCHASE} AND cat_id IS NOT NULL AND {sql.IS_VALID_PROFILE}
GROUP BY CUBE (cat_id, age_range, gender) HAVING count(*) > 0
"""
