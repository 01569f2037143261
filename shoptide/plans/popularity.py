"""Item and merchant popularity rankings."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.reports import write_item_ranking
from shoptide.operators import popularity
from shoptide.plans import sql_parts as sql
from shoptide.sources.scratch import create_scratch_folder
from shoptide.sources.tables import Tables


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items by sale-day engagement (cart adds, purchases and favourites)."""
    return popularity.hot_items(Tables(spark, data_dir).log)


HOT_ITEMS_SQL = f"{sql.item_ranks('user_log')} QUALIFY rank <= 100"


def full_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full sale-day item ranking as gzipped text and return it."""
    return write_item_ranking(
        Tables(spark, data_dir).log, f"{create_scratch_folder(spark)}/ranking"
    )


FULL_ITEM_RANKING_SQL = sql.item_ranks("user_log")


def daily_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items per day by engagement."""
    return popularity.daily_hot_items(Tables(spark, data_dir).log)


DAILY_HOT_ITEMS_SQL = """
SELECT time_stamp,
    row_number() OVER (PARTITION BY time_stamp ORDER BY count(*) DESC, item_id NULLS LAST) AS rank,
    item_id, count(*) AS n
FROM user_log WHERE time_stamp IS NOT NULL AND action_type IN (1, 2, 3)
GROUP BY time_stamp, item_id QUALIFY rank <= 100
"""


def category_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sale-day items per category, with their share of category engagement."""
    return popularity.category_hot_items(Tables(spark, data_dir).log)


CATEGORY_HOT_ITEMS_SQL = f"""
SELECT cat_id, row_number() OVER (PARTITION BY cat_id ORDER BY count(*) DESC, item_id) AS rank,
    item_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cat_id) AS ratio
FROM user_log WHERE {sql.IS_SALE_DAY_ENGAGEMENT} AND cat_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY cat_id, item_id QUALIFY rank <= 10
"""


def young_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants, excluding users classified as not young."""
    tables = Tables(spark, data_dir)
    return popularity.young_merchants(tables.log, tables.profiles)


YOUNG_MERCHANTS_SQL = (
    f"SELECT merchant_id, n FROM ({sql.young_merchant_ranks('user_log')})"
)


def young_merchants_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants among users known to be under 30."""
    tables = Tables(spark, data_dir)
    return popularity.young_merchants(tables.log, tables.profiles, strict=True)


YOUNG_MERCHANTS_STRICT_SQL = f"""
SELECT seller_id AS merchant_id, count(*) AS n
FROM user_log
WHERE {sql.IS_SALE_DAY_ENGAGEMENT} AND user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))
GROUP BY seller_id ORDER BY n DESC, seller_id NULLS LAST LIMIT 100
"""


def young_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each merchant's engagement by known-young, assumed-young and excluded users."""
    tables = Tables(spark, data_dir)
    return popularity.young_rule_breakdown(tables.log, tables.profiles)


YOUNG_RULE_BREAKDOWN_SQL = f"""
WITH classed AS (
    SELECT seller_id, CASE
        WHEN user_id IN (SELECT user_id FROM user_info WHERE {sql.IS_NOT_YOUNG}) THEN 'excluded'
        WHEN user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3)) THEN 'young'
        WHEN user_id IN (SELECT user_id FROM user_info) THEN 'unclear'
        ELSE 'none' END AS class
    FROM user_log WHERE {sql.IS_SALE_DAY_ENGAGEMENT} AND seller_id IS NOT NULL
)
SELECT seller_id AS merchant_id,
    count(*) FILTER (class = 'excluded') AS n_excluded,
    count(*) FILTER (class = 'young') AS n_young,
    count(*) FILTER (class = 'unclear') AS n_unclear,
    count(*) FILTER (class = 'none') AS n_no_profile,
    n_young / nullif(n_young + n_unclear + n_no_profile, 0) AS known_ratio
FROM classed GROUP BY seller_id
"""


def top_merchants_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sale-day merchants for each age and gender segment."""
    tables = Tables(spark, data_dir)
    return popularity.top_merchants_by_segment(tables.log, tables.profiles)


TOP_MERCHANTS_BY_SEGMENT_SQL = f"""
SELECT age_range, gender,
    row_number() OVER (PARTITION BY age_range, gender ORDER BY count(*) DESC, seller_id) AS rank,
    seller_id AS merchant_id, count(*) AS n
FROM user_log JOIN (SELECT DISTINCT * FROM user_info WHERE {sql.IS_VALID_PROFILE}) USING (user_id)
WHERE {sql.IS_SALE_DAY_ENGAGEMENT} AND seller_id IS NOT NULL
GROUP BY age_range, gender, seller_id QUALIFY rank <= 100
"""
