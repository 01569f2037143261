"""Queries for buyer acquisition, retention and conversion."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators import conversion, loyalty
from shoptide.plans import sql_parts as sql
from shoptide.sources.tables import Tables

PURCHASE_DATES_SQL = f"""
SELECT DISTINCT user_id, seller_id, {sql.DATE} AS bought_on
FROM user_log WHERE action_type = 2 AND {sql.IS_KNOWN_PAIR} AND bought_on IS NOT NULL
"""


def new_sale_day_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose first purchase from a merchant was on the sale day."""
    return loyalty.new_buyers(Tables(spark, data_dir).log)


NEW_SALE_DAY_BUYERS_SQL = f"""
SELECT user_id, seller_id AS merchant_id, count(*) FILTER ({sql.IS_SALE_DAY_PURCHASE}) AS n_purchases,
    count(*) FILTER ({sql.IS_BEFORE_SALE_DAY}) AS n_earlier_actions,
    coalesce(min(time_stamp) FILTER ({sql.IS_BEFORE_SALE_DAY}), '1111') AS first_seen
FROM user_log WHERE {sql.IS_KNOWN_PAIR} GROUP BY user_id, seller_id
HAVING n_purchases > 0 AND count(*) FILTER ({sql.IS_BEFORE_SALE_DAY} AND action_type = 2) = 0
"""


def merchant_repeat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's pre-sale repeat-buyer rate and count of returning sale-day buyers."""
    return loyalty.merchant_repeat_history(Tables(spark, data_dir).log)


MERCHANT_REPEAT_HISTORY_SQL = f"""
WITH buyers AS (
    SELECT seller_id, count(DISTINCT time_stamp) FILTER ({sql.IS_BEFORE_SALE_DAY}) AS n_days,
        count(*) FILTER (time_stamp = '1111') AS on_sale_day
    FROM user_log WHERE action_type = 2 AND {sql.IS_KNOWN_PAIR} GROUP BY user_id, seller_id
)
SELECT seller_id AS merchant_id, count(*) AS n_buyers, count(*) FILTER (n_days > 1) AS n_repeat,
    n_repeat / n_buyers AS repeat_rate, count(*) FILTER (on_sale_day > 0) AS n_returned
FROM buyers WHERE n_days > 0 GROUP BY seller_id
"""


def repeat_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat-purchase rate of labelled new buyers by age and gender."""
    tables = Tables(spark, data_dir)
    return loyalty.repeat_rate_by_segment(tables.labelled_pairs, tables.profiles)


REPEAT_RATE_BY_SEGMENT_SQL = f"""
WITH segments AS (
    SELECT coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender,
        count(*) AS n, count(*) FILTER (label <> 0) AS n_repeat
    FROM {sql.complete_rows("train_pairs")} LEFT JOIN {sql.complete_rows("user_info")} USING (user_id)
    GROUP BY 1, 2
)
SELECT *, n_repeat / n AS repeat_rate,
    repeat_rate / nullif(sum(n_repeat) OVER () / sum(n) OVER (), 0) AS lift
FROM segments
"""


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of user-merchant pairs, in cohorts by first purchase month."""
    return loyalty.cohort_retention(Tables(spark, data_dir).log)


BUYER_COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, seller_id, month(bought_on)::INT AS bought_in,
        min(bought_in) OVER (PARTITION BY user_id, seller_id) AS cohort_month
    FROM ({PURCHASE_DATES_SQL})
), cohorts AS (
    SELECT cohort_month, count(DISTINCT (user_id, seller_id)) AS members FROM active GROUP BY 1
)
SELECT cohort_month, bought_in - cohort_month AS months_later, count(*) AS n_pairs,
    count(*) / members AS retention
FROM active JOIN cohorts USING (cohort_month) GROUP BY cohort_month, bought_in, members
"""


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-merchant statistics on the days between a buyer's successive purchase dates."""
    return loyalty.repurchase_gaps(Tables(spark, data_dir).log)


REPURCHASE_GAPS_SQL = f"""
WITH gaps AS (
    SELECT seller_id,
        bought_on - lag(bought_on) OVER (PARTITION BY user_id, seller_id ORDER BY bought_on) AS gap
    FROM ({PURCHASE_DATES_SQL})
)
SELECT seller_id AS merchant_id, count(*) AS n_gaps, avg(gap) AS mean_days,
    median(gap) AS median_days, max(gap)::INT AS max_days
FROM gaps WHERE gap IS NOT NULL GROUP BY seller_id
"""


def merchant_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's conversion funnel: click, then cart or favourite, then purchase."""
    return conversion.merchant_funnel(Tables(spark, data_dir).log)


MERCHANT_FUNNEL_SQL = f"""
WITH dated AS (
    SELECT * FROM user_log WHERE {sql.IS_KNOWN_PAIR} AND {sql.IS_DAY_CODE}
), clicked AS (
    SELECT user_id, seller_id, min(time_stamp) AS clicked_on
    FROM dated WHERE action_type = 0 GROUP BY ALL
), saved AS (
    SELECT user_id, seller_id, min(time_stamp) AS saved_on
    FROM dated JOIN clicked USING (user_id, seller_id)
    WHERE action_type IN (1, 3) AND time_stamp >= clicked_on GROUP BY ALL
), bought AS (
    SELECT user_id, seller_id, min(time_stamp) AS bought_on
    FROM dated JOIN saved USING (user_id, seller_id)
    WHERE action_type = 2 AND time_stamp >= saved_on GROUP BY ALL
)
SELECT seller_id AS merchant_id, count(*) AS n_clicked, count(saved_on) AS n_saved,
    count(bought_on) AS n_bought, n_bought / n_clicked AS conversion
FROM clicked LEFT JOIN saved USING (user_id, seller_id) LEFT JOIN bought USING (user_id, seller_id)
GROUP BY seller_id
"""


def presale_intent_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale-day conversion rates of pre-sale carts and favourites by lead time in days."""
    return conversion.presale_intent_conversion(Tables(spark, data_dir).log)


PRESALE_INTENT_CONVERSION_SQL = f"""
WITH intents AS (
    SELECT user_id, item_id, action_type, (DATE '2023-11-11' - max({sql.DATE}))::INT AS lead_days
    FROM user_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND action_type IN (1, 3)
        AND {sql.DATE} < DATE '2023-11-11'
    GROUP BY user_id, item_id, action_type
)
SELECT action_type, lead_days, count(*) AS n_intents, count(bought) AS n_bought,
    n_bought / n_intents AS conversion
FROM intents
LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS bought FROM user_log WHERE {sql.IS_SALE_DAY_PURCHASE})
    USING (user_id, item_id)
GROUP BY action_type, lead_days
"""


def category_sale_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's sale-day purchase lift over its pre-sale daily average."""
    return conversion.category_sale_day_lift(Tables(spark, data_dir).log)


CATEGORY_SALE_DAY_LIFT_SQL = f"""
SELECT cat_id, count(*) FILTER (time_stamp = '1111') AS n_sale,
    count(*) FILTER ({sql.IS_BEFORE_SALE_DAY}) AS n_earlier,
    n_sale * (SELECT count(DISTINCT time_stamp) FROM user_log WHERE {sql.IS_BEFORE_SALE_DAY})
        / nullif(n_earlier, 0) AS lift
FROM user_log WHERE action_type = 2 AND cat_id IS NOT NULL
GROUP BY cat_id HAVING n_sale + n_earlier > 0
"""
