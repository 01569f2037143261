"""Affinity analysis queries for items, categories, merchants and shoppers."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.ml import recommendations, segments
from shoptide.operators import baskets, flow, itemsets
from shoptide.plans import sql_parts as sql
from shoptide.sources.tables import Tables


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in multiple baskets (a shopper's purchases on one day)."""
    return baskets.items_bought_together(Tables(spark, data_dir).log)


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (SELECT DISTINCT user_id, time_stamp, item_id FROM user_log WHERE action_type = 2)
    WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL AND item_id IS NOT NULL
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT (user_id, time_stamp)) FROM contents) / (a.n * b.n) AS lift
FROM contents a JOIN contents b USING (user_id, time_stamp)
WHERE a.item_id < b.item_id GROUP BY a.item_id, b.item_id, a.n, b.n HAVING count(*) > 1
"""


def copurchase_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the item co-purchase graph."""
    return baskets.copurchase_item_groups(Tables(spark, data_dir).log)


COPURCHASE_ITEM_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([item_a, item_b]) AS a, unnest([item_b, item_a]) AS b
    FROM ({ITEMS_BOUGHT_TOGETHER_SQL})
), reached (item_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = item_id
)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY item_id
"""


def merchant_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's ten most similar merchants by Jaccard similarity of their buyers."""
    return baskets.merchant_buyer_overlap(Tables(spark, data_dir).log)


MERCHANT_BUYER_OVERLAP_SQL = f"""
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY seller_id) AS n
    FROM (SELECT DISTINCT user_id, seller_id FROM user_log WHERE action_type = 2)
    WHERE {sql.IS_KNOWN_PAIR}
), shared AS (
    SELECT a.seller_id AS merchant_id, b.seller_id AS other_id, count(*) AS n_shared,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM buyers a JOIN buyers b USING (user_id)
    WHERE a.seller_id <> b.seller_id GROUP BY a.seller_id, b.seller_id, a.n, b.n
)
SELECT merchant_id,
    row_number() OVER (PARTITION BY merchant_id ORDER BY jaccard DESC, other_id) AS rank,
    other_id, n_shared, jaccard
FROM shared QUALIFY rank <= 10
"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets over the categories each shopper has purchased from."""
    return itemsets.frequent_category_sets(Tables(spark, data_dir).log)


FREQUENT_CATEGORY_SETS_SQL = """
WITH RECURSIVE bought AS MATERIALIZED (
    SELECT DISTINCT user_id, cat_id, count(DISTINCT user_id) OVER () AS users FROM user_log
    WHERE action_type = 2 AND user_id IS NOT NULL AND cat_id IS NOT NULL
), supported (user_id, users, cats) AS (
    SELECT DISTINCT user_id, users, []::BIGINT[] FROM bought
    UNION ALL
    SELECT user_id, users, list_append(cats, cat_id)
    FROM supported JOIN bought USING (user_id, users) WHERE len(cats) = 0 OR cat_id > cats[-1]
    QUALIFY count(*) OVER (PARTITION BY cats, cat_id) >= greatest(5, users / 500)
)
SELECT array_to_string(cats, ',') AS cat_ids, len(cats)::INT AS set_size, count(*) AS n_users,
    count(*) / users AS support
FROM supported WHERE len(cats) > 0 GROUP BY cats, users
"""


def merchant_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant PageRank over buyers' transitions from one purchase day to the next."""
    return flow.merchant_flow_rank(Tables(spark, data_dir).log)


MERCHANT_FLOW_RANK_SQL = f"""
WITH RECURSIVE visits AS MATERIALIZED (
    SELECT DISTINCT user_id, seller_id,
        dense_rank() OVER (PARTITION BY user_id ORDER BY time_stamp) AS nth_day
    FROM user_log WHERE action_type = 2 AND {sql.IS_KNOWN_PAIR} AND {sql.IS_DAY_CODE}
), nodes AS MATERIALIZED (
    SELECT seller_id AS node, count(*) OVER () AS n FROM visits GROUP BY seller_id
), links AS MATERIALIZED (
    SELECT a.seller_id AS origin, b.seller_id AS goal,
        count(*) / sum(count(*)) OVER (PARTITION BY a.seller_id) AS part
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND b.nth_day = a.nth_day + 1
    WHERE a.seller_id <> b.seller_id GROUP BY a.seller_id, b.seller_id
), ranks (step, node, score) AS (
    SELECT 0, node, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node, 0.15 / n + 0.85 * (coalesce(received, 0)
        + sum(IF(node IN (SELECT origin FROM links), 0, score)) OVER () / n)
    FROM ranks JOIN nodes USING (node)
    LEFT JOIN (SELECT goal AS node, sum(score * part) AS received
               FROM ranks JOIN links ON node = origin GROUP BY goal) USING (node)
    WHERE step < 20
)
SELECT node AS merchant_id, score FROM ranks WHERE step = 20
"""


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into four segments by their click, cart, purchase and favourite shares."""
    return segments.cluster_shoppers(Tables(spark, data_dir).log)


def merchant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new merchants to each shopper for the sale day."""
    return recommendations.recommend_merchants(Tables(spark, data_dir).log)
