"""SQL fragments shared by the DuckDB queries."""

IS_SALE_DAY_ENGAGEMENT = "time_stamp = '1111' AND action_type IN (1, 2, 3)"
IS_SALE_DAY_PURCHASE = "time_stamp = '1111' AND action_type = 2"
IS_VALID_PROFILE = "age_range <> 0 AND gender <> 2"
IS_NOT_YOUNG = "gender IS NOT NULL AND age_range IN (0, 4, 5, 6, 7, 8, 9)"
IS_KNOWN_PAIR = "user_id IS NOT NULL AND seller_id IS NOT NULL"
IS_DAY_CODE = "regexp_full_match(time_stamp, '[0-9]{4}')"
IS_BEFORE_SALE_DAY = f"({IS_DAY_CODE} AND time_stamp < '1111')"
DATE = f"""CASE WHEN {IS_DAY_CODE}
    THEN TRY_CAST('2023-' || time_stamp[1:2] || '-' || time_stamp[3:4] AS DATE) END"""
LOG_COLUMNS = "user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type"
IS_COMPLETE_ACTION = " AND ".join(
    f"{name} IS NOT NULL" for name in LOG_COLUMNS.split(", ")
)
DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM log_feed)"

COUNT_NAMES = """total_logs, unique_item_ids, categories, browse_days,
    one_clicks, shopping_carts, purchase_times, favourite_times"""
COUNT_AGGREGATES = """count(*) AS total_logs,
    count(DISTINCT item_id) AS unique_item_ids,
    count(DISTINCT cat_id) AS categories,
    count(DISTINCT time_stamp) AS browse_days,
    count(*) FILTER (action_type = 0) AS one_clicks,
    count(*) FILTER (action_type = 1) AS shopping_carts,
    count(*) FILTER (action_type = 2) AS purchase_times,
    count(*) FILTER (action_type = 3) AS favourite_times"""


def complete_rows(table: str) -> str:
    """Build a subquery that drops rows with a null in any column."""
    return f"(SELECT * FROM {table} WHERE COLUMNS(*) IS NOT NULL)"


def pair_counts(log: str) -> str:
    """Build a query for the eight activity counts per user-merchant pair."""
    return f"""SELECT user_id, seller_id AS merchant_id, {COUNT_AGGREGATES}
        FROM {log} WHERE {IS_COMPLETE_ACTION} GROUP BY user_id, seller_id"""


def feature_table(pairs: str, log: str, profiles: str) -> str:
    """Build a query that joins labelled pairs to their ten features."""
    return f"""SELECT user_id, merchant_id, label, age_range, gender,
            total_logs, unique_item_ids, coalesce(categories, 0) AS categories, browse_days,
            coalesce(one_clicks, 0) AS one_clicks,
            coalesce(shopping_carts, 0) AS shopping_carts,
            coalesce(purchase_times, 0) AS purchase_times,
            coalesce(favourite_times, 0) AS favourite_times
        FROM {complete_rows(pairs)}
        LEFT JOIN {complete_rows(profiles)} USING (user_id)
        LEFT JOIN ({pair_counts(log)}) USING (user_id, merchant_id)"""


def item_ranks(log: str) -> str:
    """Build a query that ranks items by sale-day engagement."""
    return f"""SELECT row_number() OVER (ORDER BY count(*) DESC, item_id NULLS LAST) AS rank,
            item_id, count(*) AS n
        FROM {log} WHERE {IS_SALE_DAY_ENGAGEMENT} GROUP BY item_id"""


def young_merchant_ranks(log: str) -> str:
    """Build a query for the top 100 merchants by engagement, excluding ``IS_NOT_YOUNG`` users."""
    return f"""SELECT row_number() OVER (ORDER BY count(*) DESC, seller_id NULLS LAST) AS rank,
            seller_id AS merchant_id, count(*) AS n
        FROM {log} ANTI JOIN (SELECT user_id FROM user_info WHERE {IS_NOT_YOUNG}) USING (user_id)
        WHERE {IS_SALE_DAY_ENGAGEMENT} GROUP BY seller_id QUALIFY rank <= 100"""


def buyer_shares(
    log: str, condition: str = IS_SALE_DAY_PURCHASE, group: str = ""
) -> str:
    """Build a query for gender and age shares of buyers matching ``condition``, per ``group``."""
    keys = f"{group}, " if group else ""
    return f"""SELECT {keys}dim, bucket, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY {keys}dim) AS ratio
        FROM (SELECT DISTINCT {keys}user_id FROM {log} WHERE {condition})
        JOIN (SELECT user_id, unnest(['gender', 'age_range']) AS dim,
                  unnest([gender, age_range]) AS bucket
              FROM user_info WHERE {IS_VALID_PROFILE}) USING (user_id)
        GROUP BY {keys}dim, bucket"""


def try_cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Build a strict integer cast: NULL unless the value matches ``-?[0-9]+`` and fits the type."""
    return f"IF(regexp_full_match({expr}, '-?[0-9]+'), TRY_CAST({expr} AS {sql_type}), NULL)"
