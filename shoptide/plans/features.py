"""Queries for activity counts, feature tables and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.erasure import USER_TABLES, purge_erased_users
from shoptide.jobs.repeat_buyers import load_features
from shoptide.operators import activity, features, history, sessions
from shoptide.plans import sql_parts as sql
from shoptide.sources.schemas import ACTIVITY
from shoptide.sources.scratch import create_scratch_folder
from shoptide.sources.sinks import write_csv
from shoptide.sources.tables import Tables
from shoptide.stores.activity import ActivityStore
from shoptide.stores.profiles import ProfileStore


def pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight activity counts for each user-merchant pair."""
    return activity.pair_activity(Tables(spark, data_dir).log)


PAIR_ACTIVITY_SQL = sql.pair_counts("user_log")


def merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts and distinct visitor and buyer counts per merchant."""
    return activity.merchant_activity(Tables(spark, data_dir).log)


MERCHANT_ACTIVITY_SQL = f"""
SELECT seller_id AS merchant_id, {sql.COUNT_AGGREGATES}, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (action_type = 2) AS n_buyers
FROM user_log WHERE {sql.IS_COMPLETE_ACTION} GROUP BY seller_id
"""


def shopper_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts per shopper, flagging those who purchased only on the sale day."""
    return activity.shopper_activity(Tables(spark, data_dir).log)


SHOPPER_ACTIVITY_SQL = f"""
SELECT user_id, {sql.COUNT_AGGREGATES}, count(DISTINCT seller_id) AS n_merchants,
    purchase_times > 0 AND purchase_times = count(*) FILTER ({sql.IS_SALE_DAY_PURCHASE}) AS sale_only
FROM user_log WHERE {sql.IS_COMPLETE_ACTION} GROUP BY user_id
"""


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten repeat-buyer features for each labelled pair."""
    return features.pair_features(*Tables(spark, data_dir).training_inputs)


PAIR_FEATURES_SQL = sql.feature_table("train_pairs", "user_log", "user_info")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each unlabelled pair, filling missing values with defaults."""
    tables = Tables(spark, data_dir)
    return features.scoring_features(
        tables.unlabelled_pairs, tables.log, tables.profiles
    )


SCORING_FEATURES_SQL = f"""
WITH chosen AS (
    SELECT * FROM {sql.complete_rows("user_info")}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age_range, gender) = 1
)
SELECT user_id, merchant_id, coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender,
    coalesce(COLUMNS(* EXCLUDE (user_id, merchant_id, age_range, gender)), 0)
FROM (SELECT DISTINCT * FROM {sql.complete_rows("test_pairs")})
LEFT JOIN chosen USING (user_id)
LEFT JOIN ({PAIR_ACTIVITY_SQL}) USING (user_id, merchant_id)
"""


def save_pair_features(spark: SparkSession, data_dir: str) -> str:
    """Write :func:`pair_features` to a scratch directory as CSV and return the path."""
    path = f"{create_scratch_folder(spark)}/features"
    write_csv(pair_features(spark, data_dir), path)
    return path


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature table and read it back as feature arrays with a class label of 1 or -1."""
    return features.training_rows(
        load_features(spark, save_pair_features(spark, data_dir))
    )


TRAINING_ROWS_SQL = f"""
SELECT user_id, merchant_id, CASE WHEN label = 0 THEN -1 ELSE 1 END AS truth,
    [age_range, gender, {sql.COUNT_NAMES}]::DOUBLE[] AS features
FROM {sql.complete_rows(f"({PAIR_FEATURES_SQL})")}
"""


def pair_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the pair activity store from the log, merge in the feed, and return the table."""
    tables = Tables(spark, data_dir)
    store = ActivityStore(spark, create_scratch_folder(spark))
    store.initialise(tables.log)
    store.merge(tables.feed)
    return store.read()


PAIR_ACTIVITY_REFRESH_SQL = f"""
SELECT user_id, seller_id AS merchant_id, {sql.COUNT_AGGREGATES},
    CASE WHEN bool_and(fresh) THEN 'inserted' WHEN bool_or(fresh) THEN 'updated'
        ELSE 'unchanged' END AS state
FROM (SELECT {sql.LOG_COLUMNS}, false AS fresh FROM user_log
      UNION ALL SELECT {sql.LOG_COLUMNS}, true FROM {sql.DEDUPLICATED_FEED})
WHERE {sql.IS_COMPLETE_ACTION} GROUP BY user_id, seller_id
"""


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the profile store, apply upserts and deletes, and return the table."""
    tables = Tables(spark, data_dir)
    store = ProfileStore(spark, create_scratch_folder(spark))
    store.initialise(tables.profiles)
    store.merge(tables.stored("profile_updates"))
    return store.read()


PROFILE_UPSERT_SQL = """
SELECT user_id, age_range, gender, changed_at FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT erased
UNION ALL
SELECT user_id, age_range, gender, NULL FROM user_info ANTI JOIN profile_updates USING (user_id)
"""


def first_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pair's features as of its first purchase date, with the days to repurchase."""
    tables = Tables(spark, data_dir)
    return history.first_purchase_features(tables.log, tables.profiles)


FIRST_PURCHASE_FEATURES_SQL = f"""
WITH dated AS (SELECT *, {sql.DATE} AS day FROM user_log WHERE day IS NOT NULL),
firsts AS (
    SELECT user_id, seller_id, time_stamp AS first_day,
        (lead(day) OVER pair - day)::INTEGER AS days_to_repeat,
        ((SELECT max(day) FROM dated) - day)::INTEGER AS days_observed
    FROM (SELECT DISTINCT user_id, seller_id, time_stamp, day
          FROM dated WHERE action_type = 2 AND {sql.IS_KNOWN_PAIR})
    WINDOW pair AS (PARTITION BY user_id, seller_id ORDER BY day)
    QUALIFY row_number() OVER pair = 1
), so_far AS (
    SELECT * FROM dated JOIN firsts USING (user_id, seller_id) WHERE time_stamp <= first_day
), chosen AS (
    SELECT * FROM {sql.complete_rows("user_info")}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age_range, gender) = 1
)
SELECT user_id, merchant_id, first_day, days_to_repeat, days_observed,
    coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender,
    coalesce(COLUMNS({ACTIVITY.names}), 0)
FROM (SELECT * RENAME (seller_id AS merchant_id) FROM firsts)
LEFT JOIN chosen USING (user_id)
LEFT JOIN ({sql.pair_counts("so_far")}) USING (user_id, merchant_id)
"""


def shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed per shopper, splitting on more than 30 minutes of inactivity."""
    return sessions.shopper_sessions(Tables(spark, data_dir).feed)


SHOPPER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, acted_at > lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM {sql.DEDUPLICATED_FEED} WHERE user_id IS NOT NULL AND acted_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY acted_at) AS visit
    FROM marked
)
SELECT user_id, min(acted_at) AS started_at, max(acted_at) AS ended_at, count(*) AS n_actions,
    count(*) FILTER (action_type = 2) AS n_purchases, count(DISTINCT seller_id) AS n_merchants,
    min(acted_at) FILTER (action_type = 2) AS first_bought_at
FROM numbered GROUP BY user_id, visit
"""


def erased_user_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables with erased users removed and return deletion counts per table."""
    return purge_erased_users(Tables(spark, data_dir), create_scratch_folder(spark))


ERASED_USER_PURGE_SQL = """
WITH gone AS (
    SELECT user_id, erased FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND erased
)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_before, count(erased) AS n_removed,
        n_before - n_removed AS n_after, count(DISTINCT user_id) FILTER (erased) AS n_users_removed,
        count(DISTINCT user_id) - n_users_removed AS n_users_left
    FROM {name} LEFT JOIN gone USING (user_id)""" for name in USER_TABLES
)
