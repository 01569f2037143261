"""Data quality checks for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.ingest import quarantine_log_lines
from shoptide.operators import audits
from shoptide.operators.features import FeatureSource
from shoptide.plans import sql_parts as sql
from shoptide.plans.features import PAIR_FEATURES_SQL, SCORING_FEATURES_SQL
from shoptide.sources.schemas import STORED_TABLES
from shoptide.sources.scratch import create_scratch_folder
from shoptide.sources.tables import Tables

MODEL_INPUTS = ("user_log", "user_info", "train_pairs", "test_pairs")


def log_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid log lines separately, and return the invalid lines with reasons."""
    lines = Tables(spark, data_dir).stored("log_lines")
    quarantined = quarantine_log_lines(
        lines, f"{create_scratch_folder(spark)}/lines"
    ).quarantine
    return quarantined.select("file_id", "line_no", "reason", "raw_line")


LOG_LINE_QUARANTINE_SQL = f"""
WITH split AS (SELECT *, string_split(raw_line, ',') AS f, f[6] AS time_stamp FROM log_lines)
SELECT file_id, line_no, CASE
    WHEN line_no = 1 AND f[1] = 'user_id' THEN NULL
    WHEN raw_line = '' THEN 'blank'
    WHEN f[1] = 'user_id' THEN 'repeated_header'
    WHEN len(f) < 7 THEN 'too_few_fields'
    WHEN len(f) > 7 THEN 'too_many_fields'
    WHEN len([x FOR x IN f[1:5] IF x <> '' AND {sql.try_cast_integer("x")} IS NULL]) > 0 THEN 'bad_id'
    WHEN time_stamp <> '' AND {sql.DATE} IS NULL THEN 'bad_day'
    WHEN f[7] NOT IN ('', '0', '1', '2', '3') THEN 'bad_action' END AS reason, raw_line
FROM split WHERE reason IS NOT NULL
"""


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per input column and the rows dropped because of them."""
    tables = Tables(spark, data_dir)
    return audits.missing_values({name: tables.stored(name) for name in MODEL_INPUTS})


def _missing_values_sql(table: str, column: str) -> str:
    null_count_expr = " + ".join(
        f"({name} IS NULL)::INT" for name in STORED_TABLES[table].names
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (gaps > 0) AS n_dropped,
        count(*) FILTER ({column} IS NULL) AS n_null,
        count(*) FILTER ({column} IS NULL AND gaps = 1) AS n_only_null
    FROM (SELECT *, {null_count_expr} AS gaps FROM {table})"""


MISSING_VALUE_AUDIT_SQL = " UNION ALL ".join(
    _missing_values_sql(table, column)
    for table in MODEL_INPUTS
    for column in STORED_TABLES[table].names
)


def profile_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with multiple profile rows, which cause join fan-out in shares and features."""
    return audits.profile_key_conflicts(Tables(spark, data_dir).profiles)


PROFILE_KEY_CONFLICTS_SQL = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT [age_range, gender]) AS n_versions,
    count(*) FILTER ({sql.IS_VALID_PROFILE}) AS n_valid,
    count(*) FILTER (age_range IS NOT NULL AND gender IS NOT NULL) AS n_complete
FROM user_info WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
"""


def pair_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why labelled pairs are dropped from training and unlabelled pairs need imputation."""
    tables = Tables(spark, data_dir)
    return audits.pair_coverage(
        tables.labelled_pairs, tables.unlabelled_pairs, tables.log, tables.profiles
    )


PAIR_COVERAGE_AUDIT_SQL = f"""
WITH pairs AS (
    SELECT 'train' AS kind, user_id AS u, merchant_id AS m, label FROM train_pairs
    UNION ALL SELECT 'test', user_id, merchant_id, 0 FROM test_pairs
), judged AS (
    SELECT kind, CASE
        WHEN u IS NULL OR m IS NULL OR label IS NULL THEN 'null_field'
        WHEN NOT EXISTS (FROM user_info WHERE user_id = u) THEN 'no_profile'
        WHEN NOT EXISTS (FROM {sql.complete_rows("user_info")} WHERE user_id = u)
            THEN 'incomplete_profile'
        WHEN NOT EXISTS (FROM user_log WHERE user_id = u AND seller_id = m) THEN 'no_log'
        WHEN NOT EXISTS (FROM {sql.complete_rows("user_log")} WHERE user_id = u AND seller_id = m)
            THEN 'incomplete_log'
        ELSE 'usable' END AS status
    FROM pairs
)
SELECT kind, status, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY kind) AS ratio
FROM judged GROUP BY kind, status
"""


def pair_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labelled pairs that are duplicated, inconsistently labelled or in the scoring set."""
    tables = Tables(spark, data_dir)
    return audits.label_conflicts(tables.labelled_pairs, tables.unlabelled_pairs)


PAIR_LABEL_CONFLICTS_SQL = f"""
SELECT user_id, merchant_id, count(*) FILTER (label <> 0) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative, count(listed) > 0 AS also_unlabelled
FROM {sql.complete_rows("train_pairs")}
LEFT JOIN (SELECT DISTINCT *, 1 AS listed FROM test_pairs) USING (user_id, merchant_id)
GROUP BY user_id, merchant_id HAVING count(*) > 1 OR also_unlabelled
"""


def daily_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log volume for every calendar day to reveal days with no data."""
    return audits.daily_coverage(Tables(spark, data_dir).log)


DAILY_LOG_COVERAGE_SQL = f"""
WITH calendar AS (
    SELECT strftime(unnest(generate_series(min({sql.DATE}), max({sql.DATE}), INTERVAL 1 DAY)),
        '%m%d') AS date
    FROM user_log
)
SELECT date AS time_stamp, count(time_stamp) AS n_actions,
    count(*) FILTER (action_type = 2) AS n_purchases
FROM calendar LEFT JOIN user_log ON time_stamp = date GROUP BY date
"""


def crawler_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with no purchases and at least 10 times the average action count."""
    return audits.crawler_suspects(Tables(spark, data_dir).log)


CRAWLER_SUSPECTS_SQL = """
SELECT user_id, count(*) AS n_actions, count(*) / sum(count(*)) OVER () AS ratio
FROM user_log WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY count(*) FILTER (action_type = 2) = 0 AND count(*) >= 10 * avg(count(*)) OVER ()
"""


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records per day that were redelivered, arrived late or lack an event time."""
    return audits.feed_health(Tables(spark, data_dir).feed)


FEED_DELIVERY_HEALTH_SQL = """
SELECT received_at::DATE AS received_on, count(*) AS n_records,
    count(*) FILTER (deliveries > 1) AS n_redelivered,
    count(*) FILTER (received_at > acted_at + INTERVAL 24 HOURS) AS n_late,
    count(*) - count(acted_at) AS n_untimed
FROM (SELECT *, count(*) AS deliveries FROM log_feed GROUP BY ALL) GROUP BY 1
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring sets."""
    tables = Tables(spark, data_dir)
    source = FeatureSource.for_both(*tables.model_inputs)
    training_df = source.weighted_training_rows(tables.labelled_pairs)
    return audits.feature_drift(
        training_df, source.scoring_features(tables.unlabelled_pairs)
    )


FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT *, true AS trained FROM {sql.complete_rows(f"({PAIR_FEATURES_SQL})")}
    UNION ALL BY NAME SELECT *, false AS trained FROM ({SCORING_FEATURES_SQL})
), gaps AS (
    SELECT *, count_if(trained) OVER rising / nullif(count_if(trained) OVER whole, 0)
        - count_if(NOT trained) OVER rising / nullif(count_if(NOT trained) OVER whole, 0) AS gap
    FROM (UNPIVOT sides ON age_range, gender, {sql.COUNT_NAMES} INTO NAME feature VALUE amount)
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY amount)
)
SELECT feature, avg(amount) FILTER (trained) AS mean_training,
    avg(amount) FILTER (NOT trained) AS mean_scoring, max(abs(gap)) AS distance
FROM gaps GROUP BY feature
"""
