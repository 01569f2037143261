"""Gender and age shares of buyers.

Shares are computed over the buyers' valid profile rows: repeat purchases are deduplicated, but
duplicate profiles each count. Gender and age use the same population, so a profile with only one
of them known is excluded from both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shoptide.codes import PURCHASE, SALE_DAY, SEGMENT_KEYS, UNKNOWN_AGE, UNKNOWN_GENDER
from shoptide.functions.actions import is_purchase
from shoptide.functions.chance import uniform
from shoptide.functions.days import is_on_day
from shoptide.functions.nulls import present
from shoptide.functions.profiles import is_valid_profile
from shoptide.operators.joins import skew_join

DIMENSIONS = ("gender", "age_range")

_SHARES_QUERY = """
WITH buyers AS (
    SELECT DISTINCT user_id
    FROM IDENTIFIER(:log)
    WHERE time_stamp = :day AND action_type = :purchase
), valid_profiles AS (
    SELECT user_id, age_range, gender, count(*) AS copies
    FROM IDENTIFIER(:profiles)
    WHERE age_range <> :unknown_age AND gender <> :unknown_gender
    GROUP BY user_id, age_range, gender
), buckets AS (
    SELECT IF(grouping(gender) = 0, 'gender', 'age_range') AS dim,
           coalesce(gender, age_range) AS bucket,
           sum(copies) AS n
    FROM valid_profiles LEFT SEMI JOIN buyers USING (user_id)
    GROUP BY GROUPING SETS ((gender), (age_range))
)
SELECT dim, bucket, n, n / sum(n) OVER (PARTITION BY dim) AS ratio
FROM buckets
"""


def purchases(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Return the purchases on ``day`` with a non-null ``user_id``."""
    return log.filter(is_on_day(day) & is_purchase() & present("user_id"))


def count_profile_copies(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles and count their ``copies``, so duplicates never fan out a join."""
    return profiles.groupBy("user_id", *SEGMENT_KEYS).agg(count("*").alias("copies"))


def buyer_profiles(
    purchases_df: DataFrame, profiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join the distinct buyers in each group to their :func:`count_profile_copies` rows."""
    buyers = purchases_df.select(*group_cols, "user_id").distinct()
    if group_cols:
        return skew_join(buyers, count_profile_copies(profiles), "user_id")
    return count_profile_copies(profiles).join(buyers, "user_id")


def bucket_counts(population: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum ``copies`` by gender and by age bucket, returning ``dim, bucket, n`` per group."""
    buckets = population.unpivot(
        [*group_cols, "copies"], list(DIMENSIONS), "dim", "bucket"
    )
    return buckets.groupBy(*group_cols, "dim", "bucket").agg(F.sum("copies").alias("n"))


def with_ratio(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each bucket's ``ratio`` of its dimension total. The window has only one row per code."""
    total = F.sum("n").over(Window.partitionBy(*group_cols, "dim"))
    return counts.withColumn("ratio", col("n") / total)


def shares(
    purchases_df: DataFrame, valid_profiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``dim, bucket, n, ratio`` among the buyers in each group of purchases."""
    return with_ratio(
        bucket_counts(
            buyer_profiles(purchases_df, valid_profiles, group_cols), group_cols
        ),
        group_cols,
    )


def buyer_demographics(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """``dim, bucket, n, ratio`` for each gender and each age bucket of the day's buyers."""
    return shares(purchases(log, day), profiles.filter(is_valid_profile()))


def buyer_demographics_sql(
    spark: SparkSession, log_table: str, profile_table: str, day: str = SALE_DAY
) -> DataFrame:
    """Compute :func:`buyer_demographics` with Spark SQL over two named tables."""
    query_params = {
        "log": log_table,
        "profiles": profile_table,
        "day": day,
        "purchase": PURCHASE,
        "unknown_age": UNKNOWN_AGE,
        "unknown_gender": UNKNOWN_GENDER,
    }
    return spark.sql(_SHARES_QUERY, args=query_params)


def select_dimension(demographics: DataFrame, by: str) -> DataFrame:
    """Return ``<by>, n, ratio`` for one dimension, ``gender`` or ``age_range``."""
    if by not in DIMENSIONS:
        raise ValueError(f"Shares are by one of {DIMENSIONS}, not by {by!r}.")
    return demographics.filter(col("dim") == by).select(
        col("bucket").alias(by), "n", "ratio"
    )


def buyer_share(
    log: DataFrame, profiles: DataFrame, by: str, day: str = SALE_DAY
) -> DataFrame:
    """Return ``<by>, n, ratio`` for the buyers on ``day``, by ``gender`` or ``age_range``."""
    return select_dimension(buyer_demographics(log, profiles, day), by)


def daily_buyer_demographics(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute :func:`buyer_demographics` per ``time_stamp`` value, including malformed ones."""
    purchases_df = log.filter(is_purchase() & present("user_id", "time_stamp"))
    return shares(purchases_df, profiles.filter(is_valid_profile()), ["time_stamp"])


def merchant_buyer_demographics(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Compute :func:`buyer_demographics` per merchant, with the ``lift`` over the market ratio."""
    purchases_df = purchases(log, day).filter(present("merchant_id"))
    merchant_shares = shares(
        purchases_df, profiles.filter(is_valid_profile()), ["merchant_id"]
    )
    market_shares = buyer_demographics(log, profiles, day).select(
        "dim", "bucket", col("ratio").alias("market_ratio")
    )
    lift = col("ratio") / col("market_ratio")
    joined = skew_join(merchant_shares, market_shares, ["dim", "bucket"], "left")
    return joined.select(*merchant_shares.columns, lift.alias("lift"))


def sampled_buyer_shares(
    log: DataFrame,
    profiles: DataFrame,
    day: str = SALE_DAY,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate :func:`buyer_demographics` from a deterministic sample of users.

    The same users are sampled from both tables, so sampling happens before any shuffle.
    """
    in_sample = uniform(["user_id"], seed) < fraction
    estimate = buyer_demographics(
        log.filter(in_sample), profiles.filter(in_sample), day
    )
    return estimate.withColumnsRenamed({"n": "n_sampled", "ratio": "ratio_est"})


def purchase_cube(
    log: DataFrame, profiles: DataFrame, day: str = SALE_DAY
) -> DataFrame:
    """Count purchases and exact distinct buyers on ``day``, cubed by category, age and gender.

    Null marks a rolled-up dimension. A purchase counts once per valid profile row of its user.
    """
    purchase_counts = (
        purchases(log, day)
        .filter(present("cat_id"))
        .groupBy("user_id", "cat_id")
        .count()
    )
    joined = skew_join(
        purchase_counts,
        count_profile_copies(profiles.filter(is_valid_profile())),
        "user_id",
    )
    return joined.cube("cat_id", *SEGMENT_KEYS).agg(
        F.sum(col("count") * col("copies")).alias("n_purchases"),
        count_distinct("user_id").alias("n_buyers"),
    )
