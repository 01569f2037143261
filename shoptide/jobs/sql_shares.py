"""Buyer shares for SQL analysts: register the tables in the catalog, then query them."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.codes import SALE_DAY
from shoptide.operators.demographics import buyer_demographics_sql
from shoptide.sources.catalog import declare_table
from shoptide.sources.schemas import PROFILES, USER_LOG

LOG_TABLE = "shoptide_user_log"
PROFILE_TABLE = "shoptide_user_info"


def query_buyer_shares(
    spark: SparkSession,
    log_path: str,
    profile_path: str,
    file_format: str = "parquet",
    day: str = SALE_DAY,
) -> DataFrame:
    """``dim, bucket, n, ratio`` of the day's buyers. Both tables stay declared afterwards."""
    declare_table(spark, LOG_TABLE, USER_LOG, log_path, file_format)
    declare_table(spark, PROFILE_TABLE, PROFILES, profile_path, file_format)
    return buyer_demographics_sql(spark, LOG_TABLE, PROFILE_TABLE, day)
