"""Write copies of the stored tables with all rows of erased users removed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    count_distinct,
    max_by,
    struct,
    xxhash64,
    zeroifnull,
)

from shoptide.operators.joins import skew_join
from shoptide.session import run_concurrently
from shoptide.sources.folders import (
    claim_workspace,
    fingerprint_files,
    exists,
    escape_glob,
    publishing,
)
from shoptide.sources.schemas import LONG, TEXT, schema_of
from shoptide.sources.scratch import materialized
from shoptide.sources.tables import Tables, small_table
from shoptide.stores.profiles import PRECEDENCE_COLUMNS

USER_TABLES = (
    "user_log",
    "log_feed",
    "user_info",
    "train_pairs",
    "test_pairs",
    "tree_votes",
)
PURGE_STATS_SCHEMA = schema_of(
    table_name=TEXT,
    n_before=LONG,
    n_removed=LONG,
    n_after=LONG,
    n_users_removed=LONG,
    n_users_left=LONG,
)
# Statistics directory inside each purged table. The leading underscore hides it from table scans.
PURGE_STATS_DIR = "_purge/tally"


def get_erased_users(updates: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest profile update is an erasure."""
    is_erased = max_by("erased", struct(*PRECEDENCE_COLUMNS)).alias("erased")
    return updates.groupBy("user_id").agg(is_erased).filter("erased").select("user_id")


def purge_erased_users(tables: Tables, output: str) -> DataFrame:
    """Write the ``USER_TABLES`` to ``output`` without erased users, and return per-table stats.

    The source directory is not modified, and ``output`` can then replace it. Each table is
    published atomically with its stats, so rerunning an interrupted job purges the remaining tables
    and returns the same report. A rerun is rejected if the tables or the set of erased users have
    changed since the first run.
    """
    spark = tables.spark
    purged = Tables(tables.spark, output)
    with materialized(
        spark, get_erased_users(tables.stored("profile_updates"))
    ) as erased:
        users_fingerprint = tuple(
            erased.agg(count("*"), bit_xor(xxhash64("user_id"))).first()
        )
        files_fingerprint = fingerprint_files(
            spark, [tables.path(name) for name in USER_TABLES]
        )
        claim_workspace(
            spark, output, f"{files_fingerprint}\nerased users {users_fingerprint}\n"
        )
        pending_tables = [
            name for name in USER_TABLES if not exists(spark, purged.path(name))
        ]
        run_concurrently(
            spark,
            [
                partial(_purge_table, tables, purged, name, erased)
                for name in pending_tables
            ],
        )
    stats_paths = [
        escape_glob(f"{purged.path(name)}/{PURGE_STATS_DIR}") for name in USER_TABLES
    ]
    return spark.read.schema(PURGE_STATS_SCHEMA).parquet(*stats_paths)


def _purge_table(tables: Tables, purged: Tables, name: str, erased: DataFrame) -> None:
    """Purge one table from a snapshot, so that all counts are consistent.

    The snapshot is deleted before the purged table is published.
    """
    spark = tables.spark
    with (
        publishing(spark, purged.path(name)) as staging_path,
        materialized(spark, tables.stored(name)) as snapshot_df,
    ):
        skew_join(snapshot_df, erased, "user_id", "left_anti").select(
            *snapshot_df.columns
        ).write.parquet(staging_path)
        removed_counts = (
            snapshot_df.groupBy("user_id").count().join(erased, "user_id", "left_semi")
        )
        n_removed, n_users_removed = removed_counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        remaining_df = spark.read.schema(snapshot_df.schema).parquet(
            escape_glob(staging_path)
        )
        n_after, n_users_left = remaining_df.agg(
            count("*"), count_distinct("user_id")
        ).first()
        stats = (
            name,
            snapshot_df.count(),
            n_removed,
            n_after,
            n_users_removed,
            n_users_left,
        )
        small_table(spark, [stats], PURGE_STATS_SCHEMA).write.parquet(
            f"{staging_path}/{PURGE_STATS_DIR}"
        )
