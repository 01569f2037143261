"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Broadcast at most this many keys, which limits the hash table to about 250 MB.
MAX_BROADCAST_KEYS = 4_000_000
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
SALT_BUCKETS = 8
_NO_PARTITION_LIMIT = 2**31 - 1


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from the join's own
    shuffles and no downstream step relies on the join's partitioning. Joining with an aggregate on
    the same key, or grouping on that key afterwards, silently disables splitting. Hiding the
    partitioning of ``right`` and of the result keeps it enabled.

    ``left`` is the skewed side. An inner join can also split hot keys in ``right``. There is no
    broadcast hint, so a side is broadcast only if it is under Spark's broadcast threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _hide_partitioning(left.join(_hide_partitioning(right), join_keys, how))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    is_hot: Column | None = None,
) -> DataFrame:
    """Run a :func:`skew_join` with each key of ``left`` salted into ``SALT_BUCKETS`` buckets.

    AQE measures skew in bytes, and large numbers of duplicate rows compress so well that it detects
    the skew late.

    Salting a key replicates its ``right`` rows for every salt value. If ``is_hot`` is given, only
    matching keys are salted. It must reference only the join key columns.
    """
    n_salts = (
        lit(SALT_BUCKETS) if is_hot is None else when(is_hot, SALT_BUCKETS).otherwise(1)
    )
    exploded_salt = explode(sequence(lit(0), n_salts - 1))
    salted_left = left.withColumn("salt", spark_partition_id() % n_salts)
    joined = skew_join(
        salted_left, right.withColumn("salt", exploded_salt), [*on, "salt"], how
    )
    return joined.drop("salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df``. A downstream join must apply the exact filter.

    Small key sets are broadcast as hashes, so a collision can cause a rare false positive.
    Falls back to :func:`salted_join` for larger key sets or when broadcast joins are disabled.
    """
    broadcast_enabled = not df.sparkSession.conf.get(BROADCAST_SETTING).startswith("-")
    if broadcast_enabled and keys_df.count() <= MAX_BROADCAST_KEYS:
        hashes = broadcast(keys_df.select(key_hash(on).alias("wanted_hash")))
        return df.join(hashes, key_hash(on) == col("wanted_hash"), "left_semi")
    distinct_keys = keys_df.select(*on).distinct().hint("merge")
    return salted_join(df, distinct_keys, on, "left_semi").select(*df.columns)


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def _hide_partitioning(table: DataFrame) -> DataFrame:
    """Hide the partitioning from the planner. Coalescing to a higher partition count moves no data."""
    return table.coalesce(_NO_PARTITION_LIMIT)
