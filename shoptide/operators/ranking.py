"""Top-k and full rankings that never sort an entire DataFrame or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shoptide.session import shuffle_partitions
from shoptide.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(metric_col: str, tiebreaker_col: str) -> list[Column]:
    """Return the sort order for all rankings: metric descending, then id ascending with nulls last."""
    return [desc(metric_col), asc_nulls_last(tiebreaker_col)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its local top k."""
    return _with_rank(df.orderBy(*order_by).limit(k), [], order_by)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to k rows per task before the shuffle, so large groups shuffle little
    data. This applies only up to a configured k; above it, salted subgroups are limited first.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get(GROUP_LIMIT_SETTING)):
        salt = pmod(xxhash64(*df.columns), shuffle_partitions(spark))
        df = (
            _with_rank(df, [*group_cols, salt], order_by)
            .filter(col("rank") <= k)
            .drop("rank")
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in group_cols]
    return (
        df.withColumn("rank", row_number)
        .filter(col("rank") <= k)
        .select(*group_cols, col("rank").cast("long"), *other_cols)
    )


def rank_all(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global 1-based ``rank`` to every row.

    After sorting, a row's rank is its position in its range partition plus the sizes of all preceding
    partitions. The partitions are materialized so that a task retry cannot sample different bounds.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("range").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range")) - col("last")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = broadcast(partition_stats.select("range", offset.alias("shift")))
    rank = col("place") + col("shift")
    return sorted_df.join(offsets, "range").select(rank.alias("rank"), *df.columns)


def _with_rank(
    df: DataFrame, group_cols: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.select(row_number.cast("long").alias("rank"), "*")
