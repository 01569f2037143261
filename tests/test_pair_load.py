"""Tests that pair aggregation sizes partitions and handles hot keys without changing results."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shoptide.operators import activity, history, joins, pair_load
from shoptide.operators.pair_load import PairLoad
from shoptide.plans import features
from shoptide.session import settings
from shoptide.sources.schemas import LOG, PROFILES
from shoptide.sources.tables import Tables
from tests.support import assert_matches_sql, get_executed_plan, rows

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(autouse=True)
def without_shortcuts(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


def make_purchases(spark, num_rows, user_id_expr):
    """Build a purchase log with a distinct item per row and one merchant per user."""
    return spark.range(0, num_rows, 1, 16).selectExpr(
        f"{user_id_expr} AS user_id",
        "id AS item_id",
        "id % 7 AS cat_id",
        "user_id % 5 + 1 AS merchant_id",
        "1L AS brand_id",
        "'1111' AS time_stamp",
        "2 AS action_type",
    )


def test_actions_are_shuffled_once_before_expansion_and_aggregation(spark, sample_data):
    reducer, mapper = get_executed_plan(
        features.pair_activity(spark, sample_data)
    ).split("Exchange")
    assert "Aggregate" in reducer and not re.search("Aggregate|Expand|Generate", mapper)


def test_partition_count_scales_with_log_size(spark, monkeypatch):
    monkeypatch.setattr(pair_load, "ACTIONS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (2 * cores, 6 * cores):
        counts_df = activity.pair_activity(
            make_purchases(spark, 100 * num_partitions, "id")
        )
        assert (
            counts_df.select(spark_partition_id()).distinct().count() == num_partitions
        )


def test_hot_pair_does_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(pair_load, "ACTIONS_PER_TASK", 1000)
    log = make_purchases(spark, 30_000, "if(id % 3 = 0, 0, id)")
    partition_sizes_df = (
        PairLoad.of(log).gather_others(log).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 1200
    counts = rows(activity.pair_activity(log))
    assert len(counts) == 20_001 and counts[0] == (
        0,
        1,
        10_000,
        10_000,
        7,
        1,
        0,
        0,
        10_000,
        0,
    )


def test_large_log_does_not_mark_every_bucket_hot():
    bucket_sizes = dict.fromkeys(range(pair_load.HASH_BUCKETS), 10**8) | {5: 10**9}
    assert PairLoad.of_slots(bucket_sizes) == PairLoad(
        (5,), (pair_load.HASH_BUCKETS - 1) * 10**8
    )


def test_hot_and_regular_pairs_handle_nulls_and_duplicates_identically(
    spark, hostile_data
):
    actions_df = activity.complete_actions(Tables(spark, hostile_data).log)
    half_hot_load = PairLoad(
        tuple(range(0, pair_load.HASH_BUCKETS, 2)), actions_df.count()
    )
    assert actions_df.select(half_hot_load.is_hot()).distinct().count() == 2
    counts_df = activity.count_pair_actions(actions_df, half_hot_load)
    assert_matches_sql(counts_df, hostile_data, features.PAIR_ACTIVITY_SQL)


def test_only_hot_keys_are_salted(spark):
    skewed_df = spark.range(0, 16_000, 1, 16).select((col("id") % 2).alias("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        keys_df = spark.range(5).toDF("key")
        joined_df = joins.salted_join(
            skewed_df, keys_df, ["key"], is_hot=col("key") == 1
        )
        unsalted, *salted = rows(joined_df.groupBy("key", spark_partition_id()).count())
    assert unsalted[2] == sum(size for _, _, size in salted) == 8000 and len(salted) > 2


def test_first_purchase_features_avoid_item_shuffle_and_self_join(spark, sample_data):
    plan = get_executed_plan(features.first_purchase_features(spark, sample_data))
    assert not re.search(r"Exchange hashpartitioning\([^)]*item_id|Broadcast", plan)
    assert plan.count("SortMergeJoin") == 3


@pytest.mark.parametrize("per_task", [3, 1000], ids=["hot pair", "no hot pair"])
def test_first_purchase_features_handle_nulls_and_invalid_dates(
    table, monkeypatch, per_task
):
    monkeypatch.setattr(pair_load, "ACTIONS_PER_TASK", per_task)
    # The null values and the invalid date are synthetic.
    log = [
        *[(1, 1, 1, 5, 1, "0101", 0)] * 3,
        (1, 2, 1, 5, 1, "0102", 2),
        (1, 3, 2, 5, 1, "0105", 2),
        (2, 1, 1, 5, None, "0103", 2),
        (3, 1, 1, 5, 1, "0230", 2),
        (3, 1, 1, 5, 1, None, 2),
        (None, 1, 1, None, 1, "0110", 2),
    ]
    profiles_df = table([(1, 4, 0), (1, 3, 1), (2, None, 1)], PROFILES)
    assert rows(history.first_purchase_features(table(log, LOG), profiles_df)) == [
        (1, 5, "0102", 3, 8, 3, 1, 4, 2, 1, 2, 3, 0, 1, 0),
        (2, 5, "0103", None, 7, 0, 2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
