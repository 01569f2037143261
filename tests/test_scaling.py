"""Tests for the physical plan properties that let queries scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shoptide.operators import activity, demographics, features, joins, popularity
from shoptide.operators.joins import skew_join
from shoptide.plans import demographics as demographic_plans
from shoptide.plans import evaluation, loyalty, quality
from shoptide.plans import features as feature_plans
from shoptide.plans import popularity as popularity_plans
from shoptide.session import settings
from shoptide.sources.schemas import PROFILES
from tests.support import assert_matches_sql, get_executed_plan

# Simulate terabyte-scale planning on small data: disable auto-broadcast and lower skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.maxMetadataStringLength": 1000,
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def hot_user_log(spark):
    """Skewed log: user 0 has a third of the rows, each with a distinct merchant and category."""
    row_id = col("id")
    id_cols = [
        row_id.alias(name) for name in ("item_id", "cat_id", "merchant_id", "brand_id")
    ]
    return spark.range(0, 60_000, 1, 16).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("user_id"),
        *id_cols,
        lit("1111").alias("time_stamp"),
        lit(2).alias("action_type"),
    )


def test_skew_join_splits_skewed_key_when_plain_join_does_not(hot_user_log):
    totals_df = hot_user_log.groupBy("user_id").count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(joined_df.groupBy("user_id", "item_id").sum("count"))

    assert "skew=true" not in get_aggregation_plan(
        hot_user_log.join(totals_df, "user_id")
    )
    assert "skew=true" in get_aggregation_plan(
        skew_join(hot_user_log, totals_df, "user_id")
    )


@pytest.mark.parametrize(
    "operator",
    [
        popularity.young_merchants,
        popularity.young_rule_breakdown,
        popularity.top_merchants_by_segment,
        demographics.merchant_buyer_demographics,
        demographics.purchase_cube,
    ],
)
def test_profile_join_splits_skewed_user(spark, hot_user_log, operator):
    profiles_df = (
        spark.range(60_000)
        .selectExpr("id", "int(id % 8 + 1)", "1")
        .toDF(*PROFILES.names)
    )
    assert re.search(
        r"Join\(skew=true\) \[user_id",
        get_executed_plan(operator(hot_user_log, profiles_df)),
    )


def test_user_with_many_profiles_triggers_skew_join(spark, hot_user_log):
    profiles_df = hot_user_log.selectExpr(
        "user_id", "int(item_id) AS age_range", "1 AS gender"
    )
    pairs_df = spark.range(100).selectExpr(
        "id AS user_id", "id AS merchant_id", "1 AS label"
    )
    plan = get_executed_plan(
        features.pair_features(pairs_df, hot_user_log, profiles_df)
    )
    assert re.search(r"Join\(skew=true\) \[user_id#\d+L\]", plan)


def test_duplicate_pairs_and_profiles_multiply_weights_without_row_explosion(
    spark, hot_user_log
):
    range_df = spark.range(1_000_000)
    pairs_df = range_df.selectExpr("0L AS user_id", "0L AS merchant_id", "1 AS label")
    profiles_df = range_df.selectExpr("0L AS user_id", "3 AS age_range", "1 AS gender")
    (row,) = features.weighted_training_rows(
        pairs_df, hot_user_log, profiles_df
    ).collect()
    assert row.copies == 10**12


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (feature_plans.pair_features, feature_plans.PAIR_FEATURES_SQL),
        (feature_plans.scoring_features, feature_plans.SCORING_FEATURES_SQL),
    ],
    ids=["labelled", "unlabelled"],
)
def test_pairs_above_key_limit_are_not_broadcast(
    spark, hostile_data, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    with settings(spark, {joins.BROADCAST_SETTING: 1}):
        result_df = query(spark, hostile_data)
    assert_matches_sql(result_df, hostile_data, sql)
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", get_executed_plan(result_df)
    )


def test_prefilter_distributes_duplicate_rows_across_partitions_without_aqe(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    skewed_df = spark.range(0, 16_000, 1, 16).select(lit(1).alias("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        filtered_df = joins.prefilter_by_keys(
            skewed_df, spark.range(5).selectExpr("int(id) AS key"), ["key"]
        )
        partition_sizes = [
            n for _, n in filtered_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 4000


def test_hot_items_prunes_columns_and_shuffles_once(spark, sample_data):
    plan = get_executed_plan(popularity_plans.hot_items(spark, sample_data))
    assert (
        "ReadSchema: struct<item_id:bigint,time_stamp:string,action_type:int>" in plan
    )
    assert "EqualTo(time_stamp,1111), In(action_type, [1,2,3])" in plan
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1


def test_pair_features_scans_log_once(spark, sample_data):
    plan = get_executed_plan(feature_plans.pair_features(spark, sample_data))
    assert plan.count("user_log.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        popularity_plans.daily_hot_items,
        popularity_plans.category_hot_items,
        popularity_plans.top_merchants_by_segment,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_data, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, sample_data))
    )


@pytest.mark.parametrize(
    "query",
    [
        popularity_plans.young_merchants,
        demographic_plans.buyer_demographics_sql,
        demographic_plans.merchant_buyer_demographics,
        feature_plans.pair_activity,
        quality.pair_coverage_audit,
        loyalty.category_sale_day_lift,
        loyalty.repeat_rate_by_segment,
        evaluation.merchant_auc,
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, sample_data, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        get_executed_plan(query(spark, sample_data)),
    )


def test_facets_rebalances_skewed_partitions_before_expand(hot_user_log):
    plan = get_executed_plan(
        activity.facets(hot_user_log, ["user_id"], extra=["merchant_id"])
    )
    assert re.search(r"Expand.*AQEShuffleRead[^\n]*skewed.*REBALANCE", plan, re.DOTALL)
