"""Tests that each built-in query with an exact result matches its reference SQL."""

import pytest

from shoptide.plans import (
    affinity,
    demographics,
    estimates,
    evaluation,
    features,
    live,
    loyalty,
    popularity,
    quality,
)
from tests.support import assert_matches_sql

CASES = [
    (popularity.hot_items, popularity.HOT_ITEMS_SQL),
    (popularity.full_item_ranking, popularity.FULL_ITEM_RANKING_SQL),
    (popularity.daily_hot_items, popularity.DAILY_HOT_ITEMS_SQL),
    (popularity.category_hot_items, popularity.CATEGORY_HOT_ITEMS_SQL),
    (popularity.young_merchants, popularity.YOUNG_MERCHANTS_SQL),
    (popularity.young_merchants_strict, popularity.YOUNG_MERCHANTS_STRICT_SQL),
    (popularity.young_rule_breakdown, popularity.YOUNG_RULE_BREAKDOWN_SQL),
    (popularity.top_merchants_by_segment, popularity.TOP_MERCHANTS_BY_SEGMENT_SQL),
    (demographics.buyer_demographics, demographics.BUYER_DEMOGRAPHICS_SQL),
    (demographics.buyer_demographics_sql, demographics.BUYER_DEMOGRAPHICS_SQL),
    (demographics.buyer_gender_share, demographics.BUYER_GENDER_SHARE_SQL),
    (demographics.buyer_age_share, demographics.BUYER_AGE_SHARE_SQL),
    (demographics.daily_buyer_demographics, demographics.DAILY_BUYER_DEMOGRAPHICS_SQL),
    (
        demographics.merchant_buyer_demographics,
        demographics.MERCHANT_BUYER_DEMOGRAPHICS_SQL,
    ),
    (demographics.sale_day_purchase_cube, demographics.SALE_DAY_PURCHASE_CUBE_SQL),
    (features.pair_activity, features.PAIR_ACTIVITY_SQL),
    (features.merchant_activity, features.MERCHANT_ACTIVITY_SQL),
    (features.shopper_activity, features.SHOPPER_ACTIVITY_SQL),
    (features.pair_features, features.PAIR_FEATURES_SQL),
    (features.scoring_features, features.SCORING_FEATURES_SQL),
    (features.training_rows, features.TRAINING_ROWS_SQL),
    (features.pair_activity_refresh, features.PAIR_ACTIVITY_REFRESH_SQL),
    (features.profile_upsert, features.PROFILE_UPSERT_SQL),
    (features.first_purchase_features, features.FIRST_PURCHASE_FEATURES_SQL),
    (features.shopper_sessions, features.SHOPPER_SESSIONS_SQL),
    (features.erased_user_purge, features.ERASED_USER_PURGE_SQL),
    (quality.log_line_quarantine, quality.LOG_LINE_QUARANTINE_SQL),
    (quality.missing_value_audit, quality.MISSING_VALUE_AUDIT_SQL),
    (quality.profile_key_conflicts, quality.PROFILE_KEY_CONFLICTS_SQL),
    (quality.pair_coverage_audit, quality.PAIR_COVERAGE_AUDIT_SQL),
    (quality.pair_label_conflicts, quality.PAIR_LABEL_CONFLICTS_SQL),
    (quality.daily_log_coverage, quality.DAILY_LOG_COVERAGE_SQL),
    (quality.crawler_suspects, quality.CRAWLER_SUSPECTS_SQL),
    (quality.feed_delivery_health, quality.FEED_DELIVERY_HEALTH_SQL),
    (quality.feature_drift, quality.FEATURE_DRIFT_SQL),
    (loyalty.new_sale_day_buyers, loyalty.NEW_SALE_DAY_BUYERS_SQL),
    (loyalty.merchant_repeat_history, loyalty.MERCHANT_REPEAT_HISTORY_SQL),
    (loyalty.repeat_rate_by_segment, loyalty.REPEAT_RATE_BY_SEGMENT_SQL),
    (loyalty.buyer_cohort_retention, loyalty.BUYER_COHORT_RETENTION_SQL),
    (loyalty.repurchase_gaps, loyalty.REPURCHASE_GAPS_SQL),
    (loyalty.merchant_funnel, loyalty.MERCHANT_FUNNEL_SQL),
    (loyalty.presale_intent_conversion, loyalty.PRESALE_INTENT_CONVERSION_SQL),
    (loyalty.category_sale_day_lift, loyalty.CATEGORY_SALE_DAY_LIFT_SQL),
    (evaluation.majority_vote, evaluation.MAJORITY_VOTE_SQL),
    (evaluation.fold_metrics, evaluation.FOLD_METRICS_SQL),
    (evaluation.vote_sweep_summary, evaluation.VOTE_SWEEP_SUMMARY_SQL),
    (evaluation.vote_roc_curve, evaluation.VOTE_ROC_CURVE_SQL),
    (evaluation.merchant_auc, evaluation.MERCHANT_AUC_SQL),
    (evaluation.repeat_buyer_contrast, evaluation.REPEAT_BUYER_CONTRAST_SQL),
    (affinity.items_bought_together, affinity.ITEMS_BOUGHT_TOGETHER_SQL),
    (affinity.copurchase_item_groups, affinity.COPURCHASE_ITEM_GROUPS_SQL),
    (affinity.merchant_buyer_overlap, affinity.MERCHANT_BUYER_OVERLAP_SQL),
    (affinity.frequent_category_sets, affinity.FREQUENT_CATEGORY_SETS_SQL),
    (affinity.merchant_flow_rank, affinity.MERCHANT_FLOW_RANK_SQL),
    (estimates.approx_activity_quantiles, estimates.ACTIVITY_QUANTILES_SQL),
    (live.stream_log_landing, live.LANDED_LOG_SQL),
    (live.stream_hot_items, live.FEED_HOT_ITEMS_SQL),
    (live.stream_young_merchants, live.FEED_YOUNG_MERCHANTS_SQL),
    (live.stream_buyer_demographics, live.FEED_BUYER_DEMOGRAPHICS_SQL),
    (live.stream_pair_activity, live.FEED_PAIR_ACTIVITY_SQL),
    (live.stream_merchant_hourly, live.MERCHANT_HOURS_SQL),
    (live.stream_new_buyers, live.FEED_NEW_BUYERS_SQL),
    (live.stream_cart_to_purchase, live.CART_OUTCOMES_SQL),
]


@pytest.mark.parametrize("data", ["sample_data", "hostile_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, request, query, sql, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
