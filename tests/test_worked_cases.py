"""Test queries on small inputs against hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from shoptide.plans import (
    affinity,
    demographics,
    estimates,
    evaluation,
    features,
    loyalty,
    popularity,
    quality,
)
from shoptide.sources.schemas import ACTIVITY, FEATURES
from tests.support import assert_same_rows, write_tables

CLICK, CART, BUY, FAVOURITE = range(4)
NON_PURCHASE_COLUMNS = "one_clicks", "shopping_carts", "favourite_times"
NOON = datetime(2023, 11, 11, 12)
# User 2 is duplicated, user 3 has no valid gender, and user 4 has two conflicting profiles.
PROFILES = [(1, 2, 0), (2, 5, 1), (2, 5, 1), (3, 2, 2), (4, 2, 0), (4, 5, 0)]


def make_log_row(user, day="1111", action=BUY, seller=100, item=1, cat=1, brand=1):
    return user, item, cat, seller, brand, day, action


def make_feed_record(record_id, acted_at, received_at=NOON, user=1, **log_fields):
    return record_id, received_at, acted_at, *make_log_row(user, **log_fields)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            query(spark, write_tables(tmp_path, **tables)).collect(), expected
        )

    return assert_query_result


class TestLoyalty:
    def test_new_buyers_accepts_any_four_digit_value_as_earlier_day(self, check):
        log = [
            make_log_row(1),
            make_log_row(1),
            make_log_row(1, "0601", None),
            make_log_row(1, "0520", CLICK),
            make_log_row(1, "1112"),
        ]
        log += [
            make_log_row(2),
            make_log_row(2, "0931"),
            make_log_row(3),
            make_log_row(3, "520"),
            make_log_row(None),
            make_log_row(4, action=CART),
        ]
        expected = [(1, 100, 2, 2, "0520"), (3, 100, 1, 0, "1111")]
        check(loyalty.new_sale_day_buyers, expected, user_log=log)

    def test_same_day_purchases_do_not_count_as_repeats(self, check):
        log = [
            make_log_row(1, "0601"),
            make_log_row(1, "0601"),
            make_log_row(1),
            make_log_row(2, "0601"),
            make_log_row(2, "0931"),
            make_log_row(3),
        ]
        log += [make_log_row(1, seller=200)]
        check(loyalty.merchant_repeat_history, [(100, 2, 1, 0.5, 1)], user_log=log)

    def test_duplicate_profiles_fan_out_and_missing_profile_defaults_to_unknown(
        self, check
    ):
        pairs = [(1, 100, 0), (1, 200, -1), (2, 100, 1), (9, 100, 0), (1, 100, None)]
        expected = [
            (2, 0, 2, 1, 0.5, 5 / 6),
            (5, 1, 2, 2, 1.0, 5 / 3),
            (0, 2, 1, 0, 0.0, 0.0),
        ]
        check(
            loyalty.repeat_rate_by_segment,
            expected,
            train_pairs=pairs,
            user_info=PROFILES,
        )

    def test_cohorts_exclude_invalid_dates(self, check):
        log = [make_log_row(1, day) for day in ("0531", "0701", "0702", "0931")]
        log += [make_log_row(2, "0520"), make_log_row(2, "0701", seller=200)]
        expected = [(5, 0, 2, 1.0), (5, 2, 1, 0.5), (7, 0, 1, 1.0)]
        check(loyalty.buyer_cohort_retention, expected, user_log=log)

    def test_median_gap_averages_middle_values_for_even_count(self, check):
        log = [make_log_row(1, day) for day in ("0228", "0301", "0301", "0303", "0931")]
        log += [make_log_row(2, day) for day in ("0530", "0604", "0704")] + [
            make_log_row(3, seller=200)
        ]
        check(loyalty.repurchase_gaps, [(100, 4, 9.5, 3.5, 30)], user_log=log)

    def test_same_day_funnel_steps_count_as_ordered(self, check):
        log = [make_log_row(1, action=action) for action in (BUY, FAVOURITE, CLICK)]
        log += [
            make_log_row(2, "0601", CART),
            make_log_row(2, "0602", CLICK),
            make_log_row(2, "0603"),
            make_log_row(2, "0604", CART),
        ]
        log += [
            make_log_row(3, "0601", CART),
            make_log_row(3, "0602", CLICK),
            make_log_row(3),
            make_log_row(4, action=CART),
            make_log_row(4),
        ]
        check(loyalty.merchant_funnel, [(100, 3, 2, 1, 1 / 3)], user_log=log)

    def test_lead_time_uses_latest_intent_day(self, check):
        log = [
            make_log_row(1, "1001", CART),
            make_log_row(1, "1110", CART),
            make_log_row(1, "1031", FAVOURITE),
        ]
        log += [
            make_log_row(1, seller=None),
            make_log_row(2, "1110", CART),
            make_log_row(2, item=2),
            make_log_row(3, "0931", CART),
        ]
        expected = [(CART, 1, 2, 1, 0.5), (FAVOURITE, 11, 1, 1, 1.0)]
        check(loyalty.presale_intent_conversion, expected, user_log=log)

    def test_lift_baseline_counts_presale_days_across_entire_log(self, check):
        log = [
            make_log_row(1),
            make_log_row(None),
            make_log_row(1, "0601"),
            make_log_row(1, "0931", CLICK, cat=None),
        ]
        log += [
            make_log_row(1, cat=2),
            make_log_row(1, "0602", cat=3),
            make_log_row(1, "1112", cat=4),
        ]
        expected = [(1, 2, 1, 6.0), (2, 1, 0, None), (3, 0, 1, 0.0)]
        check(loyalty.category_sale_day_lift, expected, user_log=log)


class TestAudits:
    def test_only_null_counts_as_missing(self, check):
        log = [
            make_log_row(1, ""),
            make_log_row(1, brand=None),
            make_log_row(None, brand=None),
        ]
        non_null_columns = [
            "item_id",
            "cat_id",
            "seller_id",
            "time_stamp",
            "action_type",
        ]
        expected = [
            ("user_log", "user_id", 3, 2, 1, 0),
            ("user_log", "brand_id", 3, 2, 2, 1),
            *(("user_log", name, 3, 2, 0, 0) for name in non_null_columns),
            *(
                ("user_info", name, 0, 0, 0, 0)
                for name in ("user_id", "age_range", "gender")
            ),
            *(
                ("train_pairs", name, 0, 0, 0, 0)
                for name in ("user_id", "merchant_id", "label")
            ),
            *(("test_pairs", name, 0, 0, 0, 0) for name in ("user_id", "merchant_id")),
        ]
        check(quality.missing_value_audit, expected, user_log=log)

    def test_duplicate_profiles_with_nulls_count_as_one_version(self, check):
        profiles = [*PROFILES, (3, None, 1), (3, None, 1), (None, 1, 1), (None, 1, 1)]
        expected = [(2, 2, 1, 2, 2), (3, 3, 2, 0, 1), (4, 2, 2, 2, 2)]
        check(quality.profile_key_conflicts, expected, user_info=profiles)

    def test_pair_coverage_assigns_first_matching_status(self, check):
        pairs = [(9, 100, None), (9, 100, 1), (5, 100, 1), (1, 200, 1), (1, 100, 1)]
        failure_statuses = [
            "null_field",
            "no_profile",
            "incomplete_profile",
            "no_log",
            "incomplete_log",
        ]
        check(
            quality.pair_coverage_audit,
            [
                *(("train", status, 1, 0.2) for status in failure_statuses),
                ("test", "usable", 2, 1.0),
            ],
            train_pairs=pairs,
            test_pairs=[(2, 100)] * 2,
            user_info=[*PROFILES, (5, None, 1)],
            user_log=[
                make_log_row(1, brand=None),
                make_log_row(2),
                make_log_row(2, brand=None),
            ],
        )

    def test_label_conflicts(self, check):
        pairs = [(1, 100, 0), (1, 100, 2), (2, 100, 1), (3, 100, 1), (3, 100, None)]
        expected = [(1, 100, 1, 1, False), (2, 100, 1, 0, True)]
        check(
            quality.pair_label_conflicts,
            expected,
            train_pairs=pairs,
            test_pairs=[(2, 100)] * 2,
        )

    def test_missing_days_are_zero_filled(self, check):
        log = [
            make_log_row(1, "0930"),
            make_log_row(1, "0930", CLICK),
            make_log_row(1, "0931"),
            make_log_row(1, "1002", None),
        ]
        expected = [("0930", 2, 1), ("1001", 0, 0), ("1002", 1, 0)]
        check(quality.daily_log_coverage, expected, user_log=log)

    def test_high_activity_buyer_is_not_flagged_as_crawler(self, check):
        log = (
            [make_log_row(1, action=CLICK)] * 31
            + [make_log_row(2)] * 31
            + [make_log_row(user) for user in range(3, 41)]
        )
        check(
            quality.crawler_suspects,
            [(1, 31, 0.31)],
            user_log=[*log, make_log_row(None)],
        )

    def test_record_is_late_only_after_24_hours(self, check):
        day = timedelta(hours=24)
        feed = [make_feed_record(1, NOON - day)] * 3 + [
            make_feed_record(2, NOON - day * 1.001),
            make_feed_record(3, None),
        ]
        check(
            quality.feed_delivery_health,
            [(date(2023, 11, 11), 3, 1, 1, 1)],
            log_feed=feed,
        )

    def test_feature_drift_equals_ks_statistic(self, check):
        expected = dict.fromkeys(ACTIVITY.names, (1.0, 0.5, 0.5))
        expected |= dict.fromkeys(NON_PURCHASE_COLUMNS, (0.0, 0.0, 0.0))
        expected |= {"age_range": (2.0, 3.5, 0.5), "gender": (0.0, 0.5, 0.5)}
        check(
            quality.feature_drift,
            [(name, *stats) for name, stats in expected.items()],
            train_pairs=[(1, 100, 1)],
            test_pairs=[(1, 100), (2, 100)],
            user_info=PROFILES,
            user_log=[make_log_row(1)],
        )


class TestRankings:
    def test_daily_hot_items_accepts_any_day_string_and_sorts_null_item_last(
        self, check
    ):
        log = [
            make_log_row(1, item=None),
            make_log_row(1, item=9),
            make_log_row(1, item=5),
            make_log_row(2, item=9),
            make_log_row(1, "11-11"),
        ]
        log += [make_log_row(1, None), make_log_row(1, "0601", CLICK)]
        expected = [
            ("1111", 1, 9, 2),
            ("1111", 2, 5, 1),
            ("1111", 3, None, 1),
            ("11-11", 1, 1, 1),
        ]
        check(popularity.daily_hot_items, expected, user_log=log)

    def test_category_share_denominator_includes_items_outside_top_k(self, check):
        log = [make_log_row(1, item=item) for item in range(1, 13)] + [
            make_log_row(1, cat=2),
            make_log_row(1, item=None),
        ]
        expected = [
            *((1, item, item, 1, 1 / 12) for item in range(1, 11)),
            (2, 1, 1, 1, 1.0),
        ]
        check(popularity.category_hot_items, expected, user_log=log)

    def test_disqualifying_profile_overrides_young_profile(self, check):
        log = [make_log_row(user) for user in (1, 2, 3, 4, 5, 9, None)] + [
            make_log_row(2, seller=200)
        ]
        expected = [(100, 2, 2, 1, 2, 0.4), (200, 1, 0, 0, 0, None)]
        profiles = [*PROFILES, (5, 6, None)]
        check(
            popularity.young_rule_breakdown, expected, user_log=log, user_info=profiles
        )

    def test_user_segment_membership_is_deduplicated(self, check):
        log = [
            make_log_row(1, seller=200),
            make_log_row(2),
            make_log_row(2),
            make_log_row(3),
            make_log_row(4),
            make_log_row(4, seller=None),
        ]
        expected = [
            (2, 0, 1, 100, 1),
            (2, 0, 2, 200, 1),
            (5, 0, 1, 100, 1),
            (5, 1, 1, 100, 2),
        ]
        check(
            popularity.top_merchants_by_segment,
            expected,
            user_log=log,
            user_info=PROFILES,
        )


class TestBuyers:
    def test_deduplicates_purchases_but_not_profiles(self, check):
        log = [
            make_log_row(1, "0931"),
            make_log_row(1, "0931"),
            make_log_row(2, "0931"),
            make_log_row(3, "0601"),
            make_log_row(1, None),
        ]
        expected = [
            ("gender", 0, 1),
            ("gender", 1, 2),
            ("age_range", 2, 1),
            ("age_range", 5, 2),
        ]
        shares = [("0931", *row, row[-1] / 3) for row in expected]
        check(
            demographics.daily_buyer_demographics,
            shares,
            user_log=log,
            user_info=PROFILES,
        )

    def test_marketplace_baseline_includes_buyers_with_null_seller(self, check):
        log = [make_log_row(1), make_log_row(1), make_log_row(2, seller=None)]
        expected = [(100, "gender", 0, 1, 1.0, 3.0), (100, "age_range", 2, 1, 1.0, 3.0)]
        check(
            demographics.merchant_buyer_demographics,
            expected,
            user_log=log,
            user_info=PROFILES,
        )

    def test_subtotals_count_buyer_with_two_profiles_once(self, check):
        expected = [
            (cat, age, gender, 4 if age is None else 2, 1)
            for cat in (1, None)
            for age in (2, 5, None)
            for gender in (0, None)
        ]
        log = [
            make_log_row(4),
            make_log_row(4),
            make_log_row(3),
            make_log_row(1, cat=None),
        ]
        check(
            demographics.sale_day_purchase_cube,
            expected,
            user_log=log,
            user_info=PROFILES,
        )

    def test_frequent_itemsets_require_five_buyers_and_sort_ids_numerically(
        self, check
    ):
        log = [
            make_log_row(user, cat=cat) for user in range(5) for cat in (10, 9, 200, 9)
        ]
        log += [make_log_row(user, cat=7) for user in range(2, 6)] + [
            make_log_row(7, cat=9),
            make_log_row(8, cat=9),
        ]
        itemsets = ["10", "200", "9,10", "9,200", "10,200", "9,10,200"]
        expected = [
            ("9", 1, 7, 7 / 8),
            *((ids, ids.count(",") + 1, 5, 5 / 8) for ids in itemsets),
        ]
        check(affinity.frequent_category_sets, expected, user_log=log)


class TestActivity:
    def test_sale_only_flag_ignores_incomplete_purchase_rows(self, check):
        log = [
            make_log_row(1),
            make_log_row(1),
            make_log_row(1, "0601", CLICK, 200, item=2),
            make_log_row(1, "0601", brand=None),
        ]
        expected = [
            (1, 3, 2, 1, 2, 1, 0, 2, 0, 2, True),
            (2, 1, 1, 1, 1, 0, 1, 0, 0, 1, False),
        ]
        check(
            features.shopper_activity,
            expected,
            user_log=[*log, make_log_row(2, action=CART)],
        )

    def test_repeat_buyer_contrast_gives_ties_half_weight(self, check):
        expected = dict.fromkeys(FEATURES.names, (1.0, 1.0, 0.5))
        expected |= dict.fromkeys(NON_PURCHASE_COLUMNS, (0.0, 0.0, 0.5))
        expected |= {"age_range": (5.0, 3.5, 0.75), "gender": (1.0, 0.0, 1.0)}
        check(
            evaluation.repeat_buyer_contrast,
            [(name, 2, 2, *stats) for name, stats in expected.items()],
            train_pairs=[(2, 100, -1), (4, 100, 0), (1, 100, 0)],
            user_info=PROFILES,
            user_log=[make_log_row(2), make_log_row(4)],
        )

    def test_quantiles_are_not_interpolated(self, check):
        log = [
            make_log_row(user)
            for user, n in enumerate([1] * 6 + [2] * 4 + [30])
            for _ in range(n)
        ]
        quantiles_by_column = dict.fromkeys(ACTIVITY.names, (0, 0, 0))
        quantiles_by_column |= dict.fromkeys(
            ["unique_item_ids", "categories", "browse_days"], (1, 1, 1)
        )
        quantiles_by_column |= dict.fromkeys(
            ["total_logs", "purchase_times"], (1, 2, 30)
        )
        expected = [
            (name, pct, 11, value)
            for name, quantiles in quantiles_by_column.items()
            for pct, value in zip((50, 90, 99), quantiles, strict=True)
        ]
        check(estimates.approx_activity_quantiles, expected, user_log=log)

    def test_actions_after_first_purchase_do_not_leak_into_features(self, check):
        log = [
            make_log_row(4, "0227", CLICK),
            make_log_row(4, "0228"),
            make_log_row(4, "0228"),
            make_log_row(4, "0302", item=2),
        ]
        log += [
            make_log_row(9, "0229"),
            make_log_row(9, "0301", brand=None),
            make_log_row(None, "0310", None),
        ]
        expected = [
            (4, 100, "0228", 2, 10, 2, 0, 3, 1, 1, 2, 1, 0, 2, 0),
            (9, 100, "0301", None, 9, 0, 2, 0, 0, 0, 0, 0, 0, 0, 0),
        ]
        check(
            features.first_purchase_features, expected, user_log=log, user_info=PROFILES
        )

    def test_gap_of_exactly_30_minutes_does_not_end_session(self, check):
        start = datetime(1969, 12, 31, 23, 29, 59)
        gap = timedelta(minutes=30)
        next_session_start = start + 3 * gap + timedelta(microseconds=1)
        feed = [
            make_feed_record(1, start, action=None),
            *[make_feed_record(2, start + gap, seller=200)] * 2,
        ]
        feed += [
            make_feed_record(3, start + 2 * gap),
            make_feed_record(4, next_session_start, action=CLICK, seller=None),
        ]
        feed += [make_feed_record(5, None), make_feed_record(6, start, user=None)]
        expected = [
            (1, start, start + 2 * gap, 3, 2, 2, start + gap),
            (1, next_session_start, next_session_start, 1, 0, 0, None),
        ]
        check(features.shopper_sessions, expected, log_feed=feed)
