"""Test operators that avoid enumerating all pairs against brute-force reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptide.ml import recommendations, segments
from shoptide.operators import baskets, cooccurrence, flow
from shoptide.operators.graph import connected_components
from shoptide.plans import affinity
from shoptide.plans import sql_parts as sql
from shoptide.sources.schemas import LOG
from shoptide.sources.tables import Tables
from tests.support import assert_same_rows, rows, fetch_sql_rows

GROUPS = st.lists(
    st.frozensets(st.integers(-3, 12), min_size=1), min_size=3, max_size=12
)
PROPERTY_TEST_SETTINGS = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def bought(table, groups):
    """Build a purchase log with one user per group. Item n is sold by merchant n."""
    return table(
        [
            (user, n, 1, n, 1, "1111", 2)
            for user, group in enumerate(groups)
            for n in group
        ],
        LOG,
    )


def count_cooccurrences(groups):
    degrees = Counter(member for group in groups for member in group)
    return degrees, Counter(pair for group in groups for pair in permutations(group, 2))


def find_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


@PROPERTY_TEST_SETTINGS
@given(groups=GROUPS)
def test_items_bought_together_with_small_tile_size(table, groups):
    degrees, pair_counts = count_cooccurrences(groups)
    expected = [
        (a, b, n, degrees[a], degrees[b], n * len(groups) / (degrees[a] * degrees[b]))
        for (a, b), n in pair_counts.items()
        if a < b and n > 1
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cooccurrence, "TILE", 2)
        assert_same_rows(
            baskets.items_bought_together(bought(table, groups)).collect(), expected
        )


@pytest.mark.parametrize("seed", range(3))
def test_copurchase_item_groups_with_mixed_basket_sizes(table, seed):
    rng = random.Random(seed)
    groups = [
        set(rng.sample(range(150), rng.choice([2, 3, 3, 4, 16]))) for _ in range(70)
    ]
    edges = [pair for pair, n in count_cooccurrences(groups)[1].items() if n > 1]
    actual = rows(baskets.copurchase_item_groups(bought(table, groups)))
    assert len({group for _, group, _ in actual}) > 1
    assert actual == sorted(find_connected_components(edges))


def assert_two_nearest_merchants(table, groups):
    degrees, pair_counts = count_cooccurrences(groups)
    neighbours = defaultdict(list)
    for (a, b), n in pair_counts.items():
        neighbours[a].append((-n / (degrees[a] + degrees[b] - n), b, n))
    expected = [
        (a, rank, b, n, -neg_jaccard)
        for a, candidates in neighbours.items()
        for rank, (neg_jaccard, b, n) in enumerate(sorted(candidates)[:2], start=1)
    ]
    assert_same_rows(
        baskets.merchant_buyer_overlap(bought(table, groups), k=2).collect(), expected
    )


@PROPERTY_TEST_SETTINGS
@given(groups=GROUPS)
def test_nearest_merchants(table, groups):
    assert_two_nearest_merchants(table, groups)


@pytest.mark.parametrize("wide", [1, 3, 8])
def test_nearest_merchants_with_high_and_low_degree_buyers(table, monkeypatch, wide):
    monkeypatch.setattr(cooccurrence, "WIDE", wide)
    rng = random.Random(wide)
    sizes = [55, 50, 45, 20, *rng.choices([1, 1, 2, 3, 6], k=50)]
    assert_two_nearest_merchants(
        table, [set(rng.sample(range(70), size)) for size in sizes]
    )


def test_buyer_overlap_scales_to_50_000_shared_merchants(spark):
    exprs = ["id % 3", "1L", "1L", "id div 3", "1L", "'1111'", "2"]
    nearest_df = baskets.merchant_buyer_overlap(
        spark.range(150_000).selectExpr(*exprs).toDF(*LOG.names)
    )
    neighbour_counts = rows(
        nearest_df.groupBy("other_id", "n_shared", "jaccard").count()
    )
    assert neighbour_counts == [
        (other_id, 3, 1.0, 49_999) for other_id in range(10)
    ] + [(10, 3, 1.0, 10)]


def test_long_chain_forms_one_connected_component(table):
    chain = [(n, n + 1) for n in range(500)]
    edges_df = table([*chain, *combinations(range(1000, 1004), 2)], "a long, b long")
    expected = [(n, 0, 501) for n in range(501)] + [
        (n, 1000, 4) for n in range(1000, 1004)
    ]
    assert rows(connected_components(edges_df)) == expected


class TestOneResellerWhoBuysEverything:
    """Data skew: a self-join on one user's 100,000 items or merchants would yield ten billion rows."""

    SIZE = 100_000

    @pytest.fixture
    def reseller(self, spark):
        def build_log(*days):
            exprs = [
                "0L",
                "id",
                "1L",
                "id",
                "1L",
                f"explode(array{(*days, days[0])})",
                "2",
            ]
            return spark.range(self.SIZE).selectExpr(*exprs).toDF(*LOG.names)

        return build_log

    def test_items_bought_together(self, table, reseller):
        log_df = reseller("1110").union(bought(table, [{}, {1, 2}]))
        assert rows(baskets.items_bought_together(log_df)) == [(1, 2, 2, 2, 2, 1.0)]

    def test_copurchase_item_groups(self, reseller):
        groups_df = baskets.copurchase_item_groups(reseller("1110", "1111"))
        assert rows(groups_df.groupBy("group_id", "group_size").count()) == [
            (0, self.SIZE, self.SIZE)
        ]

    def test_merchant_buyer_overlap(self, reseller):
        nearest_df = baskets.merchant_buyer_overlap(reseller("1111"), k=1)
        assert rows(nearest_df.groupBy("other_id").count()) == [
            (0, self.SIZE - 1),
            (1, 1),
        ]

    def test_merchant_flow_rank(self, reseller):
        scores_df = flow.merchant_flow_rank(reseller("1110", "1111"), iterations=2)
        min_max_df = scores_df.agg(F.min("score"), F.max("score"))
        assert_same_rows(min_max_df.collect(), [(1 / self.SIZE,) * 2])


class TestSegments:
    def test_finds_four_compact_clusters_deterministically(self, spark, sample_data):
        actual = rows(affinity.shopper_segments(spark, sample_data))
        share_exprs = ", ".join(
            f"avg((action_type = {code})::INT)" for code in range(4)
        )
        is_valid = "user_id IS NOT NULL AND action_type BETWEEN 0 AND 3"
        shares_sql = (
            f"SELECT user_id, {share_exprs} FROM user_log WHERE {is_valid} GROUP BY 1"
        )
        expected = fetch_sql_rows(sample_data, shares_sql)
        assert_same_rows([row[:5] for row in actual], expected)

        points = np.array([row[1:5] for row in actual])
        labels = np.array([row[5] for row in actual])
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
        assert ((points - centroids[labels]) ** 2).sum() < 0.45 * total_sum_of_squares
        assert actual == rows(affinity.shopper_segments(spark, sample_data))

    def test_fewer_distinct_feature_vectors_than_clusters(self, table):
        actions = enumerate([0, 2, 2, 9])
        log_df = table(
            [(user, 1, 1, 1, 1, None, action) for user, action in actions], LOG
        )
        segments_df = segments.cluster_shoppers(log_df).select("user_id", "segment")
        assert rows(segments_df) == [(0, 0), (1, 1), (2, 1)]
        assert rows(segments.cluster_shoppers(log_df.limit(0))) == []


class TestRecommendations:
    @staticmethod
    def engaged(data_dir, date_filter):
        """Return the merchants each user engaged with on days matching `date_filter`."""
        condition = (
            f"action_type IN (1, 2, 3) AND {sql.IS_KNOWN_PAIR} AND {date_filter}"
        )
        query = f"SELECT user_id, list(seller_id) FROM user_log WHERE {condition} GROUP BY 1"
        return {
            user: set(merchants) for user, merchants in fetch_sql_rows(data_dir, query)
        }

    @pytest.mark.parametrize("data", ["sample_data", "hostile_data", "empty_data"])
    def test_matches_brute_force_scoring(self, spark, request, data):
        data_dir = request.getfixturevalue(data)
        history = self.engaged(data_dir, sql.IS_BEFORE_SALE_DAY)
        merchants = set().union(*history.values())
        repartitioned_df = Tables(spark, data_dir).log.repartition(5)
        model = recommendations.fit_mixture_model(
            recommendations.get_known_merchants(repartitioned_df)
        )
        shares = {
            (row.taste, row.merchant_id): row.share for row in model.shares.collect()
        }
        users = {row.user_id: row for row in model.users.collect()}

        expected = []
        for user, seen in history.items():
            _, _, component, probability = users[user]
            top_k = sorted(
                (-probability * shares[component, merchant], merchant)
                for merchant in merchants - seen
            )[:10]
            expected += [
                (user, rank, merchant, -neg_score)
                for rank, (neg_score, merchant) in enumerate(top_k, 1)
            ]
        assert rows(affinity.merchant_recommendations(spark, data_dir)) == sorted(
            expected
        )

    def test_outperforms_popularity_baseline_on_sale_day(self, spark, sample_data):
        history = self.engaged(sample_data, sql.IS_BEFORE_SALE_DAY)
        held_out = defaultdict(set, self.engaged(sample_data, "time_stamp = '1111'"))
        popular = Counter(
            merchant for seen in history.values() for merchant in seen
        ).most_common()
        baseline_hits = [
            [
                merchant in held_out[user]
                for merchant, _ in popular
                if merchant not in seen
            ]
            for user, seen in history.items()
        ]
        recommended = affinity.merchant_recommendations(spark, sample_data).collect()
        hits = sum(row.merchant_id in held_out[row.user_id] for row in recommended)
        assert hits > 1.15 * sum(sum(user_hits[:10]) for user_hits in baseline_hits)
        assert hits > 5 * sum(10 * np.mean(user_hits) for user_hits in baseline_hits)

    def test_fewer_merchants_than_mixture_components_or_top_k(self, table):
        log_df = bought(table, [{1, 2, 3}, {1}])
        recommended_df = recommendations.recommend_merchants(log_df, day="1112")
        assert rows(recommended_df.drop("score")) == [(1, 1, 2), (1, 2, 3)]
