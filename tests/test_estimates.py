"""Sample and sketch estimates are deterministic and stay within their error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from shoptide.functions.chance import poisson, uniform
from shoptide.operators import resampling, sketches
from shoptide.plans import demographics, estimates, evaluation
from shoptide.plans import sql_parts as sql
from shoptide.sources.tables import Tables
from tests.support import rows, fetch_sql_rows

ALL_DATASETS = pytest.mark.parametrize(
    "data", ["sample_data", "hostile_data", "empty_data"]
)


@pytest.fixture
def data_dir(request, data):
    return request.getfixturevalue(data)


def near(estimate: int, exact: int, rel_tol: float, abs_tol: int) -> bool:
    return abs(estimate - exact) <= (max(rel_tol * exact, abs_tol) if exact else 0)


@ALL_DATASETS
def test_approx_merchant_reach(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT seller_id, count(*), count(DISTINCT user_id),
            count(DISTINCT user_id) FILTER (action_type = 2)
        FROM user_log WHERE seller_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimated = rows(estimates.approx_merchant_reach(spark, data_dir))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert near(actual[2], expected[2], 0.05, 2) and near(
            actual[3], expected[3], 0.05, 2
        )


def assert_heavy_hitters(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {item for item, n in counts.items() if n >= total / 1000} <= {
        item for item, *_ in actual
    }
    for item, estimate, n_total in actual:
        assert n_total == total and counts[item] >= total / 2000
        assert abs(estimate - counts[item]) <= total / 4000


@ALL_DATASETS
def test_heavy_hitters(spark, data_dir):
    engagement_sql = "SELECT item_id FROM user_log WHERE action_type IN (1, 2, 3) AND item_id IS NOT NULL"
    counts = Counter(item for (item,) in fetch_sql_rows(data_dir, engagement_sql))
    assert_heavy_hitters(rows(estimates.approx_hot_items(spark, data_dir)), counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    borderline_item = -floor(sqrt(row_id * 7919 % 600_000))
    item = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, borderline_item)
        .otherwise(row_id)
    )
    log_df = (
        spark.range(0, 600_000, 1, 12)
        .select(item, lit(2))
        .toDF("item_id", "action_type")
    )
    counts = Counter(log_df.toArrow()["item_id"].to_pylist())
    actual = rows(sketches.heavy_items(log_df))
    assert len(actual) > 10
    assert_heavy_hitters(actual, counts)


@ALL_DATASETS
def test_approx_rolling_buyers(spark, data_dir):
    daily_buyers = fetch_sql_rows(
        data_dir,
        f"""SELECT {sql.DATE} AS day, list(user_id) FROM user_log
        WHERE action_type = 2 AND user_id IS NOT NULL AND day IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    actual = rows(estimates.approx_rolling_buyers(spark, data_dir))
    for (day_str, n_purchases, *estimated), (day, users) in zip(
        actual, daily_buyers, strict=True
    ):
        assert (day_str, n_purchases) == (f"{day:%m%d}", len(users))
        for estimate, window_days in zip(estimated, (1, 7, 365), strict=True):
            buyers = set().union(
                *(
                    ids
                    for other_day, ids in daily_buyers
                    if 0 <= (day - other_day).days < window_days
                )
            )
            assert near(estimate, len(buyers), 0.05, 3)


def test_estimates_buyers_in_date_range_from_daily_sketches(spark, sample_data):
    sketches_df = sketches.daily_buyer_sketches(Tables(spark, sample_data).log)
    summer_filter = "time_stamp SIMILAR TO '0[678][0-3][0-9]' AND action_type = 2 AND user_id IS NOT NULL"
    exact = len(
        fetch_sql_rows(
            sample_data, f"SELECT DISTINCT user_id FROM user_log WHERE {summer_filter}"
        )
    )
    assert near(
        sketches.buyers_between(sketches_df, "0601", "0831").first().buyers_est,
        exact,
        0.05,
        3,
    )


def test_sampled_buyer_shares(spark, sample_data):
    exact = fetch_sql_rows(sample_data, demographics.BUYER_DEMOGRAPHICS_SQL)
    sampled = rows(demographics.sampled_buyer_shares(spark, sample_data))
    population_size, sample_size = (
        sum(n for _, _, n, _ in result) / 2 for result in (exact, sampled)
    )
    assert abs(sample_size - population_size / 10) <= 2 * math.sqrt(population_size)
    estimated = {(dim, bucket): ratio for dim, bucket, _, ratio in sampled}
    for dim, bucket, _, ratio in exact:
        assert abs(estimated.get((dim, bucket), 0) - ratio) <= 2.5 / math.sqrt(
            sample_size
        )
    assert sampled == rows(demographics.sampled_buyer_shares(spark, sample_data))


@ALL_DATASETS
def test_folds_are_balanced_within_subsets(spark, data_dir):
    labelled = fetch_sql_rows(data_dir, sql.complete_rows("train_pairs"))
    assignments = rows(evaluation.fold_assignment(spark, data_dir))
    assert {row[:2]: row[2] for row in assignments} == Counter(
        row[:2] for row in labelled
    )
    positive_pairs = {row[:2] for row in labelled if row[2] == 1}
    top_merchant = dict(Counter(row[1] for row in assignments).most_common(1))
    for subset in (
        assignments,
        assignments[: len(assignments) // 2],
        [row for row in assignments if row[:2] in positive_pairs],
        [row for row in assignments if row[1] in top_merchant],
    ):
        fold_sizes = Counter(fold for *_, fold in subset)
        tolerance = 2 * math.sqrt(len(subset))
        assert all(
            abs(fold_sizes[fold] - len(subset) / 5) <= tolerance for fold in range(5)
        )


@pytest.mark.parametrize("data", ["sample_data", "hostile_data"])
def test_bootstrap_samples_are_independent_draws_with_replacement(spark, data_dir):
    row_counts = Counter(fetch_sql_rows(data_dir, sql.complete_rows("train_pairs")))
    samples = defaultdict(dict)
    for tree, *row, n_rows, draws in rows(
        evaluation.bootstrap_samples(spark, data_dir)
    ):
        assert n_rows == row_counts[tuple(row)]
        samples[tree][tuple(row)] = draws
    assert list(samples) == list(range(1, 16))
    singletons = [row for row, count in row_counts.items() if count == 1]
    tolerance = 2.5 / math.sqrt(len(singletons))
    for sample in samples.values():
        assert sample.keys() == row_counts.keys()
        assert abs(sum(sample.values()) - row_counts.total()) <= 5 * math.sqrt(
            row_counts.total()
        )
        assert (
            abs(fmean(sample[row] == 0 for row in singletons) - math.exp(-1))
            <= tolerance
        )
    for sample_a, sample_b in combinations(samples.values(), 2):
        assert (
            abs(
                fmean(sample_a[row] == sample_b[row] == 0 for row in singletons)
                - math.exp(-2)
            )
            <= tolerance
        )


@pytest.mark.parametrize(
    "draw", [resampling.fold_assignment, resampling.bootstrap_samples]
)
def test_resampling_is_independent_of_row_order(spark, hostile_data, draw):
    pairs_df = Tables(spark, hostile_data).labelled_pairs
    assert (
        rows(draw(pairs_df))
        == rows(draw(pairs_df.repartition(5)))
        != rows(draw(pairs_df, seed=1))
    )


@pytest.mark.parametrize("mean", [1, 2, 100, 101, 10**12])
def test_poisson_draws_have_expected_mean_and_variance(spark, mean):
    draws_df = spark.range(20_000).select(
        poisson(lit(mean).cast("long"), uniform(["id"], seed=0))
    )
    draws = [draw for (draw,) in draws_df.collect()]
    assert abs(fmean(draws) - mean) < 4 * math.sqrt(mean / len(draws))
    assert pvariance(draws) == pytest.approx(mean, rel=0.05)


@pytest.mark.parametrize("mean", [1, 7, 400])
def test_poisson_draws_follow_the_exact_distribution(spark, mean):
    draws_df = spark.range(50_000).select(
        poisson(lit(mean).cast("long"), uniform(["id"], seed=1))
    )
    for draw, count in draws_df.toDF("draw").groupBy("draw").count().collect():
        expected = 50_000 * math.exp(
            draw * math.log(mean) - mean - math.lgamma(draw + 1)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected) + 3
