"""Tests for operators against hand-calculated results."""

import pytest
from pyspark.sql.functions import col, floor

from shoptide.operators import demographics, evaluation, features, popularity, ranking
from shoptide.session import settings
from shoptide.sources.schemas import BALLOTS, LABELLED_PAIRS, LOG, PAIRS, PROFILES
from tests import worked_example as example
from tests.support import assert_same_rows, rows

# Three positives with 3, 2 and 1 yes votes, and five negatives with 2, 1, 0, 0 and 0.
POSITIVE_VOTES = [(1, 3), (1, 2), (1, 1), (-1, 2), (-1, 1), (-1, 0), (-1, 0), (-1, 0)]


@pytest.fixture(scope="module")
def log(table):
    return table(example.LOG_ROWS, LOG)


@pytest.fixture(scope="module")
def profiles(table):
    return table(example.PROFILE_ROWS, PROFILES)


@pytest.fixture(scope="module")
def ballots(table):
    votes = [
        (label, [1] * n_yes + [-1] * (3 - n_yes)) for label, n_yes in POSITIVE_VOTES
    ]
    return table([(n, n, 500, 3, 0, *row) for n, row in enumerate(votes)], BALLOTS)


def test_hot_items_break_ties_by_id(log):
    assert rows(popularity.hot_items(log)) == [
        (1, 100, 4),
        (2, 300, 4),
        (3, 200, 3),
        (4, 101, 2),
    ]
    assert rows(popularity.hot_items(log, k=1)) == [(1, 100, 4)]
    assert rows(popularity.hot_items(log, day="1110", actions=[0])) == [(1, 101, 1)]


def test_strict_mode_excludes_users_of_unknown_age(log, profiles):
    assert rows(popularity.young_merchants(log, profiles)) == [
        (500, 5),
        (600, 1),
        (700, 4),
    ]
    assert rows(popularity.young_merchants(log, profiles, strict=True)) == [
        (500, 5),
        (600, 1),
    ]
    assert rows(popularity.young_merchants(log, profiles, ages=[8], strict=True)) == [
        (500, 1)
    ]


def test_buyer_share_deduplicates_purchases_but_not_profiles(table, log, profiles):
    assert rows(demographics.buyer_share(log, profiles, "gender")) == [
        (0, 3, 0.75),
        (1, 1, 0.25),
    ]
    duplicated = profiles.union(table([(2, 3, 1)], PROFILES))
    assert rows(demographics.buyer_share(log, duplicated, "gender")) == [
        (0, 3, 0.6),
        (1, 2, 0.4),
    ]
    with pytest.raises(ValueError, match="brand_id"):
        demographics.buyer_share(log, profiles, "brand_id")


def test_features_stay_null_for_training_and_are_filled_for_scoring(
    table, log, profiles
):
    labelled_df = features.pair_features(
        table([(9, 700, 0)], LABELLED_PAIRS), log, profiles
    )
    assert rows(labelled_df) == [
        (9, 700, 0, None, None, None, None, 0, None, 0, 0, 0, 0)
    ]
    unlabelled_df = features.scoring_features(
        table([(9, 700), (9, 700)], PAIRS), log, profiles
    )
    assert rows(unlabelled_df) == [(9, 700, 0, 2, *[0] * 8)]


def test_majority_vote_metrics(ballots):
    expected = [(3, 0, 2, 1, 1, 4, 0.75, 2 / 3, 1 / 5, 11 / 15)]
    assert_same_rows(evaluation.fold_metrics(ballots).collect(), expected)


def test_auc_uses_positive_vote_count_as_score(ballots):
    assert_same_rows(evaluation.merchant_auc(ballots).collect(), [(500, 3, 5, 13 / 15)])
    roc_df = evaluation.roc_curve(ballots).select("min_yes", "tp", "fp", "auc_score")
    points = [(0, 3, 5), (1, 3, 2), (2, 2, 1), (3, 1, 0)]
    assert_same_rows(roc_df.collect(), [(*point, 13 / 15) for point in points])


def test_score_bucketing_does_not_change_auc(table):
    counts = evaluation.class_counts(
        table(POSITIVE_VOTES, "truth int, yes int"), [], col("yes")
    )
    auc_df = evaluation.rank_auc(counts, [], band=floor(col("score") / 2))
    assert_same_rows(auc_df.collect(), [(3, 5, 13 / 15)])


def test_sweep_breaks_ties_by_smallest_ensemble(table):
    metrics = table(
        [(3, 0, 0.5, None), (5, 0, 0.5, 0.7), (7, 0, 0.5, 0.7 + 1e-12)],
        "num_voters int, fold int, acc double, auc double",
    )
    assert rows(
        evaluation.sweep_summary(metrics).filter("is_best").select("num_voters")
    ) == [(5,)]


def test_salted_top_k_per_group_above_group_limit(spark, table):
    scores = table([(n % 2, n, n // 4) for n in range(60)], "team int, id int, n int")
    with settings(spark, {ranking.GROUP_LIMIT_SETTING: 1}):
        top_k = rows(
            ranking.top_k_per_group(
                scores, ["team"], ranking.ranking_order("n", "id"), 2
            )
        )
    assert top_k == [(0, 1, 56, 14), (0, 2, 58, 14), (1, 1, 57, 14), (1, 2, 59, 14)]
