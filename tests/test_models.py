"""Tests for the repeat-buyer models: held-out metrics, reproducibility and degenerate inputs."""

import logging
import math
from collections import defaultdict
from datetime import date
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from shoptide.jobs import repeat_buyers
from shoptide.ml import comparison, logistic, validation
from shoptide.ml.examples import ROWS_PER_TASK, Examples
from shoptide.ml.explanations import explain_scores
from shoptide.ml.forest import (
    ForestSettings,
    feature_importance,
    fit_forest,
    load_forest,
    score_pairs,
    with_probability,
)
from shoptide.ml.rules import write_rules
from shoptide.plans import models
from shoptide.plans.features import (
    FIRST_PURCHASE_FEATURES_SQL,
    TRAINING_ROWS_SQL,
    scoring_features,
)
from shoptide.session import settings
from shoptide.sources.schemas import FEATURES, SCORING_TABLE
from shoptide.sources.sinks import read_csv
from shoptide.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    sort_rows,
    read_text,
    rows,
    fetch_sql_rows,
    write_tables,
)

TRAINING_SCHEMA = (
    "user_id bigint, merchant_id bigint, truth int, features array<double>"
)


def compute_pairwise_auc(scores_and_labels: list[tuple[float, int]]) -> float:
    positive = np.array([score for score, label in scores_and_labels if label > 0])
    negative = np.array([score for score, label in scores_and_labels if label <= 0])
    return float((np.sign(positive[:, None] - negative).mean() + 1) / 2)


def compute_newton_odds_ratios(training_rows: list[tuple]) -> list[tuple]:
    raw = np.array([features for *_, features in training_rows])
    std = raw.std(axis=0, ddof=1)
    x = np.c_[(raw - raw.mean(axis=0)) / np.where(std > 0, std, 1), np.ones(len(raw))]
    y = np.array([label > 0 for _, _, label, _ in training_rows])
    ridge = np.diag([0.01] * 10 + [0])
    weights = np.zeros(11)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + ridge @ weights)
    return list(
        zip([*FEATURES.names, "intercept"], np.exp(weights).tolist(), strict=True)
    )


def build_reference_tree(
    training_rows: list[tuple], node: int = 1, depth: int = 0
) -> list[tuple]:
    def entropy(labels: np.ndarray) -> float:
        counts = [count for count in (labels.sum(), (~labels).sum()) if count]
        return -sum(count * math.log2(count / len(labels)) for count in counts)

    x = np.array([r[3] for r in training_rows])
    y = np.array([r[2] > 0 for r in training_rows])
    candidates = [
        (
            (entropy(y) - entropy(y[col <= a]) - entropy(y[col > a])) / len(y),
            col_idx,
            (a + b) / 2,
        )
        for col_idx, col in enumerate(x.T)
        for a, b in pairwise(sorted(set(col)))
    ]
    max_gain = max(candidates, default=[0])[0]
    node_stats = (node, depth, len(y), int(y.sum()))
    if depth == 5 or max_gain <= 1e-9:
        return [(*node_stats, None, None, None)] * bool(training_rows)
    gain, col_idx, threshold = next(
        split for split in candidates if split[0] >= max_gain - 1e-12
    )
    nodes = [(*node_stats, FEATURES.names[col_idx], threshold, gain)]
    for branch in (0, 1):
        child_rows = [
            row for row in training_rows if (row[3][col_idx] > threshold) == branch
        ]
        nodes += build_reference_tree(child_rows, 2 * node + branch, depth + 1)
    return nodes


def make_training_rows(count: int) -> list[tuple]:
    """Build training rows where ``browse_days``, the only varying feature, determines the label."""
    return [
        (n, 1, 1 if n % 6 > 3 else -1, [1.0] * 5 + [n % 6.0] + [1.0] * 4)
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def training(sample_data):
    return fetch_sql_rows(sample_data, TRAINING_ROWS_SQL)


@pytest.fixture(scope="module")
def scored(spark, sample_data, tmp_path_factory):
    """Run the scoring job and return its output directory and scores."""
    tables = Tables(spark, sample_data)
    output = tmp_path_factory.mktemp("scores") / "out"
    return output, rows(
        repeat_buyers.train_and_score(*tables.model_inputs, str(output))
    )


class TestOnSampleData:
    def test_sweep_beats_chance_and_logs_best_size(
        self, spark, sample_data, training, caplog
    ):
        with caplog.at_level(logging.INFO, logger="shoptide"):
            sweep = sorted(models.forest_size_sweep(spark, sample_data).collect())
        assert [row.num_voters for row in sweep] == [3, 5, 7, 9, 11, 13, 15]
        assert all(
            row.n_rows == len(training) and 0.58 < row.auc < 0.78 for row in sweep
        )
        best = max(sweep, key=lambda row: row.auc)
        assert [row for row in sweep if row.is_best] == [best]
        assert f"Best size: {best.num_voters} trees, with AUC {best.auc}" in caplog.text

    def test_grid_search_covers_all_combinations(self, spark, sample_data):
        grid = sorted(models.forest_parameter_search(spark, sample_data).collect())
        assert [row[:3] for row in grid] == list(product((5, 10), (3, 6), (5, 15)))
        assert all(0.56 < row.auc < 0.78 for row in grid)
        assert [row for row in grid if row.is_best] == [
            max(grid, key=lambda row: row.auc)
        ]

    def test_tuning_saves_best_forest_and_scores_pairs(
        self, spark, sample_data, scored, tmp_path
    ):
        output = f"{tmp_path}/out"
        tuned = rows(
            repeat_buyers.tune_and_score(
                *Tables(spark, sample_data).model_inputs, output
            )
        )
        grid = read_csv(
            spark, f"{output}/search", repeat_buyers.SEARCH_SCHEMA
        ).collect()
        best = max(grid, key=lambda row: row.auc)
        forest = load_forest(spark, f"{output}/model")
        assert len(grid) == 8 and {row[2:6] for row in tuned} == {(*best[:3], best.auc)}
        params = (
            forest.getMaxDepth(),
            int(forest.getFeatureSubsetStrategy()),
            forest.getNumTrees,
        )
        assert params == best[:3]
        assert [row[:2] for row in tuned] == [row[:2] for row in scored[1]]
        assert (
            abs(fmean(row[-1] for row in tuned) - fmean(row[-1] for row in scored[1]))
            < 0.05
        )

    def test_backtest_trains_only_on_known_outcomes(self, spark, sample_data):
        examples = fetch_sql_rows(sample_data, FIRST_PURCHASE_FEATURES_SQL)
        buyers = [
            (
                date.fromisoformat(f"2023{day}"),
                days_to_repeat is not None and days_to_repeat <= 30,
            )
            for _, _, day, days_to_repeat, days_observed, *_ in examples
            if days_observed >= 30
        ]
        expected = []
        for month in range(1, 13):
            train = [
                label for day, label in buyers if (date(2023, month, 1) - day).days > 30
            ]
            test = [label for day, label in buyers if day.month == month]
            if train and test:
                expected.append((month, len(train), sum(train), len(test), sum(test)))
        monthly_metrics = sorted(
            models.repeat_buyer_backtest(spark, sample_data).collect()
        )
        assert expected and [row[:5] for row in monthly_metrics] == expected
        for row in monthly_metrics:
            assert abs(row.mean_prob - row.n_train_positive / row.n_train) < 0.06
            assert 0.3 < row.auc_score < 0.75

    def test_held_out_votes_are_predictive_without_leakage(
        self, spark, sample_data, training
    ):
        held_out = models.forest_held_out_predictions(spark, sample_data).collect()
        assert sort_rows(row[:3] for row in held_out) == sort_rows(
            row[:3] for row in training
        )
        assert len({row[:2] for row in held_out}) == len(
            {(*row[:2], row.fold) for row in held_out}
        )
        assert all(row.prediction == (1 if row.n_yes >= 8 else -1) for row in held_out)
        assert (
            0.70
            < compute_pairwise_auc([(row.n_yes, row.truth) for row in held_out])
            < 0.90
        )

    def test_activity_features_have_higher_importance_than_gender(
        self, spark, sample_data
    ):
        importance_df = models.forest_feature_importance(spark, sample_data)
        importances = dict(rows(importance_df.drop("n_rows")))
        assert sum(importances.values()) == pytest.approx(1)
        activity_features = [
            "total_logs",
            "unique_item_ids",
            "browse_days",
            "one_clicks",
        ]
        assert sum(map(importances.get, activity_features)) > 0.5
        assert importances["gender"] < 0.08

    def test_all_classifiers_reach_expected_auc_and_accuracy(
        self, spark, sample_data, training
    ):
        metrics = sorted(models.classifier_comparison(spark, sample_data).collect())
        counts = len(training), sum(label > 0 for _, _, label, _ in training)
        names = ["boosted_trees", "forest", "logistic"]
        assert [row[:3] for row in metrics] == [(name, *counts) for name in names]
        assert all(
            0.70 < row.auc_score < 0.92 and row.acc_mean > 0.8 for row in metrics
        )

    def test_top_calibration_bin_has_higher_repeat_rate(
        self, spark, sample_data, training
    ):
        bins = sorted(models.forest_calibration(spark, sample_data).collect())
        positives = sum(label > 0 for _, _, label, _ in training)
        assert sum(row.n_rows for row in bins) == len(training)
        assert sum(row.n_rows * row.repeat_rate for row in bins) == pytest.approx(
            positives
        )
        assert all(
            row.prob_from <= row.mean_prob <= row.prob_from + 0.1 for row in bins
        )
        assert bins[0].repeat_rate < 0.1 and bins[-1].repeat_rate > 0.6

    def test_every_pair_gets_a_plausible_score(
        self, spark, sample_data, training, scored
    ):
        features = {
            row[:2]: row for row in scoring_features(spark, sample_data).collect()
        }
        probs = {(user, merchant): prob for user, merchant, prob in scored[1]}
        assert len(scored[1]) == len(features) and probs.keys() == features.keys()
        assert (
            abs(fmean(probs.values()) - fmean(label > 0 for _, _, label, _ in training))
            < 0.05
        )
        frequent_mean = fmean(
            p for pair, p in probs.items() if features[pair].browse_days > 2
        )
        infrequent_mean = fmean(
            p for pair, p in probs.items() if features[pair].browse_days <= 2
        )
        assert frequent_mean >= 3 * infrequent_mean

    def test_saved_forest_reproduces_written_scores(self, spark, sample_data, scored):
        output, scores = scored
        forest = load_forest(spark, str(output / "model"))
        rescored_df = score_pairs(forest, scoring_features(spark, sample_data))
        assert rows(rescored_df.select("user_id", "merchant_id", "prob")) == scores
        assert read_text(output / "predictions")[0] == "user_id,merchant_id,prob"

    def test_scores_do_not_depend_on_partitioning(self, spark, sample_data, scored):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.enabled": False,
        }
        with settings(spark, shuffle_conf):
            assert rows(models.repeat_buyer_scores(spark, sample_data)) == scored[1]

    def test_prospects_are_top_scoring_users_per_merchant(
        self, spark, sample_data, scored
    ):
        candidates = defaultdict(list)
        for user, merchant, prob in scored[1]:
            candidates[merchant].append((-prob, user))
        expected = [
            (
                merchant,
                rank,
                user,
                -neg_prob,
                len(group),
                -math.fsum(x for x, _ in group),
            )
            for merchant, group in candidates.items()
            for rank, (neg_prob, user) in enumerate(sorted(group)[:10], start=1)
        ]
        assert_same_rows(
            models.merchant_top_prospects(spark, sample_data).collect(), expected
        )

    def test_feature_contributions_sum_to_scores(self, spark, sample_data, scored):
        by_pair = defaultdict(list)
        for row in models.forest_score_explanations(spark, sample_data).collect():
            by_pair[row[:2]].append(row)
        for group in by_pair.values():
            assert sorted(row.feature for row in group) == sorted(FEATURES.names)
        sums = [
            (*pair, group[0].base_prob + sum(row.contribution for row in group))
            for pair, group in by_pair.items()
        ]
        assert_same_rows(sums, scored[1])
        assert_same_rows(
            [(*pair, group[0].prob) for pair, group in by_pair.items()], scored[1]
        )


@pytest.mark.parametrize("data", ["sample_data", "hostile_data"])
def test_odds_ratios_match_newtons_method(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = dict(
        compute_newton_odds_ratios(fetch_sql_rows(data_dir, TRAINING_ROWS_SQL))
    )
    actual = dict(rows(models.logistic_repeat_baseline(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=1e-8)


def test_only_predictive_feature_receives_attribution(table):
    examples = Examples.of(table(make_training_rows(120), TRAINING_SCHEMA))
    important = {
        name for name, _, importance in rows(feature_importance(examples)) if importance
    }
    assert important == {"browse_days"}
    odds_ratios = rows(logistic.odds_ratios(examples))
    assert {term for term, ratio in odds_ratios if ratio != 1} == {
        "browse_days",
        "intercept",
    }
    pair_df = table([(1, 1, 1, 1, 1, 1, 1, 5, 1, 1, 1, 1)], SCORING_TABLE)
    # A tree stops splitting when all sampled features are constant, so disable feature subsampling.
    forest = fit_forest(examples, ForestSettings(max_features=len(FEATURES)))
    (actual,) = explain_scores(forest, pair_df).filter("contribution != 0").collect()
    assert (actual.feature, actual.value, actual.prob) == (
        "browse_days",
        5,
        pytest.approx(1),
    )


def test_duplicate_rows_are_sampled_individually_up_to_max_rows(table):
    examples = Examples.of(
        table(make_training_rows(1) * 3000 + make_training_rows(3000), TRAINING_SCHEMA)
    )
    assert dict(rows(examples.instances().groupBy("label").count())) == {
        0: 5000,
        1: 1000,
    }
    sampled = dict(rows(examples.instances(max_rows=600).groupBy("label").count()))
    assert sampled == pytest.approx({0: 500, 1: 100}, abs=8) and examples.n_rows == 6000


def test_weighted_examples_match_feature_table(spark, table, hostile_data):
    expected = Examples.of(
        table(fetch_sql_rows(hostile_data, TRAINING_ROWS_SQL), TRAINING_SCHEMA)
    )
    weighted = models.load_examples(spark, hostile_data)
    assert rows(weighted.table) == rows(expected.table)
    assert weighted.instances().collect() == expected.instances().collect()


def test_forest_isolates_two_positives_among_200_000_rows(table):
    weighted = [(n, 1, -1, [float(n)] * 10, 50_000) for n in (0, 1)]
    weighted += [
        (2, 1, -1, [0.0] * 5 + [1.0] * 5, 100_000),
        (3, 1, 1, [1.0] * 5 + [0.0] * 5, 2),
    ]
    examples = Examples.of(table(weighted, f"{TRAINING_SCHEMA}, copies bigint"))
    assert examples.instances().rdd.getNumPartitions() == math.ceil(
        200_002 / ROWS_PER_TASK
    )
    forest = fit_forest(examples, ForestSettings(max_features=10))
    rare_pair_df = table([(3, 1, *[1] * 5, *[0] * 5)], SCORING_TABLE)
    assert score_pairs(forest, rare_pair_df).first().prob > 0.6


def test_higher_max_bins_splits_long_tail(table):
    tail_rows = [
        (n, 1, 1 if n > 196 else -1, [1.0] * 9 + [float(n)]) for n in range(200)
    ]
    examples = Examples.of(table(tail_rows * 20, TRAINING_SCHEMA))
    pairs_df = table([(n, 1, *[1] * 9, n) for n in (196, 197)], SCORING_TABLE)

    def fit_and_score(max_bins: int) -> list[float]:
        forest = fit_forest(
            examples, ForestSettings(trees=3, max_features=10, max_bins=max_bins)
        )
        return [row[-1] for row in rows(score_pairs(forest, pairs_df))]

    assert len(set(fit_and_score(32))) == 1 and fit_and_score(256) == [0, 1]


@pytest.mark.parametrize("truths", [[1], [1, -1]])
def test_explanations_exclude_trees_with_empty_bootstrap_samples(table, truths):
    labelled = [(n, 1, label, [float(n)] * 10) for n, label in enumerate(truths)]
    forest = fit_forest(Examples.of(table(labelled, TRAINING_SCHEMA)))
    pair_df = table([(1, 1, *[0] * 10)], SCORING_TABLE)
    contributions = explain_scores(forest, pair_df).collect()
    total = contributions[0].base_prob + sum(row.contribution for row in contributions)
    assert total == pytest.approx(score_pairs(forest, pair_df).first().prob)


@pytest.mark.parametrize("data", ["sample_data", "hostile_data", "empty_data"])
def test_rule_tree_matches_exhaustive_split_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = build_reference_tree(fetch_sql_rows(data_dir, TRAINING_ROWS_SQL))
    assert_same_rows(models.repeat_buyer_rules(spark, data_dir).collect(), expected)


def test_rules_are_written_as_conditions_and_rates(table, tmp_path):
    write_rules(
        Examples.of(table(make_training_rows(12), TRAINING_SCHEMA)),
        str(tmp_path / "rules"),
    )
    assert read_text(tmp_path / "rules") == [
        "if browse_days > 3.5: 4 rows, repeat rate 1.0000",
        "if browse_days <= 3.5: 8 rows, repeat rate 0.0000",
    ]


@pytest.mark.parametrize(
    "truths", [[], [1], [-1] * 20], ids=["no rows", "one row", "one class"]
)
def test_handles_degenerate_training_data(table, truths):
    labelled = [(n, 1, label, [float(n)] * 10) for n, label in enumerate(truths)]
    training_df = table(labelled, TRAINING_SCHEMA)
    examples = Examples.of(training_df)
    sweep = validation.size_sweep(examples).collect()
    assert [(row.n_rows, row.auc, row.is_best) for row in sweep] == [
        (len(truths), None, False)
    ] * 7
    held_out = validation.held_out_predictions(training_df).collect()
    assert [row.n_yes for row in held_out] == [0] * len(truths)
    metrics = comparison.compare_classifiers(examples).collect()
    assert [row.auc_score for row in metrics] == [None] * 3
    assert [row.importance for row in feature_importance(examples).collect()] == [
        0
    ] * 10
    assert rows(logistic.odds_ratios(examples)) == []


@pytest.mark.parametrize(
    "query",
    [
        models.repeat_buyer_scores,
        models.tuned_repeat_buyer_scores,
        models.merchant_top_prospects,
        models.forest_score_explanations,
        models.repeat_buyer_backtest,
    ],
)
def test_empty_training_set_returns_no_scores(spark, tmp_path, query):
    assert rows(query(spark, write_tables(tmp_path, test_pairs=[(1, 1)]))) == []


@pytest.fixture
def forest_widths(monkeypatch) -> list[int]:
    """Record each forest fit's partition count, lowering ``ROWS_PER_TASK`` to mimic large input."""
    partition_counts = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr("shoptide.ml.examples.ROWS_PER_TASK", 10)
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    return partition_counts


def test_calibration_limits_training_partitions(table, forest_widths):
    bins = comparison.compute_calibration(
        Examples.of(table(make_training_rows(60), TRAINING_SCHEMA))
    ).collect()
    assert sum(row.n_rows for row in bins) == 60 and forest_widths == [3] * 5


def test_held_out_predictions_limit_training_partitions(table, forest_widths):
    votes_df = validation.held_out_predictions(
        table(make_training_rows(60), TRAINING_SCHEMA)
    )
    assert votes_df.count() == 60 and forest_widths == [3] * 5


def test_train_forest_limits_training_partitions(table, forest_widths, tmp_path):
    examples = Examples.of(table(make_training_rows(60), TRAINING_SCHEMA))
    repeat_buyers.train_forest(examples, str(tmp_path / "model"))
    assert forest_widths == [3]


def test_compare_classifiers_limits_training_partitions(table, forest_widths):
    metrics_df = comparison.compare_classifiers(
        Examples.of(table(make_training_rows(60), TRAINING_SCHEMA))
    )
    assert metrics_df.count() == 3 and forest_widths == [3] * 5


def test_size_sweep_limits_training_partitions(table, forest_widths):
    sweep_df = validation.size_sweep(
        Examples.of(table(make_training_rows(60), TRAINING_SCHEMA))
    )
    assert sweep_df.count() == 7 and forest_widths == [3] * 5


@pytest.mark.parametrize(
    ("name", "learner"),
    [("boosted_trees", GBTClassifier), ("logistic", LogisticRegression)],
)
def test_baselines_fit_full_dataset_using_sample_weights(
    table, monkeypatch, name, learner
):
    calls, original_fit = [], learner.fit

    def fit_spy(self, df):
        weight_expr = self.getWeightCol() if self.isSet("weightCol") else "1"
        calls.append(tuple(df.selectExpr("count(*)", f"sum({weight_expr})").first()))
        return original_fit(self, df)

    monkeypatch.setattr(learner, "fit", fit_spy)
    weighted = [(*row, 10_000) for row in make_training_rows(60)]
    examples = Examples.of(table(weighted, f"{TRAINING_SCHEMA}, copies bigint"))
    scored = with_probability(
        comparison.MODELS[name](examples), examples.table
    ).collect()
    assert calls == [(6, 600_000)] and all(
        (row.prob > 0.5) == (row.truth > 0) for row in scored
    )
