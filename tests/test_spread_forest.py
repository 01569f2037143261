"""Distributed random forest tests: training on all rows, optimal splits and bounded subtrees."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptide.ml import spread_forest, validation
from shoptide.ml.examples import Examples
from shoptide.ml.explanations import explain_scores
from shoptide.ml.forest import (
    ForestSettings,
    feature_importance,
    fit_forest,
    with_probability,
)
from shoptide.ml.splits import BINS_DTYPE, NODE_DTYPE
from shoptide.session import settings
from shoptide.sources.schemas import SCORING_TABLE
from tests.support import get_executed_plan, rows

WEIGHTED_TRAINING_SCHEMA = "user_id bigint, merchant_id bigint, truth int, features array<double>, copies bigint"
ALL_FEATURES_FOREST = ForestSettings(trees=3, max_features=10)
# Synthetic data: 60 repeat buyers among 30 billion negatives, so sampling would miss them.
IMBALANCED_ROWS = [(n, 1, -1, [0.0] * 10, 10**9) for n in range(30)]
IMBALANCED_ROWS += [(n, 2, 1, [1.0] * 10, 1) for n in range(60)]


@pytest.fixture(scope="module")
def noisy(table) -> Examples:
    """Synthetic examples with random features and labels that only deep trees can separate."""
    rng = random.Random(1)
    feature_vectors = [[float(rng.randrange(5)) for _ in range(10)] for _ in range(300)]
    labelled_rows = [
        (n, 1, rng.choice([-1, 1]), features, rng.randrange(100, 9000))
        for n, features in enumerate(feature_vectors)
    ]
    return Examples.of(table(labelled_rows, WEIGHTED_TRAINING_SCHEMA))


def compute_reference_shares(
    bins: np.ndarray, weights: np.ndarray, max_depth: int
) -> np.ndarray:
    def weighted_entropy(counts: np.ndarray) -> float:
        return -sum(n * math.log2(n / counts.sum()) for n in counts.sum(axis=0) if n)

    shares = np.full(len(bins), weights[:, 1].sum() / weights.sum())
    split_masks = [
        values <= threshold for values in bins.T for threshold in np.unique(values)[:-1]
    ]
    if max_depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: weighted_entropy(weights[mask])
            + weighted_entropy(weights[~mask]),
        )
        for mask in (left_mask, ~left_mask):
            shares[mask] = compute_reference_shares(
                bins[mask], weights[mask], max_depth - 1
            )
    return shares


def test_held_out_predictions_use_all_rows_without_broadcast(table):
    predictions_df = validation.held_out_predictions(
        table(IMBALANCED_ROWS, WEIGHTED_TRAINING_SCHEMA)
    )
    assert (
        rows(predictions_df.select("truth", "n_yes")) == [(-1, 0)] * 30 + [(1, 15)] * 60
    )
    assert "Broadcast" not in get_executed_plan(predictions_df)


def test_size_sweep_uses_all_rows(table):
    sweep_df = validation.size_sweep(
        Examples.of(table(IMBALANCED_ROWS, WEIGHTED_TRAINING_SCHEMA))
    )
    assert rows(sweep_df.select("n_rows", "auc")) == [(30 * 10**9 + 60, 1.0)] * 7


@pytest.mark.parametrize("limb_cells", [40, 1000])
def test_top_level_and_subtree_splits_match_brute_force(noisy, monkeypatch, limb_cells):
    monkeypatch.setattr(spread_forest, "LIMB_CELLS", limb_cells)
    forest_settings = ForestSettings(trees=2, max_depth=6, max_features=10)
    forest = fit_forest(noisy, forest_settings)
    assert forest.thresholds == [[0.5, 1.5, 2.5, 3.5]] * 10
    bootstrap_rows = spread_forest._bootstrap(
        noisy, forest.thresholds, forest_settings
    ).collect()
    bins = np.frombuffer(b"".join(row.cell for row in bootstrap_rows), BINS_DTYPE)
    actual_rows = forest.with_summary(
        noisy.table.select("features"), col("shares")
    ).collect()
    shares = {tuple(features): tree_shares for features, tree_shares in actual_rows}
    for tree in range(2):
        weights = np.array(
            [row.draws[2 * tree : 2 * tree + 2] for row in bootstrap_rows]
        )
        assert weights.sum() == pytest.approx(noisy.n_rows, rel=0.005)
        expected = compute_reference_shares(bins, weights, 6).tolist()
        assert [
            shares[tuple(bin_ids)][tree] for bin_ids in bins.tolist()
        ] == pytest.approx(expected)


def test_subtrees_are_bounded_and_independent_of_partitioning(
    spark, noisy, monkeypatch
):
    monkeypatch.setattr(spread_forest, "LIMB_CELLS", 200)
    subtrees = rows(fit_forest(noisy, ForestSettings(trees=3)).limbs)
    assert len(subtrees) >= 6 and all(
        len(nodes) < 400 * NODE_DTYPE.itemsize for _, nodes, _ in subtrees
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, conf_overrides):
        forest = fit_forest(noisy, ForestSettings(trees=3))
        scores = rows(with_probability(forest, noisy.table))
    assert (
        rows(forest.limbs) == subtrees
        and rows(with_probability(forest, noisy.table)) == scores
    )


def test_frequent_value_does_not_exhaust_bin_thresholds(table):
    skewed_rows = [
        (n, 1, -1, [float(n)] * 10, 10**6 if n == 0 else 1) for n in range(50)
    ]
    forest = fit_forest(
        Examples.of(table(skewed_rows, WEIGHTED_TRAINING_SCHEMA)),
        ForestSettings(trees=1, max_bins=4),
    )
    assert (
        forest.thresholds == [[0.5, 1.5, 2.5]] * 10 and forest.importances() == [0] * 10
    )


def test_only_informative_features_have_importance_and_contribution(table):
    labelled_rows = [
        (
            a,
            b,
            1 if a > 1 and b > 2 else -1,
            [1.0] * 5 + [float(a), float(b)] + [1.0] * 3,
            10**5,
        )
        for a in range(4)
        for b in range(4)
    ]
    examples = Examples.of(table(labelled_rows, WEIGHTED_TRAINING_SCHEMA))
    informative_features = {"browse_days", "one_clicks"}
    importances = {
        name: x
        for name, _, x in rows(feature_importance(examples, ALL_FEATURES_FOREST))
        if x
    }
    assert importances.keys() == informative_features and sum(
        importances.values()
    ) == pytest.approx(1)
    pair_df = table([(1, 1, 1, 1, 1, 1, 1, 3, 3, 1, 1, 1)], SCORING_TABLE)
    explanations = explain_scores(
        fit_forest(examples, ALL_FEATURES_FOREST), pair_df
    ).collect()
    contributions = {
        row.feature: row.contribution for row in explanations if row.contribution
    }
    assert contributions == pytest.approx(
        {"one_clicks": 0.375, "browse_days": 0.5}, abs=0.01
    )
    assert (explanations[0].base_prob, explanations[0].prob) == pytest.approx(
        (0.125, 1), abs=0.005
    )
