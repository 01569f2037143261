"""Training, evaluation and scoring plans for repeat-buyer models."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.repeat_buyers import (
    select_forest_size,
    train_and_score,
    tune_and_score,
)
from shoptide.ml import comparison, forest, logistic, validation
from shoptide.ml.backtest import backtest
from shoptide.ml.examples import Examples
from shoptide.ml.explanations import explain_scores
from shoptide.ml.forest import Forest
from shoptide.ml.rules import write_rules
from shoptide.operators.features import (
    FeatureSource,
    training_rows,
    weighted_training_rows,
)
from shoptide.plans.features import pair_features, save_pair_features
from shoptide.sources.scratch import create_scratch_folder
from shoptide.sources.tables import Tables


def load_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Load the labelled pairs with complete features as training examples."""
    return Examples.of(weighted_training_rows(*Tables(spark, data_dir).training_inputs))


def forest_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature table, cross-validate forests of 3 to 15 trees on it, and flag the best."""
    features_path = save_pair_features(spark, data_dir)
    return select_forest_size(
        spark, features_path, f"{create_scratch_folder(spark)}/sweep"
    )


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate combinations of tree depth, features per split and ensemble size."""
    return validation.parameter_search(load_examples(spark, data_dir))


def forest_held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold forest votes for each training row, with folds grouped by pair."""
    return validation.held_out_predictions(
        training_rows(pair_features(spark, data_dir))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importances."""
    return forest.feature_importance(load_examples(spark, data_dir))


def repeat_buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest, and write each unlabelled pair's repeat-purchase probability."""
    return train_and_score(
        *Tables(spark, data_dir).model_inputs, f"{create_scratch_folder(spark)}/scores"
    )


def tuned_repeat_buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest, refit it on all labelled pairs, and score the unlabelled pairs."""
    return tune_and_score(
        *Tables(spark, data_dir).model_inputs, f"{create_scratch_folder(spark)}/scores"
    )


def repeat_buyer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forest's ranking performance on monthly cohorts of new buyers."""
    tables = Tables(spark, data_dir)
    return backtest(tables.log, tables.profiles)


def repeat_buyer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree with exact splits, export its leaves as rules, and return its nodes."""
    return write_rules(
        load_examples(spark, data_dir), f"{create_scratch_folder(spark)}/rules"
    )


def _forest_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[Forest | None, DataFrame]:
    tables = Tables(spark, data_dir)
    source = FeatureSource.for_both(*tables.model_inputs)
    examples = Examples.of(source.weighted_training_rows(tables.labelled_pairs))
    return forest.fit_forest(examples), source.scoring_features(tables.unlabelled_pairs)


def forest_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each unlabelled pair's probability into a base rate and feature contributions."""
    return explain_scores(*_forest_and_features(spark, data_dir))


def merchant_top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's 10 highest-scoring new buyers and the expected repeat-buyer count."""
    return forest.top_prospects(
        forest.score_pairs(*_forest_and_features(spark, data_dir))
    )


def logistic_repeat_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression odds ratios as an interpretable baseline."""
    return logistic.odds_ratios(load_examples(spark, data_dir))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest, boosted trees and logistic regression on the same held-out folds."""
    return comparison.compare_classifiers(load_examples(spark, data_dir))


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's held-out probabilities with observed repeat-purchase rates."""
    return comparison.compute_calibration(load_examples(spark, data_dir))
