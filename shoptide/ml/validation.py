"""Cross-validation of random forests using majority-vote predictions."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from shoptide.codes import PAIR_KEYS
from shoptide.functions.votes import as_sign, count_positive_votes
from shoptide.ml.examples import Examples
from shoptide.ml.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    max_forest_tasks,
    with_votes,
)
from shoptide.operators.evaluation import fold_metrics, sweep_summary, has_yes_majority
from shoptide.operators.joins import skew_join
from shoptide.operators.resampling import FOLDS, fold_of_pair
from shoptide.session import run_concurrently
from shoptide.sources.schemas import INT, schema_of
from shoptide.sources.scratch import materialize
from shoptide.sources.tables import small_table

# Fits on the examples, and adds its predictions as columns to the held-out rows.
Trial = Callable[[Examples, DataFrame], DataFrame]


def cross_val_predict(examples: Examples, trials: Sequence[Trial]) -> DataFrame:
    """Return out-of-fold predictions for every example and trial.

    Fitting deep trees takes many short sequential stages, so the fits run concurrently.
    """

    def predict_fold(trial: Trial, fold: int) -> DataFrame:
        held_out = examples.in_folds(fold, fold)
        held_out_df = held_out.table.coalesce(max_forest_tasks(held_out.n_rows))
        return materialize(trial(examples.without_fold(fold), held_out_df))

    jobs = [
        partial(predict_fold, trial, fold)
        for trial in trials
        for fold in examples.folds or [0]
    ]
    return reduce(DataFrame.unionByName, run_concurrently(examples.spark, jobs))


def size_sweep(
    examples: Examples, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return ``num_voters, n_rows, auc, acc_last_fold, acc_mean, is_best`` for each ensemble size.

    Sizes range from 3 to ``settings.trees`` and are odd to avoid tied votes.
    """
    sizes = range(min(3, settings.trees), settings.trees + 1, 2)
    summary = _grid_search(
        examples, [settings.max_depth], [settings.max_features], sizes, settings
    )
    return summary.select(
        "num_voters", "n_rows", "auc", "acc_last_fold", "acc_mean", "is_best"
    )


def parameter_search(
    examples: Examples,
    depths: Sequence[int] = (5, 10),
    feature_counts: Sequence[int] = (3, 6),
    sizes: Sequence[int] = (5, 15),
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Grid search over depth, features per split and ensemble size, returning AUC and accuracy."""
    return _grid_search(examples, depths, feature_counts, sizes, settings).select(
        "max_depth",
        "max_features",
        "num_voters",
        "n_rows",
        "auc",
        "acc_mean",
        "is_best",
    )


def held_out_predictions(
    training_rows: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Return each training row's out-of-fold ``prediction`` and positive vote count ``n_yes``."""
    df = materialize(training_rows)
    votes = cross_val_predict(
        Examples.of(df, n_folds, settings.seed), [partial(_fit_and_vote, settings)]
    )
    join_keys = ["fold", "truth", "features"]
    predictions = votes.select(
        *join_keys,
        count_positive_votes(col("votes")).alias("n_yes"),
        as_sign(has_yes_majority()).alias("prediction")
    )
    df_with_folds = df.withColumn("fold", fold_of_pair(n_folds, settings.seed))
    # Force a sort-merge join: feature arrays are tiny on disk, so Spark would broadcast them even
    # though they are dozens of times larger in memory.
    scored_df = skew_join(df_with_folds, predictions.hint("merge"), join_keys)
    return scored_df.select(*PAIR_KEYS, "truth", "fold", "n_yes", "prediction")


def _fit_and_vote(
    settings: ForestSettings, examples: Examples, held_out: DataFrame
) -> DataFrame:
    return with_votes(fit_forest(examples, settings), held_out).withColumns(
        {
            "max_depth": lit(settings.max_depth),
            "max_features": lit(settings.max_features),
        }
    )


def _grid_search(
    examples: Examples,
    depths: Sequence[int],
    feature_counts: Sequence[int],
    sizes: Sequence[int],
    settings: ForestSettings,
) -> DataFrame:
    """Cross-validate every parameter combination, fitting only the largest ensemble size.

    Trees are independent, so the first n trees of the largest forest form a forest of size n.
    """
    trials = [
        partial(
            _fit_and_vote,
            replace(settings, trees=max(sizes), max_depth=depth, max_features=count),
        )
        for depth, count in product(depths, feature_counts)
    ]
    votes_by_size = (
        cross_val_predict(examples, trials)
        .withColumn("num_voters", explode(lit(list(sizes))))
        .withColumn("votes", F.slice("votes", 1, col("num_voters")))
    )
    grid_schema = schema_of(num_voters=INT, max_depth=INT, max_features=INT)
    summary = sweep_summary(
        fold_metrics(votes_by_size, grid_schema.names, weight="copies"),
        grid_schema.names,
    )
    grid = small_table(
        examples.spark, product(sizes, depths, feature_counts), grid_schema
    )
    return (
        grid.join(summary, grid_schema.names, "left")
        .fillna(False, ["is_best"])
        .withColumn("n_rows", lit(examples.n_rows).cast("long"))
    )
