"""Repeat-buyer prediction: feature extraction, model selection, training and scoring."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from shoptide.codes import PAIR_KEYS
from shoptide.ml.examples import Examples
from shoptide.ml.forest import (
    DEFAULT_FOREST,
    Forest,
    ForestSettings,
    fit_forest,
    load_forest,
    save_forest,
    score_pairs,
)
from shoptide.ml.validation import parameter_search, size_sweep
from shoptide.operators.features import FeatureSource, pair_features, training_rows
from shoptide.operators.parsing import parse_log, parse_pairs, parse_profiles
from shoptide.sources.folders import (
    claim_workspace,
    fingerprint_files,
    exists,
    require_absent,
)
from shoptide.sources.schemas import (
    DOUBLE,
    FEATURE_TABLE,
    FLAG,
    INT,
    LONG,
    PAIRS,
    SCORING_TABLE,
    schema_of,
)
from shoptide.sources.scratch import materialize
from shoptide.sources.sinks import read_csv, write_csv
from shoptide.sources.text import numbered_lines, read_lines

logger = logging.getLogger(__name__)

SWEEP_SCHEMA = schema_of(
    num_voters=INT,
    n_rows=LONG,
    auc=DOUBLE,
    acc_last_fold=DOUBLE,
    acc_mean=DOUBLE,
    is_best=FLAG,
)
TUNED_PARAMS_SCHEMA = schema_of(max_depth=INT, max_features=INT, num_voters=INT)
SEARCH_SCHEMA = schema_of(
    TUNED_PARAMS_SCHEMA, n_rows=LONG, auc=DOUBLE, acc_mean=DOUBLE, is_best=FLAG
)
SCORES_SCHEMA = schema_of(PAIRS, prob=DOUBLE)


def export_features(
    spark: SparkSession,
    log_files: str,
    profile_files: str,
    pair_files: str,
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Build the feature table for labelled pairs from raw text files and write it as CSV."""
    require_absent(spark, output)
    labelled, _, log, profiles = _read_inputs(
        spark, log_files, profile_files, pair_files
    )
    write_csv(pair_features(labelled, log, profiles), output, single_file)
    return load_features(spark, output)


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved feature table with its numeric schema."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"There is no feature table at {path}. Export the features first."
        )
    return read_csv(spark, path, FEATURE_TABLE)


def select_forest_size(
    spark: SparkSession,
    features_path: str,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Cross-validate forest sizes on a saved feature table, save the results and log the best."""
    require_absent(spark, output)
    examples = _load_examples(spark, features_path, settings)
    write_csv(size_sweep(examples, settings).orderBy("num_voters").coalesce(1), output)
    sweep_results = read_csv(spark, output, SWEEP_SCHEMA)
    best = get_best_result(sweep_results)
    logger.info(
        "Best size: %d trees, with AUC %s and accuracy %s (%s in the last fold).",
        best.num_voters,
        best.auc,
        best.acc_mean,
        best.acc_last_fold,
    )
    return sweep_results


def search_hyperparameters(
    examples: Examples, output: str, settings: ForestSettings
) -> DataFrame:
    """Cross-validate depth, features per split and tree count, save results and log the best."""
    search_results = parameter_search(examples, settings=settings)
    write_csv(search_results.orderBy(*TUNED_PARAMS_SCHEMA.names).coalesce(1), output)
    saved_results = read_csv(examples.spark, output, SEARCH_SCHEMA)
    logger.info("Best settings: %s.", get_best_result(saved_results).asDict())
    return saved_results


def get_best_result(results: DataFrame) -> Row:
    """Return the best sweep or search row, or the smallest forest's if no fold had both classes."""
    return results.orderBy(desc("is_best"), *results.columns).first()


def apply_best_params(best: Row, settings: ForestSettings) -> ForestSettings:
    """Return a copy of ``settings`` with the hyperparameters selected by a sweep or search."""
    best_params = {
        name: best[name] for name in ("max_depth", "max_features") if name in best
    }
    return replace(settings, trees=best.num_voters, **best_params)


def train_forest(
    examples: Examples, model_path: str, settings: ForestSettings = DEFAULT_FOREST
) -> Forest | None:
    """Fit and save a forest. If there are no examples, log a warning and return None."""
    spark = examples.spark
    require_absent(spark, model_path)
    forest = fit_forest(examples, settings)
    if forest is None:
        logger.warning(
            "No labelled pair has complete features, so no model was fitted."
        )
    else:
        save_forest(spark, forest, model_path)
    return forest


def write_scores(forest: Forest | None, features: DataFrame, output: str) -> DataFrame:
    """Write ``user_id, merchant_id, prob`` as CSV, and return what was written."""
    write_csv(score_pairs(forest, features).select(*SCORES_SCHEMA.names), output)
    return read_csv(features.sparkSession, output, SCORES_SCHEMA)


def train_and_score(
    labelled: DataFrame,
    unlabelled: DataFrame,
    log: DataFrame,
    profiles: DataFrame,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train a forest on typed tables, save it to ``model`` and write scores to ``predictions``."""
    require_absent(log.sparkSession, output)
    source = FeatureSource.for_both(labelled, unlabelled, log, profiles)
    examples = Examples.of(source.weighted_training_rows(labelled), seed=settings.seed)
    forest = train_forest(examples, f"{output}/model", settings)
    return write_scores(
        forest, source.scoring_features(unlabelled), f"{output}/predictions"
    )


def tune_and_score(
    labelled: DataFrame,
    unlabelled: DataFrame,
    log: DataFrame,
    profiles: DataFrame,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Tune hyperparameters, then train and score as in :func:`train_and_score`.

    Search results are written to ``search``. The returned scores include the best hyperparameters
    and their cross-validated ``auc``. The saved model stores the hyperparameters as its params.
    """
    require_absent(log.sparkSession, output)
    source = FeatureSource.for_both(labelled, unlabelled, log, profiles)
    examples = Examples.of(source.weighted_training_rows(labelled), seed=settings.seed)
    best = get_best_result(
        search_hyperparameters(examples, f"{output}/search", settings)
    )
    forest = train_forest(
        examples, f"{output}/model", apply_best_params(best, settings)
    )
    scores = write_scores(
        forest, source.scoring_features(unlabelled), f"{output}/predictions"
    )
    fields = [SEARCH_SCHEMA[name] for name in (*TUNED_PARAMS_SCHEMA.names, "auc")]
    tuning_columns = [
        lit(best[field.name]).cast(field.dataType).alias(field.name) for field in fields
    ]
    return scores.select(*PAIR_KEYS, *tuning_columns, "prob")


def predict_from_files(
    spark: SparkSession,
    log_files: str,
    profile_files: str,
    pair_files: str,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
    tune: bool = False,
) -> DataFrame:
    """From delivered text files to ``user_id, merchant_id, num_voters, prob``.

    The stages write ``features``, ``scoring_features``, ``sweep``, ``model`` and ``predictions``
    under ``output``. A stage's folder appears only when it is complete, and each stage starts from
    saved work. So running this again after a stop resumes, and gives the same predictions. Other
    settings or changed input files are refused, as they would be mixed with the earlier stages.

    The sweep chooses the forest's size. With ``tune`` it also chooses depth and features per split.
    """
    input_paths = [log_files, profile_files, pair_files]
    claim_workspace(
        spark,
        output,
        f"{input_paths}\n{fingerprint_files(spark, input_paths)}\n{settings} {tune=}\n",
    )
    stages = "features", "scoring_features", "sweep", "model", "predictions"
    features_path, scoring_path, sweep_path, model_path, predictions_path = (
        f"{output}/{stage}" for stage in stages
    )
    if not (exists(spark, features_path) and exists(spark, scoring_path)):
        labelled, unlabelled, *history = _read_inputs(
            spark, log_files, profile_files, pair_files
        )
        source = FeatureSource.for_both(labelled, unlabelled, *history)
        if not exists(spark, features_path):
            write_csv(source.feature_table(labelled), features_path)
        if not exists(spark, scoring_path):
            write_csv(source.scoring_features(unlabelled), scoring_path)
    if not exists(spark, sweep_path):
        if tune:
            search_hyperparameters(
                _load_examples(spark, features_path, settings), sweep_path, settings
            )
        else:
            select_forest_size(spark, features_path, sweep_path, settings)
    best = get_best_result(
        read_csv(spark, sweep_path, SEARCH_SCHEMA if tune else SWEEP_SCHEMA)
    )
    if not exists(spark, model_path):
        best_settings = apply_best_params(best, settings)
        train_forest(
            _load_examples(spark, features_path, settings), model_path, best_settings
        )
    if not exists(spark, predictions_path):
        forest = load_forest(spark, model_path) if best.n_rows else None
        write_scores(
            forest, read_csv(spark, scoring_path, SCORING_TABLE), predictions_path
        )
    scores = read_csv(spark, predictions_path, SCORES_SCHEMA)
    return scores.select(*PAIR_KEYS, lit(best.num_voters).alias("num_voters"), "prob")


def _load_examples(
    spark: SparkSession, path: str, settings: ForestSettings
) -> Examples:
    return Examples.of(training_rows(load_features(spark, path)), seed=settings.seed)


def _read_inputs(
    spark: SparkSession, log_files: str, profile_files: str, pair_files: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Parse raw files into typed DataFrames: labelled pairs, unlabelled pairs, log and profiles."""
    with numbered_lines(spark, pair_files) as lines:
        pairs = materialize(parse_pairs(lines).drop("file_id", "line_no"))
    return (
        pairs.filter(col("kind") == "train"),
        pairs.filter(col("kind") == "test"),
        parse_log(read_lines(spark, log_files)),
        parse_profiles(read_lines(spark, profile_files)),
    )
