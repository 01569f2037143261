"""The repeat-buyer random forest: training, scoring, per-tree votes and feature importances."""

from dataclasses import dataclass
from itertools import repeat

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, count, lit, transform

from shoptide.codes import PAIR_KEYS
from shoptide.functions.votes import as_sign
from shoptide.ml.examples import FEW_ROWS, Examples, feature_vector
from shoptide.ml.jvm import with_tree_labels
from shoptide.ml.spread_forest import SpreadForest
from shoptide.operators.features import feature_array
from shoptide.operators.ranking import ranking_order, top_k_per_group
from shoptide.sources.folders import publishing
from shoptide.sources.schemas import DOUBLE, FEATURES, LONG, TEXT, schema_of
from shoptide.sources.scratch import materialize
from shoptide.sources.tables import small_table

Forest = RandomForestClassificationModel | SpreadForest

BASE_TASK_LIMIT = 3
TARGET_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each tree uses entropy splits on a bootstrap sample.

    ``max_depth`` defaults to the maximum that MLlib allows, and ``max_features`` is the number of
    features considered at each split. ``max_bins`` limits the candidate thresholds per feature.
    All thresholds are tried if it is at least the feature's cardinality and the square root of the
    row count. Training uses all labelled rows by default. For a quick experiment, set ``max_rows``
    to train an in-memory forest on a seeded sample of about that many rows.
    """

    trees: int = 15
    max_depth: int = 30
    max_features: int = 3
    max_bins: int = 32
    max_rows: int | None = None
    seed: int = 0


DEFAULT_FOREST = ForestSettings()


def max_forest_tasks(n_rows: int) -> int:
    """Return the task limit for training or scoring, kept low unless there are rows to fill more.

    Each task builds and shuffles a histogram for every node, or loads every node, even those that
    none of its rows reach. The node count of a deep tree grows with the row count, so small tasks
    make the total cost quadratic in the number of rows.
    """
    return max(BASE_TASK_LIMIT, n_rows // TARGET_ROWS_PER_TASK)


def fit_forest(
    examples: Examples, settings: ForestSettings = DEFAULT_FOREST
) -> Forest | None:
    """Fit a random forest, or return None if there are no examples.

    MLlib holds all nodes in one process and scans all rows for every few thousand nodes, so it is
    used only for small or sampled datasets.
    """
    if not examples.n_rows:
        return None
    sample_size = examples.sample_size(settings.max_rows)
    if sample_size == examples.n_rows > FEW_ROWS:
        return SpreadForest.fit(examples, settings)
    estimator = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(settings.max_features),
        maxBins=settings.max_bins,
        impurity="entropy",
        seed=settings.seed,
        # Without the cache, the partially built trees are sent to every task at every level.
        cacheNodeIds=True,
    )
    return examples.fit(
        estimator, settings.max_rows, settings.seed, max_forest_tasks(sample_size)
    )


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    with publishing(spark, path) as staging_path:
        if isinstance(forest, SpreadForest):
            forest.save(staging_path)
        else:
            forest.write().session(spark).save(staging_path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    if SpreadForest.is_saved_at(spark, path):
        return SpreadForest.load(spark, path)
    return RandomForestClassificationModel.read().session(spark).load(path)


def with_probability(
    model: ProbabilisticClassificationModel | SpreadForest, df: DataFrame
) -> DataFrame:
    """Add ``prob``, the repeat-purchase probability predicted from the ``features`` array."""
    if isinstance(model, SpreadForest):
        total = aggregate("shares", lit(0.0), lambda acc, tree_prob: acc + tree_prob)
        return model.with_summary(df, (total / model.trees).alias("prob"))
    predictions = model.transform(df.select("*", feature_vector()))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("prob")
    )


def with_votes(forest: Forest | None, df: DataFrame) -> DataFrame:
    """Add ``votes``, an array with 1 or -1 for each tree. It is empty if ``forest`` is None."""
    if forest is None:
        return df.withColumn("votes", array().cast("array<int>"))
    if isinstance(forest, SpreadForest):
        votes = transform("shares", lambda tree_prob: as_sign(tree_prob > 0.5))
        return forest.with_summary(df, votes.alias("votes"))
    predictions, vote_columns = with_tree_labels(
        forest, df.select("*", feature_vector())
    )
    votes = transform(array(*vote_columns), lambda label: as_sign(label > 0))
    return predictions.select(*df.columns, votes.alias("votes"))


def score_pairs(forest: Forest | None, features: DataFrame) -> DataFrame:
    """Add ``prob`` to rows with the ten feature columns. Return no rows if ``forest`` is None.

    The probability is the positive class fraction in the row's leaf, averaged over the trees.
    """
    if forest is None:
        return features.limit(0).withColumn("prob", lit(0.0))
    df = features.withColumn("features", feature_array())
    return with_probability(forest, df).drop("features")


def feature_importance(
    examples: Examples, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit a forest and return each feature's share of the information gain, or 0 with no splits."""
    forest = fit_forest(examples, settings)
    if isinstance(forest, SpreadForest):
        importances = forest.importances()
    else:
        importances = (
            forest.featureImportances.toArray().tolist()
            if forest
            else [0.0] * len(FEATURES)
        )
    rows = zip(FEATURES.names, repeat(examples.n_rows), importances, strict=False)
    schema = schema_of(feature=TEXT, n_rows=LONG, importance=DOUBLE)
    return small_table(examples.spark, rows, schema)


def top_prospects(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return each merchant's top ``k`` prospects and expected repeat buyers over all candidates."""
    scores = materialize(scores.select(*PAIR_KEYS, "prob"))
    totals = scores.groupBy("merchant_id").agg(
        count("*").alias("n_candidates"), F.sum("prob").alias("expected_repeat")
    )
    top_k = top_k_per_group(
        scores, ["merchant_id"], ranking_order("prob", "user_id"), k
    )
    return top_k.join(totals, "merchant_id")
