"""Classifier comparison and calibration, based on out-of-fold predicted probabilities."""

from functools import partial

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, least, lit, when

from shoptide.ml.examples import Examples
from shoptide.ml.forest import fit_forest, with_probability
from shoptide.ml.logistic import RIDGE_PENALTY
from shoptide.ml.validation import cross_val_predict
from shoptide.operators.evaluation import class_counts, is_positive, rank_auc
from shoptide.sources.schemas import LONG, TEXT, schema_of
from shoptide.sources.tables import small_table

# Probabilities are ranked in this many bands, so that no task sorts a whole fold.
PROBABILITY_BANDS = 1024

MODELS = {
    "forest": fit_forest,
    "boosted_trees": lambda examples: examples.fit_weighted(
        GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.2, seed=0)
    ),
    # Double the penalty because MLlib scales the L2 term by regParam / 2.
    "logistic": lambda examples: examples.fit_weighted(
        LogisticRegression(regParam=2 * RIDGE_PENALTY)
    ),
}


def compare_classifiers(examples: Examples) -> DataFrame:
    """Return each model's AUC and accuracy at a 0.5 threshold, averaged over folds."""
    predictions = cross_val_predict(
        examples, [partial(_predict, name) for name in MODELS]
    )
    group_keys = ["model", "fold"]
    copies = col("copies")
    counts = class_counts(predictions, group_keys, col("prob"), weight="copies")
    auc = rank_auc(counts, group_keys, band=floor(col("score") * PROBABILITY_BANDS))
    n_correct = when((col("prob") > 0.5) == is_positive(), copies).otherwise(0)
    accuracy = predictions.groupBy(*group_keys).agg(
        (F.sum(n_correct) / F.sum(copies)).alias("acc")
    )
    mean_metrics = (
        auc.join(accuracy, group_keys)
        .groupBy("model")
        .agg(avg("auc_score").alias("auc_score"), avg("acc").alias("acc_mean"))
    )
    models = small_table(
        examples.spark,
        [(name, examples.n_rows, examples.n_positive) for name in MODELS],
        schema_of(model=TEXT, n_rows=LONG, n_positive=LONG),
    )
    return models.join(mean_metrics, "model", "left")


def compute_calibration(
    examples: Examples, model: str = "forest", bins: int = 10
) -> DataFrame:
    """Return the row count, ``mean_prob`` and ``repeat_rate`` per out-of-fold probability bin.

    Where ``mean_prob`` matches ``repeat_rate``, the model is well calibrated and its probabilities
    can be summed to estimate the number of repeat buyers.
    """
    predictions = cross_val_predict(examples, [partial(_predict, model)])
    prob, copies = col("prob"), col("copies")
    lower_edge = least(floor(prob * bins), lit(bins - 1)) / bins
    return predictions.groupBy(lower_edge.alias("prob_from")).agg(
        F.sum(copies).alias("n_rows"),
        (F.sum(copies * prob) / F.sum(copies)).alias("mean_prob"),
        (F.sum(copies * is_positive().cast("int")) / F.sum(copies)).alias(
            "repeat_rate"
        ),
    )


def _predict(name: str, examples: Examples, held_out: DataFrame) -> DataFrame:
    if examples.has_both_classes:
        predictions = with_probability(MODELS[name](examples), held_out)
    else:
        predictions = held_out.withColumn("prob", lit(float(examples.n_positive > 0)))
    return predictions.withColumn("model", lit(name))
