"""Evaluation metrics for a tree ensemble, computed from per-tree votes.

Each row of ``predictions`` is a held-out example with its ``truth`` label (positive if above 0),
its ``fold``, the ensemble size ``num_voters`` and an array of ``votes``. If a ``weight`` column is
given, each row represents that many identical examples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    isnotnull,
    max_by,
    posexplode,
    row_number,
    try_divide,
    when,
)

from shoptide.functions.votes import as_sign, count_negative_votes, count_positive_votes
from shoptide.sources.schemas import FEATURES, INT, TEXT, schema_of
from shoptide.sources.tables import small_table

# Round AUCs to this many decimals when ranking, so floating-point summation order can't break ties.
AUC_DECIMALS = 9


def is_positive() -> Column:
    return col("truth") > 0


def has_yes_majority() -> Column:
    """Return whether positive votes outnumber negative ones. False for a tie or no votes."""
    return count_positive_votes(col("votes")) > count_negative_votes(col("votes"))


def majority_vote(predictions: DataFrame) -> DataFrame:
    """Return each row's majority vote as ``ballot_id, n_yes, n_no, prediction, correct``."""
    votes = col("votes")
    vote_counts = predictions.select(
        "ballot_id",
        count_positive_votes(votes).cast("long").alias("n_yes"),
        count_negative_votes(votes).cast("long").alias("n_no"),
        "truth",
    )
    pred = col("n_yes") > col("n_no")
    result = vote_counts.withColumns(
        {"prediction": as_sign(pred), "correct": pred == is_positive()}
    )
    return result.drop("truth")


def fold_metrics(
    predictions: DataFrame,
    param_cols: Sequence[str] = ("num_voters",),
    weight: str | None = None,
) -> DataFrame:
    """Compute confusion counts, accuracy, ROC point and AUC per hyperparameter setting and fold.

    The majority vote is a hard prediction with a single ROC point, so its AUC equals the balanced
    accuracy. If a class is absent, its rate and the AUC are null.
    """
    pred, actual = col("said"), is_positive()
    cells = {
        "tp": pred & actual,
        "fp": pred & ~actual,
        "fn": ~pred & actual,
        "tn": ~pred & ~actual,
    }
    confusion = (
        predictions.withColumn("said", has_yes_majority())
        .groupBy(*param_cols, "fold")
        .agg(
            *(
                _weighted_count(condition, weight).alias(name)
                for name, condition in cells.items()
            )
        )
    )
    tp, fp, fn, tn = map(col, cells)
    tpr = try_divide(tp, tp + fn)
    fpr = try_divide(fp, fp + tn)
    return confusion.withColumns(
        {
            "acc": (tp + tn) / (tp + fp + fn + tn),
            "tpr": tpr,
            "fpr": fpr,
            "auc": (tpr + 1 - fpr) / 2,
        }
    )


def sweep_summary(
    metrics: DataFrame, param_cols: Sequence[str] = ("num_voters",)
) -> DataFrame:
    """Average :func:`fold_metrics` per hyperparameter setting and flag the one with the best AUC.

    Ties are broken by the lowest values of ``param_cols``, in the order given.
    """
    summary = metrics.groupBy(*param_cols).agg(
        F.count("*").alias("n_folds"),
        avg("auc").alias("auc"),
        avg("acc").alias("acc_mean"),
        max_by("acc", "fold").alias("acc_last_fold"),
    )
    rank_window = Window.orderBy(F.round("auc", AUC_DECIMALS).desc(), *param_cols)
    is_best = isnotnull("auc") & (row_number().over(rank_window) == 1)
    return summary.withColumn("is_best", is_best)


def class_counts(
    df: DataFrame, group_cols: Sequence[str], score: Column, weight: str | None = None
) -> DataFrame:
    """Return ``score, n_positive, n_negative`` per group, which suffices for ranking metrics."""
    return df.groupBy(*group_cols, score.alias("score")).agg(
        _weighted_count(is_positive(), weight).alias("n_positive"),
        _weighted_count(~is_positive(), weight).alias("n_negative"),
    )


def rank_auc(
    counts: DataFrame,
    group_cols: Sequence[str],
    band: Column | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the probability that a positive outranks a negative, per :func:`class_counts` group.

    Ties count as half, and ``auc_score`` is null unless both classes are present. Pairs are counted
    with a cumulative sum over the distinct scores and never materialized. If there are too many
    scores for one task, pass a ``band`` expression that increases with the score; the sum then runs
    within each band and then across bands. ``also`` lists extra aggregates over the counts, and is
    only supported without ``band``.
    """
    tie_credit = col("n_positive").cast("double") * col("n_negative") / 2
    steps = counts.withColumn("wins", tie_credit)
    order_col = "score"
    if band is not None:
        steps = _merge_auc_steps(
            steps.withColumn("band", band), [*group_cols, "band"], order_col
        )
        order_col = "band"
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    merged = _merge_auc_steps(steps, group_cols, order_col, also)
    return merged.withColumn("auc_score", try_divide("wins", n_pairs)).drop("wins")


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Return the ROC point and precision per ensemble size and observed ``min_yes`` threshold."""
    counts = class_counts(
        predictions, ["num_voters"], count_positive_votes(col("votes"))
    )
    ensemble_window = Window.partitionBy("num_voters")
    cumulative_window = ensemble_window.orderBy(desc("score"))
    cumulative_counts = counts.withColumns(
        {
            "tp": F.sum("n_positive").over(cumulative_window),
            "fp": F.sum("n_negative").over(cumulative_window),
            "positives": F.sum("n_positive").over(ensemble_window).cast("double"),
            "negatives": F.sum("n_negative").over(ensemble_window).cast("double"),
        }
    )
    tp, fp = col("tp"), col("fp")
    area = F.sum(col("n_negative") * (tp - col("n_positive") / 2)).over(ensemble_window)
    return cumulative_counts.select(
        "num_voters",
        col("score").alias("min_yes"),
        tp,
        fp,
        try_divide(tp, "positives").alias("tpr"),
        try_divide(fp, "negatives").alias("fpr"),
        (tp / (tp + fp)).alias("hit_rate"),
        try_divide(area, col("positives") * col("negatives")).alias("auc_score"),
    )


def merchant_auc(predictions: DataFrame) -> DataFrame:
    """Compute the AUC per merchant, scoring buyers by the largest ensemble's positive votes."""
    largest_ensemble = predictions.filter(
        col("num_voters") == predictions.agg(F.max("num_voters")).scalar()
    )
    counts = class_counts(
        largest_ensemble, ["merchant_id"], count_positive_votes(col("votes"))
    )
    return rank_auc(counts, ["merchant_id"])


def feature_contrast(weighted_rows: DataFrame) -> DataFrame:
    """Return the per-class means and univariate AUC of each of the ten features."""

    def class_mean(class_name: str) -> Column:
        count = col(f"n_{class_name}")
        return try_divide(F.sum(col("score") * count), F.sum(count)).alias(
            f"mean_{class_name}"
        )

    feature_values = weighted_rows.select(
        "*", posexplode("features").alias("place", "value")
    )
    counts = class_counts(feature_values, ["place"], col("value"), weight="copies")
    feature_stats = rank_auc(
        counts, ["place"], also=[class_mean("positive"), class_mean("negative")]
    )
    feature_names = small_table(
        weighted_rows.sparkSession,
        enumerate(FEATURES.names),
        schema_of(place=INT, feature=TEXT),
    )
    return (
        feature_names.join(feature_stats, "place", "left")
        .fillna(0, ["n_positive", "n_negative"])
        .withColumnRenamed("auc_score", "auc")
        .drop("place")
    )


def _weighted_count(condition: Column, weight: str | None) -> Column:
    if weight is None:
        return count_if(condition)
    return F.sum(when(condition, col(weight)).otherwise(0))


def _merge_auc_steps(
    steps: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum the partial AUC counts per group, adding concordant pairs across steps to ``wins``."""
    cumulative_window = Window.partitionBy(*group_cols).orderBy(order_col)
    negatives_below = F.sum("n_negative").over(cumulative_window) - col("n_negative")
    return (
        steps.withColumn(
            "wins", col("wins") + col("n_positive").cast("double") * negatives_below
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")),
            *also,
        )
    )
