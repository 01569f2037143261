"""Cross-validation folds, bootstrap samples and metrics for evaluating a repeat-buyer model."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators import evaluation, resampling
from shoptide.operators.features import weighted_training_rows
from shoptide.plans.features import TRAINING_ROWS_SQL
from shoptide.sources.schemas import FEATURES
from shoptide.sources.tables import Tables

TALLIES_SQL = """
SELECT *, truth > 0 AS positive,
    coalesce(len([v FOR v IN votes IF v > 0]), 0) AS n_yes,
    coalesce(len([v FOR v IN votes IF v < 0]), 0) AS n_no,
    n_yes > n_no AS said
FROM tree_votes
"""
# Mann-Whitney formulation of AUC, computed from each row's mid-rank within its group.
RANK_SUM_AUC_SQL = """
(sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
    / nullif(n_positive * n_negative, 0)
"""


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled pairs into five deterministic folds."""
    return resampling.fold_assignment(Tables(spark, data_dir).labelled_pairs)


def bootstrap_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a bootstrap sample of the labelled rows for each of 15 trees."""
    return resampling.bootstrap_samples(Tables(spark, data_dir).labelled_pairs)


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's majority-vote prediction for each row of logged tree votes."""
    return evaluation.majority_vote(Tables(spark, data_dir).ballots)


MAJORITY_VOTE_SQL = f"""
SELECT ballot_id, n_yes, n_no, IF(said, 1, -1) AS prediction, said = positive AS correct
FROM ({TALLIES_SQL})
"""


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, ROC point and AUC per ensemble size and fold."""
    return evaluation.fold_metrics(Tables(spark, data_dir).ballots)


FOLD_METRICS_SQL = f"""
SELECT num_voters, fold,
    count(*) FILTER (said AND positive) AS tp, count(*) FILTER (said AND NOT positive) AS fp,
    count(*) FILTER (NOT said AND positive) AS fn, count(*) FILTER (NOT (said OR positive)) AS tn,
    (tp + tn) / count(*) AS acc, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
    (tpr + 1 - fpr) / 2 AS auc
FROM ({TALLIES_SQL}) GROUP BY num_voters, fold
"""


def vote_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fold metrics per ensemble size and flag the size with the best AUC."""
    return evaluation.sweep_summary(fold_metrics(spark, data_dir))


VOTE_SWEEP_SUMMARY_SQL = f"""
SELECT *, auc IS NOT NULL
    AND row_number() OVER (ORDER BY round(auc, 9) DESC NULLS LAST, num_voters) = 1 AS is_best
FROM (SELECT num_voters, count(*) AS n_folds, avg(auc) AS auc, avg(acc) AS acc_mean,
          arg_max(acc, fold) AS acc_last_fold
      FROM ({FOLD_METRICS_SQL}) GROUP BY num_voters)
"""


def vote_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision curves per ensemble size over all positive-vote thresholds."""
    return evaluation.roc_curve(Tables(spark, data_dir).ballots)


VOTE_ROC_CURVE_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({TALLIES_SQL}) WINDOW rising AS (PARTITION BY num_voters ORDER BY n_yes)
), sizes AS (
    SELECT num_voters, count(*) FILTER (positive) AS n_positive,
        count(*) FILTER (NOT positive) AS n_negative, {RANK_SUM_AUC_SQL} AS auc_score
    FROM ranked GROUP BY num_voters
), points AS (
    SELECT num_voters, min_yes, count(*) FILTER (positive) AS tp, count(*) - tp AS fp
    FROM (SELECT DISTINCT num_voters, n_yes::INT AS min_yes FROM ranked)
    JOIN ranked USING (num_voters) WHERE n_yes >= min_yes GROUP BY num_voters, min_yes
)
SELECT num_voters, min_yes, tp, fp, tp / nullif(n_positive, 0) AS tpr,
    fp / nullif(n_negative, 0) AS fpr, tp / (tp + fp) AS hit_rate, auc_score
FROM points JOIN sizes USING (num_voters)
"""


def merchant_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the largest logged ensemble on each merchant's new buyers."""
    return evaluation.merchant_auc(Tables(spark, data_dir).ballots)


MERCHANT_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({TALLIES_SQL}) WHERE num_voters = (SELECT max(num_voters) FROM tree_votes)
    WINDOW rising AS (PARTITION BY merchant_id ORDER BY n_yes)
)
SELECT merchant_id, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative, {RANK_SUM_AUC_SQL} AS auc_score
FROM ranked GROUP BY merchant_id
"""


def repeat_buyer_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat and one-time buyers on each feature, using class means and AUC."""
    training_df = weighted_training_rows(*Tables(spark, data_dir).training_inputs)
    return evaluation.feature_contrast(training_df)


REPEAT_BUYER_CONTRAST_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM (SELECT truth > 0 AS positive, unnest({FEATURES.names}) AS feature,
              unnest(features) AS amount
          FROM ({TRAINING_ROWS_SQL}))
    WINDOW rising AS (PARTITION BY feature ORDER BY amount)
)
SELECT feature, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative,
    avg(amount) FILTER (positive) AS mean_positive,
    avg(amount) FILTER (NOT positive) AS mean_negative, {RANK_SUM_AUC_SQL} AS auc
FROM (SELECT unnest({FEATURES.names}) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
"""
