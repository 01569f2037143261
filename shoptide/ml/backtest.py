"""Monthly walk-forward backtest of the random forest, with labels derived from the log."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit

from shoptide.functions.days import DAYS_BEFORE_MONTH, MONTH_LENGTHS, day_of_year
from shoptide.functions.votes import as_sign
from shoptide.ml.comparison import PROBABILITY_BANDS
from shoptide.ml.examples import Examples
from shoptide.ml.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    with_probability,
)
from shoptide.operators.evaluation import class_counts, rank_auc
from shoptide.operators.features import feature_array
from shoptide.operators.history import first_purchase_features
from shoptide.session import run_concurrently
from shoptide.sources.schemas import DOUBLE, INT, LONG, schema_of
from shoptide.sources.scratch import materialize
from shoptide.sources.tables import small_table

HORIZON_DAYS = 30
SPLIT_SIZES_SCHEMA = schema_of(
    month=INT, n_train=LONG, n_train_positive=LONG, n_test=LONG, n_test_positive=LONG
)


def backtest(
    log: DataFrame,
    profiles: DataFrame,
    horizon: int = HORIZON_DAYS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Evaluate a forest on each month's new buyers, reporting ``mean_prob`` and ``auc_score``.

    A buyer is positive if they bought from the same merchant again within ``horizon`` days, and is
    excluded if the log ends before that window does. Each forest is trained only on buyers whose
    window closed before the test month began. Months without training or test examples are omitted.
    """
    spark = log.sparkSession
    examples = _build_daily_examples(log, profiles, horizon)
    splits = {}
    for month, (days_before, n_days) in enumerate(
        zip(DAYS_BEFORE_MONTH, MONTH_LENGTHS, strict=True), 1
    ):
        train = examples.in_folds(1, days_before - horizon)
        test = examples.in_folds(days_before + 1, days_before + n_days)
        if train.n_rows and test.n_rows:
            splits[month] = train, test
    if not splits:
        return small_table(
            spark, [], schema_of(SPLIT_SIZES_SCHEMA, mean_prob=DOUBLE, auc_score=DOUBLE)
        )

    def predict(month: int) -> DataFrame:
        train, test = splits[month]
        scored = with_probability(fit_forest(train, settings), test.table)
        return materialize(
            scored.select(lit(month).alias("month"), "truth", "copies", "prob")
        )

    scored = reduce(
        DataFrame.union, run_concurrently(spark, [partial(predict, m) for m in splits])
    )
    counts = class_counts(scored, ["month"], col("prob"), weight="copies")
    auc = rank_auc(counts, ["month"], band=floor(col("score") * PROBABILITY_BANDS))
    mean_probs = scored.groupBy("month").agg(
        expr("sum(prob * copies) / sum(copies) AS mean_prob")
    )
    sizes = [
        (m, train.n_rows, train.n_positive, test.n_rows, test.n_positive)
        for m, (train, test) in splits.items()
    ]
    return (
        small_table(spark, sizes, SPLIT_SIZES_SCHEMA)
        .join(mean_probs, "month")
        .join(auc.select("month", "auc_score"), "month")
    )


def _build_daily_examples(
    log: DataFrame, profiles: DataFrame, horizon: int
) -> Examples:
    """Build labelled new-buyer examples, using the first purchase's day of year as the fold."""
    observed = first_purchase_features(log, profiles).filter(
        col("days_observed") >= horizon
    )
    labelled = observed.select(
        col("first_day").alias("time_stamp"),
        as_sign((col("days_to_repeat") <= horizon).eqNullSafe(True)).alias("truth"),
        feature_array().alias("features"),
    )
    return Examples.folded_by(labelled, day_of_year())
