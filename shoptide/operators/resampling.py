"""Deterministic cross-validation folds and bootstrap samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence

from shoptide.codes import PAIR_KEYS
from shoptide.functions.chance import poisson, random_bucket, uniform
from shoptide.functions.nulls import present
from shoptide.sources.schemas import LABELLED_PAIRS

FOLDS = 5


def fold_of_pair(folds: int = FOLDS, seed: int = 0) -> Column:
    """Return the row's fold. All rows of a pair share a fold, which prevents train/test leakage."""
    return random_bucket(PAIR_KEYS, folds, seed)


def fold_assignment(pairs: DataFrame, folds: int = FOLDS, seed: int = 0) -> DataFrame:
    """Return each distinct labelled pair with its row count and fold. Folds are not stratified."""
    return _count_rows(pairs, *PAIR_KEYS).withColumn("fold", fold_of_pair(folds, seed))


def bootstrap_samples(pairs: DataFrame, trees: int = 15, seed: int = 0) -> DataFrame:
    """Return the number of draws of each distinct labelled row for each tree, including zeros.

    Uses the Poisson bootstrap: every row is drawn independently with mean 1, so a sample has about
    as many draws as there are rows and needs neither a total row count nor a row index.
    """
    sample_keys = ["tree", *LABELLED_PAIRS.names]
    return (
        _count_rows(pairs, *LABELLED_PAIRS.names)
        .withColumn("tree", explode(sequence(lit(1), lit(trees))))
        .withColumn("chance", uniform(sample_keys, seed))
        .select(
            *sample_keys, "n_rows", poisson(col("n_rows"), col("chance")).alias("draws")
        )
    )


def _count_rows(pairs: DataFrame, *keys: str) -> DataFrame:
    complete_pairs = pairs.filter(present(*LABELLED_PAIRS.names))
    return complete_pairs.groupBy(*keys).agg(count("*").alias("n_rows"))
