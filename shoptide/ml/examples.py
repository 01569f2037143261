"""Training data in the format that the estimators expect.

The features are small counts, so most rows have many duplicates. Each distinct row is stored once
with its count in ``copies``, so the table grows far more slowly than the log and even a heavily
duplicated row is a single record. Every input row is represented, and training uses all of them
unless sampling is requested.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.wrapper import JavaEstimator, JavaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, when

from shoptide.functions.chance import uniform
from shoptide.ml.jvm import drop_training_summary
from shoptide.operators.evaluation import is_positive
from shoptide.operators.resampling import FOLDS, fold_of_pair
from shoptide.sources.schemas import FEATURES
from shoptide.sources.scratch import materialize, materialized

# Input column names for MLlib estimators.
LEARNER_COLUMNS = {"featuresCol": "vector", "labelCol": "label"}
ROWS_PER_TASK = 8000
# Up to this many rows, duplicates are cheap to expand and a deep forest fits in one process.
FEW_ROWS = 24_000
WEIGHTED_ROWS_PER_TASK = 100_000


def repartition_for_training(
    distinct_df: DataFrame, n_rows: int, max_tasks: int | None = None
) -> DataFrame:
    """Deterministically repartition and sort a DataFrame of ``n_rows`` rows.

    A seeded fit is reproducible only with the same partitioning and row order. Deriving both from
    the data keeps the model independent of cluster size and executor loss.
    """
    num_partitions = max(1, math.ceil(n_rows / ROWS_PER_TASK))
    columns = distinct_df.columns
    num_partitions = min(num_partitions, max_tasks or num_partitions)
    return distinct_df.repartition(num_partitions, *columns).sortWithinPartitions(
        *columns
    )


def feature_vector() -> Column:
    """Convert ``features`` to an MLlib vector, with size metadata to avoid reading a row for it."""
    metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    return array_to_vector("features").alias("vector", metadata=metadata)


@dataclass(frozen=True)
class Examples:
    """Deduplicated training examples, assigned to folds.

    ``table`` holds distinct ``fold, truth, features`` rows with their counts in ``copies``.
    ``rows`` counts the training rows by fold and truth.
    """

    table: DataFrame
    rows: Counter[tuple[int, int]]

    @classmethod
    def of(
        cls, training_df: DataFrame, num_folds: int = FOLDS, seed: int = 0
    ) -> "Examples":
        """Materialise weighted or unweighted training rows once for reuse across fits."""
        return cls.folded_by(training_df, fold_of_pair(num_folds, seed))

    @classmethod
    def folded_by(cls, training_df: DataFrame, fold: Column) -> "Examples":
        """Like :meth:`of`, but assign folds with any low-cardinality ``fold`` expression."""
        copies = F.sum("copies") if "copies" in training_df.columns else F.count("*")
        grouped = training_df.groupBy(fold.alias("fold"), "truth", "features")
        table = materialize(grouped.agg(copies.alias("copies")))
        totals = table.groupBy("fold", "truth").sum("copies").collect()
        return cls(
            table, Counter({(fold, truth): count for fold, truth, count in totals})
        )

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    @property
    def n_rows(self) -> int:
        return self.rows.total()

    @property
    def n_positive(self) -> int:
        return sum(count for (_, truth), count in self.rows.items() if truth > 0)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    @property
    def folds(self) -> list[int]:
        """The sorted ids of the non-empty folds."""
        return sorted({fold for fold, _ in self.rows})

    def without_fold(self, held_out: int) -> "Examples":
        counts = Counter(
            {key: count for key, count in self.rows.items() if key[0] != held_out}
        )
        return Examples(self.table.filter(col("fold") != held_out), counts)

    def in_folds(self, first: int, last: int) -> "Examples":
        counts = Counter(
            {key: count for key, count in self.rows.items() if first <= key[0] <= last}
        )
        return Examples(self.table.filter(col("fold").between(first, last)), counts)

    def sample_size(self, max_rows: int | None) -> int:
        return self.n_rows if max_rows is None else min(self.n_rows, max_rows)

    def fit(
        self,
        estimator: JavaEstimator,
        max_rows: int | None = None,
        seed: int = 0,
        max_tasks: int | None = None,
    ) -> JavaModel:
        """Fit an MLlib classifier on :meth:`instances`."""
        model = estimator.setParams(**LEARNER_COLUMNS).fit(
            self.instances(max_rows, seed, max_tasks)
        )
        return drop_training_summary(self.spark, model)

    def fit_weighted(self, estimator: JavaEstimator) -> JavaModel:
        """Fit a classifier, collapsing duplicates into weighted rows if the dataset is large.

        Only suitable for classifiers that do not sample rows.
        """
        if self.n_rows <= FEW_ROWS:
            return self.fit(estimator)
        aggregated = self.table.groupBy("truth", "features").agg(
            F.sum("copies").alias("copies")
        )
        with materialized(self.spark, aggregated) as distinct_df:
            n_rows = distinct_df.count()
            df = repartition_for_training(
                distinct_df, n_rows, math.ceil(n_rows / WEIGHTED_ROWS_PER_TASK)
            )
            weighted_df = df.select(feature_vector(), _label(), "copies")
            model = estimator.setParams(**LEARNER_COLUMNS, weightCol="copies").fit(
                weighted_df
            )
        return drop_training_summary(self.spark, model)

    def instances(
        self, max_rows: int | None = None, seed: int = 0, max_tasks: int | None = None
    ) -> DataFrame:
        """Return ``vector, label`` per training row, downsampled to about ``max_rows`` if needed.

        Sampling is uniform and based on a seeded hash. Duplicates are exploded into separate rows
        so that bootstrapping samples them independently. ``max_tasks`` affects only the
        partitioning, not which rows are returned.
        """
        sample_size = self.sample_size(max_rows)
        columns = ["fold", "truth", "features"]
        n_expected = col("copies") * (sample_size / max(self.n_rows, 1))
        n_sampled = floor(n_expected) + (uniform(columns, seed) < n_expected % 1).cast(
            "long"
        )
        copy_ids = when(n_sampled > 0, sequence(lit(1), n_sampled))
        df = repartition_for_training(
            self.table.select(*columns, explode(copy_ids)), sample_size, max_tasks
        )
        return df.select(feature_vector(), _label())


def _label() -> Column:
    metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return is_positive().cast("double").alias("label", metadata=metadata)
