"""Helpers that use MLlib's JVM objects for two operations that its Python API lacks."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.util import HasTrainingSummary
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession


def drop_training_summary(spark: SparkSession, model: JavaModel) -> JavaModel:
    """Drop a fitted model's training summary.

    The summary references the SparkSession. It would be sent to every scoring task with the model,
    and cannot be serialised at all once ``DataFrame.observe`` has been used.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def with_tree_labels(
    forest: RandomForestClassificationModel, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add each tree's prediction for ``vector``, and return the DataFrame and new column names.

    Uses the JVM trees directly, since wrapping each one for Python takes as long as a small fit.
    """
    jdf, vote_columns = df._jdf, []
    for tree in forest._java_obj.trees():
        vote_columns.append(f"vote_{len(vote_columns)}")
        tree.setFeaturesCol("vector").setRawPredictionCol("").setProbabilityCol("")
        jdf = tree.setPredictionCol(vote_columns[-1]).transform(jdf)
    return DataFrame(jdf, df.sparkSession), vote_columns
