"""Decomposition of a forest's predicted probability into contributions from the ten features.

Each split on a row's decision path changes the fraction of repeat buyers, and that change is
attributed to the split's feature. Averaged over the trees, the fraction at the root plus the ten
contributions equals the row's predicted probability.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from shoptide.codes import PAIR_KEYS
from shoptide.ml.examples import feature_vector
from shoptide.ml.forest import Forest, save_forest
from shoptide.ml.spread_forest import SpreadForest
from shoptide.operators.features import feature_array
from shoptide.operators.joins import skew_join
from shoptide.sources.schemas import DOUBLE, FEATURES, PAIRS, TEXT, schema_of
from shoptide.sources.scratch import materialize, create_scratch_folder
from shoptide.sources.tables import small_table

EXPLANATIONS_SCHEMA = schema_of(
    PAIRS,
    feature=TEXT,
    value=DOUBLE,
    contribution=DOUBLE,
    base_prob=DOUBLE,
    prob=DOUBLE,
)
# The terms that sum to a prediction: the root probability, then one contribution per feature.
CONTRIBUTION_COLUMNS = ["base_prob", *FEATURES.names]


def explain_scores(forest: Forest | None, features: DataFrame) -> DataFrame:
    """Return ten rows per pair, each with a ``feature``, its ``value`` and its ``contribution``.

    ``base_prob`` and ``prob`` are the same in all ten rows. Contributions are computed once per
    distinct feature vector.
    """
    spark = features.sparkSession
    if forest is None:
        return small_table(spark, [], EXPLANATIONS_SCHEMA)
    pairs = materialize(features.select(*PAIR_KEYS, feature_array().alias("features")))
    distinct_features = pairs.select("features").distinct()
    if isinstance(forest, SpreadForest):
        contributions = forest.with_parts(distinct_features, CONTRIBUTION_COLUMNS)
    else:
        contributions = _compute_mean_contributions(forest, distinct_features)
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            col("features")[index].alias("value"),
            col(name).alias("contribution"),
        )
        for index, name in enumerate(FEATURES.names)
    ]
    # Clamp the sum, since floating-point error can push it just outside [0, 1].
    prob = greatest(lit(0.0), least(lit(1.0), sum(map(col, CONTRIBUTION_COLUMNS))))
    return skew_join(pairs, contributions, "features").select(
        *PAIR_KEYS, inline(array(*feature_structs)), "base_prob", prob.alias("prob")
    )


def _compute_mean_contributions(
    forest: Forest, distinct_features: DataFrame
) -> DataFrame:
    """Average ``CONTRIBUTION_COLUMNS`` over an MLlib forest's trees, per distinct ``features``."""
    spark = distinct_features.sparkSession
    model_path = f"{create_scratch_folder(spark)}/model"
    save_forest(spark, forest, model_path)
    leaves = materialize(
        _compute_leaf_contributions(spark.read.parquet(f"{model_path}/data"))
    )
    vectors = distinct_features.select("*", feature_vector())
    leaf_assignments = forest.transform(vectors, {forest.leafCol: "leaves"}).select(
        "features",
        posexplode(vector_to_array("leaves").cast("array<int>")).alias("tree", "leaf"),
    )
    return (
        skew_join(leaf_assignments, leaves, ["tree", "leaf"], "left")
        .groupBy("features")
        .agg(*(avg(name).alias(name) for name in CONTRIBUTION_COLUMNS))
    )


def _compute_leaf_contributions(saved_nodes: DataFrame) -> DataFrame:
    """Sum ``CONTRIBUTION_COLUMNS`` along the decision path of each ``tree`` and ``leaf``.

    A saved tree numbers its nodes in preorder, and MLlib numbers the leaves in the same order. The
    leaves under a node therefore form a contiguous range. It ends at the first leaf, from that
    node onwards, with the same number of open (unvisited) branches as the node.

    Trees with an empty bootstrap sample do not affect the probability and are excluded.
    """
    counts = col("nodeData.impurityStats")
    nodes = saved_nodes.filter(counts[0] + counts[1] > 0).select(
        col("treeID").alias("tree"),
        "nodeData.id",
        (counts[1] / (counts[0] + counts[1])).alias("share"),
        col("nodeData.split.featureIndex").alias("feature"),
        array("nodeData.leftChild", "nodeData.rightChild").alias("children"),
        (col("nodeData.leftChild") < 0).alias("is_leaf"),
    )
    preceding_window = (
        Window.partitionBy("tree")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_branches = col("id") - 2 * col("first_leaf")
    following_window = Window.partitionBy("tree", open_branches).orderBy(desc("id"))
    leaf_ranges = nodes.withColumn(
        "first_leaf", count_if("is_leaf").over(preceding_window)
    ).withColumn(
        "last_leaf",
        F.min(when(col("is_leaf"), col("first_leaf"))).over(following_window),
    )
    parents = nodes.filter(~col("is_leaf")).select(
        "tree",
        explode("children").alias("id"),
        (col("feature") + 1).alias("part"),
        col("share").alias("parent_share"),
    )
    prob_delta = col("share") - col("parent_share")
    return (
        leaf_ranges.join(parents, ["tree", "id"], "left")
        .fillna(0, ["part", "parent_share"])
        .withColumn("leaf", explode(sequence("first_leaf", "last_leaf")))
        .groupBy("tree", col("leaf").cast("int").alias("leaf"))
        .agg(
            *(
                F.sum(when(col("part") == index, prob_delta).otherwise(0.0)).alias(name)
                for index, name in enumerate(CONTRIBUTION_COLUMNS)
            )
        )
    )
