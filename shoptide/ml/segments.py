"""Shopper segmentation using k-means on each user's action shares."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, col

from shoptide.codes import ACTIONS, CART, CLICK, FAVOURITE, PURCHASE
from shoptide.functions.actions import is_action
from shoptide.functions.nulls import present
from shoptide.ml.examples import repartition_for_training
from shoptide.session import run_concurrently
from shoptide.sources.scratch import checkpoint, materialize

SHARE_COLUMN_ACTIONS = {
    "click_share": CLICK,
    "cart_share": CART,
    "purchase_share": PURCHASE,
    "favourite_share": FAVOURITE,
}
# Floating-point sums across partitions vary slightly between runs, so round for determinism.
ROUNDING_DIGITS = 9


def compute_action_shares(log: DataFrame) -> DataFrame:
    """Compute each user's share of clicks, carts, purchases and favourites among their actions."""
    shares = [
        avg(is_action([code]).cast("int")).alias(name)
        for name, code in SHARE_COLUMN_ACTIONS.items()
    ]
    return (
        log.filter(present("user_id") & is_action(ACTIONS))
        .groupBy("user_id")
        .agg(*shares)
    )


def cluster_shoppers(
    log: DataFrame, k: int = 4, n_init: int = 4, seed: int = 0
) -> DataFrame:
    """Return :func:`compute_action_shares` with a ``segment``, numbered by descending click share.

    Users with identical shares are clustered as one weighted point. K-means can converge to a poor
    local optimum, so the best of ``n_init`` initialisations is kept.
    """
    users = materialize(compute_action_shares(log))
    distinct_shares = materialize(users.groupBy(*SHARE_COLUMN_ACTIONS).count())
    n_points = distinct_shares.count()
    if n_points <= k:
        centres = [
            list(row) for row in distinct_shares.select(*SHARE_COLUMN_ACTIONS).collect()
        ]
    else:
        vector = array_to_vector(array(*SHARE_COLUMN_ACTIONS))
        training_df = checkpoint(repartition_for_training(distinct_shares, n_points))
        points = training_df.select(vector.alias("features"), "count")
        seeds = range(seed, seed + n_init)
        estimators = [
            KMeans(k=k, weightCol="count", maxIter=100, seed=run_seed)
            for run_seed in seeds
        ]
        models = run_concurrently(
            log.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
        best_model = min(models, key=_training_cost)
        centres = [
            centre.round(ROUNDING_DIGITS).tolist()
            for centre in best_model.clusterCenters()
        ]
    return users.withColumn(
        "segment", _nearest_centre_index(sorted(centres, reverse=True))
    )


def _training_cost(model: KMeansModel) -> float:
    return float(f"{model.summary.trainingCost:.{ROUNDING_DIGITS}g}")


def _nearest_centre_index(centres: list[list[float]]) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2
            for name, value in zip(SHARE_COLUMN_ACTIONS, centre, strict=True)
        )

    distances = array(*map(squared_distance, centres)).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
