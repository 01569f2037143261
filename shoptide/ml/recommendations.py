"""Recommend new merchants to each shopper, based on engagements before the sale day.

Shoppers are modelled with a mixture model fitted by expectation-maximisation (EM). Each component
(the ``taste`` column) is a distribution over merchants. A merchant's score is its probability in
the user's most likely component, times the user's posterior probability of that component.

All users of a component share one merchant ranking, so a user with n known merchants has their top
k new ones within its first n + k entries. This gives exactly the same result as scoring the cross
join of users and merchants, at a cost linear in the number of engagements.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from shoptide.codes import ENGAGEMENT_ACTIONS, PAIR_KEYS, SALE_DAY
from shoptide.functions.actions import is_action
from shoptide.functions.days import is_before_day
from shoptide.functions.nulls import present
from shoptide.operators.joins import skew_join
from shoptide.operators.popularity import count_by, top_merchants
from shoptide.operators.ranking import ranking_order, rank_all, top_k_per_group
from shoptide.session import shuffle_partitions
from shoptide.sources.scratch import materialize

# Smooth each component with this many average users, shrinking small components towards the mean.
PRIOR_USERS = 200
# Weights and log probabilities are fixed-point multiples of 1 / WEIGHT_SCALE, so their sums are
# exact in any order and tie-breaking is deterministic.
WEIGHT_SCALE = 2**16
# Users are joined to their component's ranking in pages of this many entries.
PAGE = 8


@dataclass(frozen=True)
class MixtureModel:
    """A fitted mixture model.

    ``users`` has ``user_id, n_known, taste, chance``. ``shares`` has ``merchant_id, taste, share``
    for every merchant and component.
    """

    users: DataFrame
    shares: DataFrame


def recommend_merchants(log: DataFrame, day: str = SALE_DAY, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` new merchants as ``user_id, rank, merchant_id, score``."""
    known_pairs = get_known_merchants(log, day)
    return rank_new_merchants(known_pairs, fit_mixture_model(known_pairs), k)


def get_known_merchants(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Return the distinct user-merchant pairs with a cart, purchase or favourite before ``day``."""
    engagements = log.filter(
        is_action(ENGAGEMENT_ACTIONS) & present(*PAIR_KEYS) & is_before_day(day)
    )
    return materialize(engagements.select(*PAIR_KEYS).distinct())


def fit_mixture_model(
    known_pairs: DataFrame, n_components: int = 16, iterations: int = 2
) -> MixtureModel:
    """Fit the mixture with EM, initialising each component from the users of one top merchant."""
    components = [f"taste_{i}" for i in range(n_components)]
    seeds = dict(
        zip(
            components,
            top_merchants(count_by(known_pairs, "merchant_id"), n_components).collect(),
        )
    )
    n_users = max(known_pairs.select("user_id").distinct().count(), 1)

    # Weight seed merchants by inverse popularity, since smaller ones are more informative.
    initial_weights = {c: lit(1 / n_users / WEIGHT_SCALE) for c in components}
    for c, seed in seeds.items():
        initial_weights[c] += count_if(col("merchant_id") == seed.merchant_id) / seed.n
    users = known_pairs.groupBy("user_id").agg(
        *(initial_weights[c].alias(c) for c in components)
    )

    for _ in range(iterations):
        shares = _compute_merchant_shares(
            known_pairs, _normalise_weights(users, components), components, n_users
        )
        users = _compute_user_likelihoods(known_pairs, shares, components)

    likelihoods = array(*components)
    best_component = (array_position(likelihoods, array_max(likelihoods)) - 1).alias(
        "taste"
    )
    posterior = (array_max(likelihoods) / _sum_components(components)).alias("chance")
    return MixtureModel(
        materialize(users.select("user_id", "n_known", best_component, posterior)),
        shares.select("merchant_id", posexplode(likelihoods).alias("taste", "share")),
    )


def rank_new_merchants(
    known_pairs: DataFrame, model: MixtureModel, k: int
) -> DataFrame:
    """Return each user's top ``k`` merchants by score, excluding ``known_pairs``."""
    rankings = rank_all(
        model.shares, [asc("taste"), *ranking_order("share", "merchant_id")]
    )
    n_merchants = model.shares.agg(count_if(col("taste") == 0)).scalar()
    position = col("rank") - 1 - col("taste") * n_merchants
    last_position = col("n_known") + k - 1
    max_position = model.users.agg(F.max(last_position)).scalar()
    entries = (
        rankings.withColumn("place", position)
        .filter(col("place") <= max_position)
        .drop("rank")
    )

    pages = sequence(lit(0), floor(last_position / PAGE))
    # Every user joins to the first page of a ranking, so salt that page to avoid skew.
    n_salts = when(
        col("page") == 0, shuffle_partitions(known_pairs.sparkSession)
    ).otherwise(1)
    user_pages = model.users.withColumn("page", explode(pages))
    paged_entries = entries.withColumn("page", floor(col("place") / PAGE))
    candidates = skew_join(
        user_pages.withColumn("copy", pmod(F.hash("user_id"), n_salts)),
        paged_entries.withColumn("copy", explode(sequence(lit(0), n_salts - 1))),
        ["taste", "page", "copy"],
    ).filter(col("place") <= last_position)

    scores = candidates.select(
        *PAIR_KEYS, (col("chance") * col("share")).alias("score")
    )
    new_pairs = scores.join(known_pairs, list(PAIR_KEYS), "left_anti")
    return top_k_per_group(
        new_pairs, ["user_id"], ranking_order("score", "merchant_id"), k
    )


def _sum_components(components: list[str]) -> Column:
    return expr(" + ".join(components))


def _normalise_weights(users: DataFrame, components: list[str]) -> DataFrame:
    """Normalise each user's values to fixed-point weights that sum to ``WEIGHT_SCALE``."""
    weights = [f"bigint({WEIGHT_SCALE} * {c} / total) AS {c}" for c in components]
    return users.withColumn("total", _sum_components(components)).selectExpr(
        "user_id", *weights
    )


def _compute_merchant_shares(
    known_pairs: DataFrame, weights: DataFrame, components: list[str], n_users: int
) -> DataFrame:
    """M-step: compute each merchant's share of each component's total weight."""
    smoothing = count("*") * (WEIGHT_SCALE * PRIOR_USERS / n_users)
    merchant_weights = materialize(
        skew_join(known_pairs, weights, "user_id")
        .groupBy("merchant_id")
        .agg(*((F.sum(c) + smoothing).cast("long").alias(c) for c in components))
    )
    totals = merchant_weights.agg(*(F.sum(c).alias(c) for c in components)).first()
    return merchant_weights.withColumns({c: col(c) / totals[c] for c in components})


def _compute_user_likelihoods(
    known_pairs: DataFrame, shares: DataFrame, components: list[str]
) -> DataFrame:
    """E-step: compute each user's likelihood per component, relative to their most likely one."""
    log_shares = shares.selectExpr(
        "merchant_id", *(f"bigint({WEIGHT_SCALE} * ln({c})) AS {c}" for c in components)
    )
    return (
        skew_join(known_pairs, log_shares, "merchant_id")
        .groupBy("user_id")
        .agg(count("*").alias("n_known"), *(F.sum(c).alias(c) for c in components))
        .withColumn("best", array_max(array(*components)))
        .selectExpr(
            "user_id",
            "n_known",
            *(f"exp(({c} - best) / {WEIGHT_SCALE}) AS {c}" for c in components),
        )
    )
