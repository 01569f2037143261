"""PageRank of merchants over buyers' transitions between consecutive purchase days.

A transition links every merchant of the first day to every other merchant of the second, which is
quadratic when both days have many merchants. Such a transition is routed through a *junction*, a
virtual node with edges from the first day and to the second, which gives the same sums from a linear
number of rows. The random restart is an additional junction with an edge to every merchant.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptide.functions.days import has_day_code
from shoptide.operators.joins import skew_join
from shoptide.operators.loyalty import pair_purchases
from shoptide.sources.scratch import materialize, release

# A transition with at most this many merchants on one side is expanded into direct edges, which are
# aggregated across buyers.
DIRECT_WIDTH = 4
# Truncate the lineage after this many iterations.
ITERATIONS_PER_PLAN = 4
# A junction is keyed by user and destination day. These sentinel days mark the two special cases:
# a direct edge to one merchant, and the restart.
DIRECT, RESTART = -1, -2

# Every merchant joins to the restart junction, so its key is salted into this many buckets.
RESTART_SALT_BUCKETS = 1024
JUNCTION_KEY = ["junction_id", "junction_day"]


def merchant_flow_rank(
    log: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``merchant_id, score`` for every merchant with a dated purchase. Scores sum to 1.

    A dangling merchant (no outgoing edges) distributes its score uniformly over all merchants.
    """
    visits = materialize(_visits(log))
    merchants = materialize(visits.select("merchant_id").distinct())
    uniform_share = lit(1 / max(merchants.count(), 1))
    departures = _transition_endpoints(visits, "next_day", "size", "next_size")
    arrivals = _transition_endpoints(visits, "day", "last_size", "size")

    outflow = materialize(_outflow(merchants, departures, arrivals, damping))
    inflow = materialize(_inflow(merchants, arrivals, uniform_share))
    checkpoint = scores = merchants.withColumn("score", uniform_share)
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
        junction_scores = _replicate_restart(
            _propagate_scores(scores, outflow, ["merchant_id"], JUNCTION_KEY)
        )
        scores = _propagate_scores(
            junction_scores, inflow, JUNCTION_KEY, ["merchant_id"]
        )
    return scores


def _visits(log: DataFrame) -> DataFrame:
    """Return distinct user/day/merchant rows with merchant counts for that and adjacent purchase days."""
    day = col("time_stamp").cast("int").alias("day")
    dated_purchases = pair_purchases(log).filter(has_day_code())
    visits = dated_purchases.select("user_id", day, "merchant_id").distinct()
    # One row per day, so the four-digit day code bounds the size of each window partition.
    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_counts = (
        visits.groupBy("user_id", "day")
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "next_day": lead("day").over(user_window),
                "next_size": lead("size").over(user_window),
                "last_size": lag("size").over(user_window),
            }
        )
    )
    return skew_join(visits, daily_counts, ["user_id", "day"])


def _transition_endpoints(
    visits: DataFrame, day_col: str, src_size_col: str, dst_size_col: str
) -> DataFrame:
    return visits.filter(isnotnull(src_size_col) & isnotnull(dst_size_col)).select(
        "merchant_id",
        *_junction_key(col("user_id"), col(day_col)),
        col(dst_size_col).alias("n_to"),
        (least(src_size_col, dst_size_col) > DIRECT_WIDTH).alias("wide"),
    )


def _outflow(
    merchants: DataFrame, departures: DataFrame, arrivals: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score that each merchant contributes to each junction."""
    is_wide = col("wide")
    targets = arrivals.filter(~is_wide).select(
        *JUNCTION_KEY, col("merchant_id").alias("target")
    )
    direct_edges = skew_join(departures.filter(~is_wide), targets, JUNCTION_KEY).filter(
        col("merchant_id") != col("target")
    )
    # A junction creates a self-loop for a merchant present on both days. A negative edge cancels it.
    self_loops = departures.filter(is_wide).join(
        arrivals.filter(is_wide), ["merchant_id", *JUNCTION_KEY], "semi"
    )
    edges = (
        departures.filter(is_wide)
        .select("merchant_id", *JUNCTION_KEY, col("n_to").alias("weight"))
        .union(
            direct_edges.select("merchant_id", *_direct_junction_key("target"), lit(1))
        )
        .union(
            self_loops.select(
                "merchant_id", *_direct_junction_key("merchant_id"), lit(-1)
            )
        )
        .groupBy("merchant_id", *JUNCTION_KEY)
        .agg(F.sum("weight").alias("weight"))
    )
    totals = edges.groupBy("merchant_id").agg(F.sum("weight").alias("total"))
    edge_shares = skew_join(edges, totals, "merchant_id").select(
        "merchant_id",
        *JUNCTION_KEY,
        (damping * col("weight") / col("total")).alias("share"),
    )
    restart_shares = merchants.join(totals, "merchant_id", "left").select(
        "merchant_id",
        *_restart_junction_key(),
        when(isnull("total"), 1.0).otherwise(1 - damping),
    )
    return edge_shares.union(restart_shares)


def _inflow(
    merchants: DataFrame, arrivals: DataFrame, uniform_share: Column
) -> DataFrame:
    """Compute the ``share`` of its score that each junction contributes to each merchant."""
    salt = pmod(xxhash64("merchant_id"), RESTART_SALT_BUCKETS)
    return (
        arrivals.filter("wide")
        .select("merchant_id", *JUNCTION_KEY, (1 / col("n_to")).alias("share"))
        .union(
            merchants.select(
                "merchant_id", *_direct_junction_key("merchant_id"), lit(1.0)
            )
        )
        .union(
            merchants.select(
                "merchant_id", *_junction_key(salt, lit(RESTART)), uniform_share
            )
        )
    )


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, src_keys: list[str], dst_keys: list[str]
) -> DataFrame:
    weighted_sum = F.sum(col("score") * col("share"))
    return (
        skew_join(edges, scores, src_keys)
        .groupBy(*dst_keys)
        .agg(weighted_sum.alias("score"))
    )


def _replicate_restart(junction_scores: DataFrame) -> DataFrame:
    salts = sequence(lit(0), lit(RESTART_SALT_BUCKETS - 1))
    ids = when(col("junction_day") == RESTART, salts).otherwise(array("junction_id"))
    return junction_scores.withColumn("junction_id", explode(ids))


def _junction_key(junction_id: Column, day: Column) -> list[Column]:
    return [junction_id.cast("long").alias("junction_id"), day.alias("junction_day")]


def _direct_junction_key(merchant_col: str) -> list[Column]:
    return _junction_key(col(merchant_col), lit(DIRECT))


def _restart_junction_key() -> list[Column]:
    return _junction_key(lit(0), lit(RESTART))
