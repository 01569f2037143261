"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from shoptide.operators.joins import skew_join
from shoptide.sources.scratch import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for edges ``a, b``. A component's id is its minimum node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every node
    with the id of a nearby node with a low hash, then drops self-loops. The graph shrinks by a
    constant factor regardless of topology, so even a long chain takes a logarithmic number of
    iterations, each cheaper than the last.
    """
    edges = materialize(_symmetrize_edges(links))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_leaders(edges, seed=len(mappings))))
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        previous_edges = edges
        edges = materialize(_symmetrize_edges(contracted))
        release(previous_edges)

    leaders = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        leaders = _replace_with_leaders(mapping, "leader", leaders)
    leaders = materialize(leaders)
    release(edges, *mappings)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(leaders, components, "leader").drop("leader")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    non_loop_edges = links.filter(col("a") != col("b"))
    return non_loop_edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's own, whichever hashes lower.

    Looking two hops ahead gives all the leaves of a hub the same leader in a single iteration.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_neighbours = edges.groupBy("a").agg(min_by("b", hash_node("b")))
    leader = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    paths = skew_join(
        min_neighbours.toDF("node", "near"),
        min_neighbours.toDF("near", "far"),
        "near",
        "left",
    )
    return paths.select("node", leader.alias("leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    joined = skew_join(
        df, leaders.select("node", "leader").toDF(column, "next"), column, "left"
    )
    return joined.withColumn(column, coalesce("next", column)).drop("next")
