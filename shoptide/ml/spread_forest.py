"""A random forest with distributed training, storage and scoring, for any number of rows.

Deep trees grow with the training data, so no process holds a whole one. The *top tree* (``trunk``)
is split on histograms that Spark aggregates over all rows. Once a node's rows fit in a task, they
are shuffled there once and the remaining *subtree* (``limb``) is fitted locally. Subtrees are kept
in a table, and rows to be scored are routed through the top tree and shuffled to their subtrees.

Rows with the same binned feature vector, a *cell*, follow the same path through every tree. They
are aggregated before bootstrapping, since a sum of Poisson draws is itself a Poisson draw.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    expr,
    floor,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from shoptide.functions.chance import random_bucket
from shoptide.ml import splits
from shoptide.ml.examples import Examples
from shoptide.ml.splits import BINS_DTYPE, SAMPLE_DTYPE, NODE_DTYPE, N_FEATURES
from shoptide.operators.evaluation import is_positive
from shoptide.operators.joins import skew_join
from shoptide.sources.folders import exists, escape_glob
from shoptide.sources.scratch import materialize, materialized

if TYPE_CHECKING:
    from shoptide.ml.forest import ForestSettings

# Maximum cells per subtree. This many take about 50 MB during fitting.
LIMB_CELLS = 100_000
# Bootstrap samples are drawn for blocks of about this many distinct rows.
BLOCK_ROWS = 50_000
SUBTREE_SCHEMA = "limb long, nodes binary, gains array<double>"
TOP_TREE_SCHEMA = (
    "trees int, settings string, thresholds array<array<double>>, nodes binary"
)
COUNT_COLUMNS = ["negative", "positive", "cells"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class SpreadForest:
    """A fitted distributed random forest.

    ``trunk`` holds the top tree's nodes, starting with the roots of all ``trees``. ``limbs`` holds
    the subtree below each of its leaves.
    """

    trees: int
    settings: str
    thresholds: list[list[float]]
    trunk: np.ndarray
    limbs: DataFrame

    @classmethod
    def fit(cls, examples: Examples, settings: "ForestSettings") -> "SpreadForest":
        """Fit on all examples. There must be enough that no tree's bootstrap sample is empty."""
        thresholds = _compute_bin_thresholds(examples, settings.max_bins)
        with materialized(
            examples.spark, _bootstrap(examples, thresholds, settings)
        ) as cells:
            top_tree, remaining_depth = _grow_top_tree(cells, settings)
            subtrees = materialize(
                _grow_subtrees(cells, top_tree, remaining_depth, settings)
            )
        return cls(settings.trees, repr(settings), thresholds, top_tree, subtrees)

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        return exists(spark, f"{path}/trunk")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpreadForest":
        *metadata, nodes = (
            spark.read.schema(TOP_TREE_SCHEMA)
            .parquet(escape_glob(f"{path}/trunk"))
            .first()
        )
        subtrees = spark.read.schema(SUBTREE_SCHEMA).parquet(
            escape_glob(f"{path}/limbs")
        )
        return cls(*metadata, np.frombuffer(nodes, NODE_DTYPE), subtrees)

    def save(self, path: str) -> None:
        values = self.trees, self.settings, self.thresholds, self.trunk.tobytes()
        fields = zip(values, StructType.fromDDL(TOP_TREE_SCHEMA), strict=True)
        columns = (
            lit(value).cast(field.dataType).alias(field.name) for value, field in fields
        )
        self.limbs.sparkSession.range(0, 1, 1, 1).select(*columns).write.parquet(
            f"{path}/trunk"
        )
        self.limbs.write.parquet(f"{path}/limbs")

    def with_summary(self, df: DataFrame, summary: Column) -> DataFrame:
        """Add ``summary``, an expression over ``shares``: the row's leaf positive rate per tree."""
        df = df.withColumn("cell", _bin_features(self.thresholds))
        by_tree = (f"max(if(tree = {tree}, share, null))" for tree in range(self.trees))
        positive_rates = expr(f"array({', '.join(by_tree)}) AS shares")
        summaries = (
            self._reach_leaves(df, [])
            .groupBy("cell")
            .agg(positive_rates)
            .select("cell", summary)
        )
        return skew_join(df, summaries.hint("merge"), "cell", "left").drop("cell")

    def with_parts(self, df: DataFrame, names: list[str]) -> DataFrame:
        """Add the mean bias (root positive rate) and mean feature contributions as ``names``."""
        df = df.withColumn("cell", _bin_features(self.thresholds))
        means = (avg(name).alias(name) for name in names)
        contributions = self._reach_leaves(df, names).groupBy("cell").agg(*means)
        return skew_join(df, contributions.hint("merge"), "cell", "left").drop("cell")

    def importances(self) -> list[float]:
        """Return each feature's share of total information gain, or 0 if there are no splits."""
        subtree_gains = self.limbs.select(posexplode("gains").alias("feature", "gain"))
        # Sum as decimals so that the result does not depend on aggregation order.
        sums = subtree_gains.groupBy("feature").agg(
            F.sum(col("gain").cast("decimal(28, 12)"))
        )
        gains = np.array([float(gain) for _, gain in sorted(sums.collect())])
        gains += np.bincount(self.trunk["feature"], self.trunk["gain"], N_FEATURES)
        return (gains / (gains.sum() or 1)).tolist()

    def _reach_leaves(self, df: DataFrame, parts: list[str]) -> DataFrame:
        """Return ``cell, tree, share`` for each distinct cell and tree.

        If non-empty, ``parts`` names additional columns for the bias and feature contributions.
        """
        top_tree = self.trunk
        n_trees = self.trees
        names = ["share", *parts]

        def route_to_subtrees(batches: Batches) -> Batches:
            for batch in batches:
                bins = splits.unpack_rows(batch["cell"], BINS_DTYPE)
                for tree in range(n_trees):
                    id_columns = [
                        splits.route_to_leaves(top_tree, bins, tree),
                        np.full(len(bins), tree),
                    ]
                    yield pa.record_batch(
                        [*id_columns, splits.pack_rows(bins)], ["limb", "tree", "cell"]
                    )

        def score_cells(nodes: np.ndarray, cells: pa.RecordBatch) -> pa.RecordBatch:
            bins = splits.unpack_rows(cells["cell"], BINS_DTYPE)
            tree = cells["tree"].to_numpy()
            contributions = np.zeros(bins.shape) if parts else None
            outputs = [
                nodes["share"][splits.route_to_leaves(nodes, bins, 0, contributions)]
            ]
            if parts:
                splits.route_to_leaves(top_tree, bins, tree, contributions)
                outputs += [top_tree["share"][tree], *contributions.T]
            return pa.record_batch(
                [splits.pack_rows(bins), tree, *outputs], ["cell", "tree", *names]
            )

        def score_partition(batches: Batches) -> Batches:
            for batch in batches:
                for start, end in zip(
                    *splits.runs(batch["limb"].to_numpy()), strict=True
                ):
                    group = batch[start:end]
                    if group["nodes"][0].is_valid:
                        nodes = splits.unpack_rows(group["nodes"][:1], NODE_DTYPE)
                        group = group[1:]
                    if len(group):
                        yield score_cells(nodes, group)

        cells = df.select("cell").distinct()
        # Sort each subtree ahead of its cells, so any number of cells can be scored as a stream.
        return (
            cells.mapInArrow(route_to_subtrees, "limb long, tree long, cell binary")
            .unionByName(self.limbs.select("limb", "nodes"), allowMissingColumns=True)
            .repartition("limb")
            .sortWithinPartitions(2 * col("limb") + col("nodes").isNull().cast("long"))
            .mapInArrow(
                score_partition,
                f"cell binary, tree long, {' double, '.join(names)} double",
            )
        )


def _compute_bin_thresholds(examples: Examples, max_bins: int) -> list[list[float]]:
    """Return each feature's midpoints: all if they fit ``max_bins``, else those at exact quantiles.

    Quantiles that coincide on a frequent value shift to the following values, as in MLlib.
    """
    if not 2 <= max_bins <= 2**16:
        raise ValueError("max_bins must be from 2 to 65,536.")
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    rank = col("rank")
    quantile_idx = floor(
        F.sum("copies").over(ordered_window) / examples.n_rows * max_bins
    )
    bin_idx = rank + least(lit(0), F.min(col("due") - rank).over(ordered_window))
    midpoint = (col("value") + lead("value").over(ordered_window)) / 2
    thresholds = (
        examples.table.select(
            posexplode("features").alias("feature", "value"), "copies"
        )
        .groupBy("feature", "value")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "rank": row_number().over(ordered_window),
                "due": quantile_idx,
                "midpoint": midpoint,
            }
        )
        .withColumn(
            "placed",
            when(count("*").over(feature_window) <= max_bins, rank).otherwise(bin_idx),
        )
        .filter(col("midpoint").isNotNull() & col("placed").between(1, max_bins - 1))
        .groupBy("feature", "placed")
        .agg(F.min("midpoint"))
        .collect()
    )
    return [
        sorted(value for feature, _, value in thresholds if feature == i)
        for i in range(N_FEATURES)
    ]


def _bin_features(thresholds: list[list[float]]) -> Column:
    """Bin the ``features`` column and pack each row's bin indices into one binary value."""

    def encode_bins(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(-1, N_FEATURES)
        bin_idx = np.column_stack(list(map(np.searchsorted, thresholds, values.T)))
        return splits.pack_rows(bin_idx.astype(BINS_DTYPE.base))

    return arrow_udf(encode_bins, "binary")("features")


def _bootstrap(
    examples: Examples, thresholds: list[list[float]], settings: "ForestSettings"
) -> DataFrame:
    """Return each ``cell`` with ``draws``, its negative and positive bootstrap weights per tree.

    Block assignment and ordering depend only on the data, so a seed is reproducible on any cluster.
    """
    n_trees = settings.trees
    seed = settings.seed % 2**64

    def sample_block(block: pa.Table) -> pa.Table:
        cells = block.group_by("cell").aggregate(
            [("negative", "sum"), ("positive", "sum")]
        )
        cells = cells.sort_by("cell")
        counts = np.column_stack(
            [cells["negative_sum"], cells["positive_sum"]] * n_trees
        )
        weights = np.random.default_rng([seed, 0, block["block"][0].as_py()]).poisson(
            counts
        )
        weight_lists = pa.FixedSizeListArray.from_arrays(weights.ravel(), 2 * n_trees)
        return pa.table(
            {"cell": cells["cell"], "draws": weight_lists.cast(pa.list_(pa.int64()))}
        )

    n_blocks = math.ceil(examples.table.count() / BLOCK_ROWS)
    return (
        examples.table.select(
            _bin_features(thresholds).alias("cell"),
            when(is_positive(), 0).otherwise(col("copies")).alias("negative"),
            when(is_positive(), col("copies")).otherwise(0).alias("positive"),
        )
        .withColumn("block", random_bucket(["cell"], n_blocks, settings.seed))
        .repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(sample_block, "cell binary, draws array<long>")
    )


def _map_samples(
    cells: DataFrame,
    top_tree: np.ndarray,
    func: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Per batch and tree, call ``func`` with sampled cells' top-tree leaf IDs, bins and weights."""

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            bins = splits.unpack_rows(batch["cell"], BINS_DTYPE)
            by_tree = (
                batch["draws"]
                .flatten()
                .to_numpy()
                .reshape(len(bins), -1, 2)
                .swapaxes(0, 1)
            )
            for tree, weights in enumerate(by_tree):
                sampled_idx = np.flatnonzero(weights[:, 0] + weights[:, 1])
                sampled_bins = bins.take(sampled_idx, axis=0)
                yield func(
                    splits.route_to_leaves(top_tree, sampled_bins, tree),
                    sampled_bins,
                    weights.take(sampled_idx, axis=0),
                )

    return cells.mapInArrow(map_batches, schema)


def _grow_top_tree(
    cells: DataFrame, settings: "ForestSettings"
) -> tuple[np.ndarray, np.ndarray]:
    """Split all nodes that have too many cells for a task, one level per pass over the cells.

    Returns the nodes and the remaining depth allowed below each leaf.
    """
    rng = np.random.default_rng([settings.seed % 2**64, 1])
    top_tree = np.zeros(settings.trees, NODE_DTYPE)
    frontier = np.arange(settings.trees)
    remaining_depth = np.full(settings.trees, settings.max_depth)
    while len(frontier):
        candidates = splits.sample_candidate_features(
            rng, len(frontier), settings.max_features
        )
        keys, sums = _aggregate_histogram(
            cells, top_tree, frontier, candidates, settings.max_bins
        )
        if len(top_tree) == settings.trees:
            starts, _ = splits.runs(keys // (candidates.shape[1] * settings.max_bins))
            top_tree = splits.leaves(np.add.reduceat(sums, starts))
        if not settings.max_depth:
            break
        next_remaining = remaining_depth[frontier[0]] - 1
        top_tree, counts = splits.split(
            top_tree, frontier, candidates, keys, sums, settings.max_bins
        )
        remaining_depth[frontier] = 0
        child_remaining = np.where(counts.all(axis=1), next_remaining, 0)
        frontier = len(remaining_depth) + np.flatnonzero(
            (child_remaining > 0) & (counts[:, 2] > LIMB_CELLS)
        )
        remaining_depth = np.concatenate([remaining_depth, child_remaining])
    return top_tree, remaining_depth


def _aggregate_histogram(
    cells: DataFrame,
    top_tree: np.ndarray,
    frontier: np.ndarray,
    candidates: np.ndarray,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate :func:`splits.build_histogram` results for ``COUNT_COLUMNS`` over all cells."""

    def build_partial_histogram(
        node_ids: np.ndarray, bins: np.ndarray, weights: np.ndarray
    ) -> pa.RecordBatch:
        row_idx, node_idx = splits.find_rows_at_nodes(frontier, node_ids, len(top_tree))
        counts = np.column_stack([weights[row_idx], np.ones_like(row_idx)])
        keys, sums = splits.build_histogram(
            node_idx, bins[row_idx], counts, candidates, n_bins
        )
        return pa.record_batch([keys, *sums.T], ["key", *COUNT_COLUMNS])

    histograms = _map_samples(
        cells,
        top_tree,
        build_partial_histogram,
        f"key long, {' long, '.join(COUNT_COLUMNS)} long",
    )
    keys, *sums = (
        histograms.groupBy("key").sum(*COUNT_COLUMNS).toArrow().sort_by("key").columns
    )
    return keys.to_numpy(), np.column_stack(sums)


def _grow_subtrees(
    cells: DataFrame,
    top_tree: np.ndarray,
    remaining_depth: np.ndarray,
    settings: "ForestSettings",
) -> DataFrame:
    """Fit the subtree below each leaf of the top tree."""
    max_features = settings.max_features
    n_bins = settings.max_bins
    seed = settings.seed % 2**64

    def group_by_subtree(
        node_ids: np.ndarray, bins: np.ndarray, weights: np.ndarray
    ) -> pa.RecordBatch:
        order = node_ids.argsort()
        samples = np.empty(len(node_ids), SAMPLE_DTYPE)
        node_ids, samples["bins"], samples["draws"] = (
            node_ids[order],
            bins[order],
            weights[order],
        )
        (starts, ends), chunks = splits.runs(node_ids), []
        for start, end in zip(starts, ends, strict=True):
            chunk = samples[start:end]
            # A terminal leaf can have any number of cells and only needs totals, so pre-aggregate.
            if not remaining_depth[node_ids[start]]:
                chunk = np.array([(0, chunk["draws"].sum(axis=0))], SAMPLE_DTYPE)
            chunks.append(chunk.tobytes())
        return pa.record_batch(
            [node_ids[starts], pa.array(chunks, pa.binary())], ["limb", "rows"]
        )

    def fit_subtree(chunks: pa.Table) -> pa.Table:
        subtree_id = chunks["limb"][0].as_py()
        samples = splits.unpack_rows(chunks["rows"], SAMPLE_DTYPE)
        rng = np.random.default_rng([seed, 2, subtree_id])
        nodes = splits.grow_subtree(
            samples, remaining_depth[subtree_id], max_features, n_bins, rng
        )
        gains = np.bincount(nodes["feature"], nodes["gain"], N_FEATURES)
        return pa.table(
            {"limb": [subtree_id], "nodes": [nodes.tobytes()], "gains": [gains]}
        )

    subtree_samples = _map_samples(
        cells, top_tree, group_by_subtree, "limb long, rows binary"
    )
    return subtree_samples.groupBy("limb").applyInArrow(fit_subtree, SUBTREE_SCHEMA)
