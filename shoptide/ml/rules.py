"""Interpretable repeat-buyer rules from a single decision tree with exact entropy splits.

MLlib's trees consider a fixed number of thresholds, which loses resolution on long-tailed counts.
Here each level is one aggregation into exact histograms, and only each node's best split is
collected to the driver. A count feature's cardinality is at most about the square root of the log's
size, so the cumulative sum windows stay small.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lead,
    lit,
    log2,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from shoptide.ml.examples import Examples
from shoptide.operators.evaluation import class_counts
from shoptide.sources.folders import require_absent
from shoptide.sources.schemas import DOUBLE, FEATURES, INT, LONG, TEXT, schema_of
from shoptide.sources.sinks import write_lines
from shoptide.sources.tables import small_table

NODES_SCHEMA = schema_of(
    node_id=LONG,
    depth=INT,
    n_rows=LONG,
    n_positive=LONG,
    conditions=TEXT,
    feature=TEXT,
    threshold=DOUBLE,
    gain=DOUBLE,
)
MAX_DEPTH = 5
# The minimum information gain for a split and the tolerance for ties, both in bits.
MIN_GAIN, TIED_GAIN = 1e-9, 1e-12


@dataclass
class _Node:
    node_id: int
    depth: int
    n_rows: int
    n_positive: int
    conditions: str | None = None
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None

    def split(self, best_split: Row) -> list["_Node"]:
        """Record the split on this node and return its two children."""
        self.feature = FEATURES.names[best_split.place]
        self.threshold, self.gain = best_split.threshold, best_split.gain
        prefix = (
            f"{self.conditions} and {self.feature}" if self.conditions else self.feature
        )
        left = best_split.n_left, best_split.positive_left
        right = (
            self.n_rows - best_split.n_left,
            self.n_positive - best_split.positive_left,
        )
        return [
            _Node(
                2 * self.node_id,
                self.depth + 1,
                *left,
                f"{prefix} <= {best_split.threshold}",
            ),
            _Node(
                2 * self.node_id + 1,
                self.depth + 1,
                *right,
                f"{prefix} > {best_split.threshold}",
            ),
        ]


def fit_rule_tree(examples: Examples, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Fit a tree and return one row per node with its path ``conditions``, or none for empty input.

    The root is node 1, and node k has the children 2k, for values up to its ``threshold``, and
    2k + 1. Leaves have a null ``feature``. Ties are broken by feature order, then lowest threshold.
    """
    level = (
        [_Node(1, 0, examples.n_rows, examples.n_positive)] if examples.n_rows else []
    )
    nodes, df = list(level), examples.table.withColumn("node", lit(1).cast("long"))
    while level and level[0].depth < max_depth:
        splits = {split.node: split for split in _find_best_splits(df).collect()}
        parents = [node for node in level if node.node_id in splits]
        level = [
            child for node in parents for child in node.split(splits[node.node_id])
        ]
        nodes += level
        df = df.withColumn("node", _child_node_id(list(splits.values()))).filter(
            "node IS NOT NULL"
        )
    return small_table(examples.spark, map(astuple, nodes), NODES_SCHEMA)


def write_rules(
    examples: Examples, output: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Write one rule per :func:`fit_rule_tree` leaf by descending repeat rate; return the nodes."""
    require_absent(examples.spark, output)
    nodes = fit_rule_tree(examples, max_depth)
    repeat_rate = col("n_positive") / col("n_rows")
    conditions = coalesce("conditions", lit("anything"))
    line = format_string(
        "if %s: %d rows, repeat rate %.4f", conditions, "n_rows", repeat_rate
    )
    leaves = nodes.filter(isnull("feature")).coalesce(1)
    write_lines(leaves, line, [repeat_rate.desc(), "node_id"], output)
    return nodes.drop("conditions")


def _find_best_splits(df: DataFrame) -> DataFrame:
    feature_values = df.select("*", posexplode("features").alias("place", "value"))
    histogram = class_counts(
        feature_values, ["node", "place"], col("value"), weight="copies"
    )
    feature_window = Window.partitionBy("node", "place")
    ordered_window = feature_window.orderBy("score")
    row_count = F.sum(col("n_positive") + col("n_negative"))
    positive_count = F.sum("n_positive")
    candidates = histogram.withColumns(
        {
            "threshold": (col("score") + lead("score").over(ordered_window)) / 2,
            "n": row_count.over(feature_window),
            "positive": positive_count.over(feature_window),
            "n_left": row_count.over(ordered_window),
            "positive_left": positive_count.over(ordered_window),
        }
    ).filter("threshold IS NOT NULL")
    n, pos, n_left, pos_left = map(col, ("n", "positive", "n_left", "positive_left"))
    gain = (
        _weighted_entropy(n, pos)
        - _weighted_entropy(n_left, pos_left)
        - _weighted_entropy(n - n_left, pos - pos_left)
    ) / n
    max_gain = col("highest")
    best_split = F.min(struct("place", "threshold", "gain", "n_left", "positive_left"))
    return (
        candidates.withColumn("gain", gain)
        .withColumn("highest", F.max("gain").over(Window.partitionBy("node")))
        .filter((max_gain > MIN_GAIN) & (col("gain") >= max_gain - TIED_GAIN))
        .groupBy("node")
        .agg(best_split.alias("best"))
        .select("node", "best.*")
    )


def _weighted_entropy(n_rows: Column, n_positive: Column) -> Column:
    """Return the class entropy multiplied by the row count."""
    pos_term, neg_term = (
        zeroifnull(n * log2(n / n_rows)) for n in (n_positive, n_rows - n_positive)
    )
    return -(pos_term + neg_term)


def _child_node_id(splits: list[Row]) -> Column:
    """Return the ID of the child node a row is routed to, or null if the row is at a leaf."""
    child_id = when(lit(False), col("node"))
    for split in splits:
        goes_right = (col("features")[split.place] > split.threshold).cast("long")
        child_id = child_id.when(col("node") == split.node, 2 * split.node + goes_right)
    return child_id
