"""Entropy-based tree splits on batches of binned rows that fit in a single task's memory."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shoptide.sources.schemas import FEATURES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_FEATURES = len(FEATURES)
BINS_DTYPE = np.dtype(("<u2", N_FEATURES))
# A binned feature vector with its negative and positive counts in one tree's bootstrap sample.
SAMPLE_DTYPE = np.dtype([("bins", BINS_DTYPE), ("draws", "<i8", 2)])
# Bins up to ``cut`` go to node ``left``, the rest to ``left + 1``. Leaves have ``left == 0``.
NODE_DTYPE = np.dtype(
    [
        ("feature", "u1"),
        ("cut", "<u2"),
        ("left", "<i4"),
        ("share", "<f8"),
        ("gain", "<f8"),
    ]
)
# A gain per row below this is floating-point noise.
EPSILON = 1e-12


def pack_rows(rows: np.ndarray) -> pa.Array:
    """Serialise each row of a matrix to one binary value."""
    data = pa.py_buffer(np.ascontiguousarray(rows))
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(row_type, len(rows), [None, data]).cast(pa.binary())


def unpack_rows(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialise a binary column into an array of ``dtype`` records."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), dtype)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of equal keys. Keys must be non-negative."""
    boundaries = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    return boundaries[:-1], boundaries[1:]


def leaves(counts: np.ndarray) -> np.ndarray:
    """Create a leaf node for each pair of negative and positive counts."""
    nodes = np.zeros(len(counts), NODE_DTYPE)
    nodes["share"] = counts[:, 1] / (counts[:, 0] + counts[:, 1])
    return nodes


def sample_candidate_features(
    rng: np.random.Generator, n_nodes: int, max_features: int
) -> np.ndarray:
    """Sample ``max_features`` features per node without replacement."""
    return rng.random((n_nodes, N_FEATURES)).argsort(axis=1)[:, :max_features]


def build_histogram(
    node_idx: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
    candidates: np.ndarray,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``counts`` by observed (node, candidate feature, bin); return sorted keys and sums."""
    n_candidates = candidates.shape[1]
    candidate_bins = np.take_along_axis(bins, candidates[node_idx], axis=1)
    keys = (
        (node_idx[:, None] * n_candidates + np.arange(n_candidates)) * n_bins
        + candidate_bins
    ).ravel()
    if candidates.size * n_bins <= 8 * len(keys):
        unique_keys = indices = np.flatnonzero(np.bincount(keys))
    else:
        (unique_keys, keys), indices = np.unique(keys, return_inverse=True), slice(None)
    sums = [
        np.bincount(keys, column.repeat(n_candidates))[indices] for column in counts.T
    ]
    return unique_keys, np.column_stack(sums).astype(np.int64)


def split(
    nodes: np.ndarray,
    frontier: np.ndarray,
    candidates: np.ndarray,
    keys: np.ndarray,
    sums: np.ndarray,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Split each ``frontier`` node at its best :func:`build_histogram` bin, if gain is positive.

    Returns the nodes with the new leaves appended, and the counts of those leaves.
    """
    starts, ends = runs(keys // n_bins)
    left_counts = sums.cumsum(axis=0)
    left_counts -= (left_counts[starts] - sums[starts]).repeat(ends - starts, axis=0)
    totals = left_counts[ends - 1]
    right_counts = totals.repeat(ends - starts, axis=0) - left_counts
    gain = (
        _entropy(totals).repeat(ends - starts)
        - _entropy(left_counts)
        - _entropy(right_counts)
    )

    node_idx = keys // (n_bins * candidates.shape[1])
    starts, ends = runs(node_idx)
    max_gain_idx = np.flatnonzero(
        gain == np.maximum.reduceat(gain, starts).repeat(ends - starts)
    )
    best = max_gain_idx[runs(node_idx[max_gain_idx])[0]]
    best = best[
        gain[best]
        > EPSILON * (left_counts[best, :2] + right_counts[best, :2]).sum(axis=1)
    ]

    counts = np.stack([left_counts[best], right_counts[best]], axis=1).reshape(
        -1, sums.shape[1]
    )
    updated_nodes = np.concatenate([nodes, leaves(counts)])
    parents = frontier[node_idx[best]]
    updated_nodes["feature"][parents] = candidates.ravel()[keys[best] // n_bins]
    updated_nodes["cut"][parents] = keys[best] % n_bins
    updated_nodes["left"][parents] = len(nodes) + 2 * np.arange(len(best))
    updated_nodes["gain"][parents] = gain[best]
    return updated_nodes, counts


def grow_subtree(
    samples: np.ndarray,
    max_depth: int,
    max_features: int,
    n_bins: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a subtree of at most ``max_depth`` on ``SAMPLE_DTYPE`` records and return its nodes."""
    bins, weights = samples["bins"], samples["draws"]
    counts = weights.sum(axis=0, keepdims=True)
    nodes = leaves(counts)
    node_ids = np.zeros(len(samples), np.int64)
    for _ in range(max_depth):
        frontier = len(nodes) - len(counts) + np.flatnonzero(counts.all(axis=1))
        if not len(frontier):
            break
        row_idx, node_idx = find_rows_at_nodes(frontier, node_ids, len(nodes))
        node_ids = node_ids[row_idx]
        bins = bins.take(row_idx, axis=0)
        weights = weights.take(row_idx, axis=0)
        candidates = sample_candidate_features(rng, len(frontier), max_features)
        keys, sums = build_histogram(node_idx, bins, weights, candidates, n_bins)
        nodes, counts = split(nodes, frontier, candidates, keys, sums, n_bins)
        node_ids = route_to_leaves(nodes, bins, node_ids)
    return nodes


def find_rows_at_nodes(
    target_ids: np.ndarray, node_ids: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows at a target node, and that node's position in ``target_ids``."""
    positions = np.full(n_nodes, -1)
    positions[target_ids] = np.arange(len(target_ids))
    row_idx = np.flatnonzero(positions[node_ids] >= 0)
    return row_idx, positions[node_ids[row_idx]]


def route_to_leaves(
    nodes: np.ndarray,
    bins: np.ndarray,
    start: np.ndarray | int,
    contributions: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's leaf ID.

    If given, ``contributions`` is updated in place: for each row and feature, it accumulates the
    changes in positive rate along the decision path.
    """
    feature, cut, left, positive_rate = (
        nodes[name] for name in ("feature", "cut", "left", "share")
    )
    node_ids = np.zeros(len(bins), np.int64) + start
    active_rows = np.flatnonzero(left[node_ids])
    while len(active_rows):
        parents = node_ids[active_rows]
        node_ids[active_rows] = children = left[parents] + (
            bins[active_rows, feature[parents]] > cut[parents]
        )
        if contributions is not None:
            contributions[active_rows, feature[parents]] += (
                positive_rate[children] - positive_rate[parents]
            )
        active_rows = active_rows[left[children] > 0]
    return node_ids


def _entropy(counts: np.ndarray) -> np.ndarray:
    """Return the class entropy in bits, multiplied by the row count."""
    sizes = counts[:, 0] + counts[:, 1], counts[:, 0], counts[:, 1]
    total, negative, positive = (n * np.log2(np.maximum(n, 1)) for n in sizes)
    return total - (negative + positive)
