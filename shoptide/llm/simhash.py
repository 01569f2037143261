"""Near-duplicate detection with SimHash, using per-segment bit counts as the join key.

Counting the set bits of each segment maps a fingerprint to a point on an integer grid. Flipping one
bit moves the point by one step, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Two points are within ``d`` steps if and only if
some cell is within ``ceil(d / 2)`` of one and ``floor(d / 2)`` of the other. Each point is exploded
into its neighbouring cells, a join on the cell generates candidate pairs, and the candidates are
filtered by exact Hamming distance.

Identical fingerprints collapse to one point and near-duplicates spread over many cells, so neither
skews the join.
"""

import operator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    signum,
    struct,
    udf,
)
from xxhash import xxh64_intdigest

from shoptide.llm.documents import (
    DOC_KEY,
    select_unique_docs,
    key_columns,
    eager_shuffle_cleanup,
    bytes_or_empty,
)
from shoptide.operators.graph import connected_components
from shoptide.operators.joins import skew_join
from shoptide.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
# With 32 segments, about 1 in 10**11 pairs of unrelated fingerprints is within two steps. With 16,
# each fingerprint expands to fewer cells, but that false positive rate is about 1 in 10**6.
NUM_SEGMENTS = 32


def simhash(text: Column, shingle: int = 3) -> Column:
    """Compute the SimHash fingerprint of UTF-8 bytes as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in
    over half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with
    fewer than ``shingle`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    return udf(partial(_compute_fingerprint, shingle=shingle), "long", useArrow=True)(
        text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row, including duplicates.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the lowest ``doc_id`` in the connected component, and is null only if all its ids are null. Null
    and empty texts have fingerprint 0 and are matched like any other. Long texts are not truncated,
    other columns are ignored, and empty input gives an empty result.
    """
    fingerprints, groups = _cluster_fingerprints(
        docs, shingle, max_distance, num_segments
    )
    return skew_join(fingerprints, groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each near-duplicate group."""
    _, groups = _cluster_fingerprints(docs, shingle, max_distance, num_segments)
    first_docs = groups.filter(col("fingerprint") == col("component")).select("first.*")
    return select_unique_docs(docs, first_docs.select(*DOC_KEY))


def find_near_duplicate_pairs(
    points: DataFrame, max_distance: int = 2, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return distinct ``fingerprint`` pairs ``a < b`` within Hamming distance ``max_distance``."""
    if num_segments not in (1, 2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be a power of two up to 32, and max_distance at least 0."
        )
    width = FINGERPRINT_BITS // num_segments
    bit_counts = (
        bit_count(
            shiftleft(
                shiftrightunsigned("fingerprint", axis * width),
                FINGERPRINT_BITS - width,
            )
        )
        for axis in range(num_segments)
    )
    # Encode each cell as one integer whose digits in base (width + 1) are its coordinates.
    digits = (
        count.cast("long") * (width + 1) ** axis
        for axis, count in enumerate(bit_counts)
    )
    cells = points.select("fingerprint", reduce(operator.add, digits).alias("cell"))
    left = _expand_neighbour_cells(cells, (max_distance + 1) // 2, num_segments).toDF(
        "a", "cell"
    )
    right = _expand_neighbour_cells(cells, max_distance // 2, num_segments).toDF(
        "b", "cell"
    )
    a, b = col("a"), col("b")
    is_match = (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    # Force a sort-merge join. Spark's size estimate ignores that each point explodes into dozens
    # of cells, so it would otherwise collect and broadcast a gigabyte of them.
    return (
        skew_join(left, right.hint("merge"), "cell")
        .filter(is_match)
        .select(a, b)
        .distinct()
    )


def _expand_neighbour_cells(
    points: DataFrame, radius: int, num_segments: int
) -> DataFrame:
    """Explode each point into the cells within ``radius`` steps.

    Each cell appears once, because a path visits the axes in order and never reverses direction.
    """
    base = FINGERPRINT_BITS // num_segments + 1
    steps = [
        0,
        *(sign * base**axis for axis in range(num_segments) for sign in (-1, 1)),
    ]
    step, last_step = col("step"), col("last")
    coordinate = expr("cell div greatest(abs(step), 1)") % base + signum(step)
    paths = points.withColumn("last", lit(0))
    for _ in range(radius):
        paths = (
            paths.withColumn("step", explode(lit(steps)))
            .filter(
                ((step == last_step) | (F.abs(step) > F.abs(last_step)))
                & coordinate.between(0, base - 1)
            )
            .select(
                "fingerprint", (col("cell") + step).alias("cell"), step.alias("last")
            )
        )
    return paths.drop("last")


def _cluster_fingerprints(
    docs: DataFrame, shingle: int, max_distance: int, num_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints, and each fingerprint's ``component`` with its ``first`` document."""
    with eager_shuffle_cleanup(docs.sparkSession):
        fingerprint = simhash(bytes_or_empty(), shingle).alias("fingerprint")
        fingerprints = materialize(docs.select(*key_columns(), "doc_id", fingerprint))
        sort_key = struct(col("doc_id").isNull().alias("has_no_id"), *DOC_KEY, "doc_id")
        points = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        components = connected_components(
            find_near_duplicate_pairs(points, max_distance, num_segments)
        )
        members = materialize(
            points.join(components, col("fingerprint") == col("node"), "left").select(
                "fingerprint",
                "first",
                coalesce("component", "fingerprint").alias("component"),
            )
        )
    first_docs = members.groupBy("component").agg(F.min("first").alias("first"))
    return fingerprints, skew_join(
        members.drop("first"), first_docs, "component", "left"
    )


def _compute_fingerprint(text: bytes, shingle: int) -> int:
    words = bytes(text).lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
