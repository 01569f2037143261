"""Benchmark contamination detection with spaced seeds (Ma, Tromp and Li, 2002).

A *seed* is the hash of a window of words under a fixed mask that ignores some positions. To allow
``k`` substitutions, positions are assigned round-robin to ``k + 2`` classes, with one mask per pair
of classes. Substitutions affect at most ``k`` classes, so one mask always matches and there are no
false negatives. Benchmark and document windows are joined on their seeds, and each candidate pair
is verified by comparing the full windows.

A Bloom filter of the benchmark's seeds keeps nearly all clean text out of the shuffle. Its size is
capped; a saturated filter passes more false positives but does not change the result.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from shoptide.llm.arrays import to_list_array, rebatch_by_bytes, mix64, hash_tokens
from shoptide.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    key_columns,
    merge_spans,
    total_span_length,
    text_or_empty,
    without,
)
from shoptide.operators.joins import skew_join
from shoptide.sources.scratch import materialize, materialize_result

TOKEN_PATTERN = re.compile(r"\w+")
WINDOW_SCHEMA = "start long, words array<long>, seeds array<long>"
FILTER_BITS_PER_SEED = 64
# 32 MB.
MAX_FILTER_BITS = 2**28
# Each seed sets one Bloom filter bit per shift, indexed by the right-shifted seed.
FILTER_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class OverlapSettings:
    """A match is ``window`` consecutive words of an item with up to ``substitutions`` mismatches.

    Shorter items are matched in full, with proportionally fewer substitutions. Items with fewer
    than ``min_words`` words are skipped as common phrases. Case and punctuation are ignored.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            2 <= self.min_words <= self.window
            and 0 <= 2 * self.substitutions < self.window
        ):
            raise ValueError(
                "Need 2 <= min_words <= window, and under half of it substituted."
            )

    def allowed(self, length: int) -> int:
        return self.substitutions * length // self.window


DEFAULT_OVERLAP = OverlapSettings()


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = DEFAULT_OVERLAP
) -> DataFrame:
    """Add ``contaminated``, ``spans`` (word ranges), ``n_words_matched`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Each matching window is attributed to its closest
    item, with ties broken by lowest id, and ``item_ids`` is the sorted list of those ids. An item
    with a null id still flags the document.

    Null and empty texts never match on either side, and long texts are not truncated. An empty
    benchmark flags nothing, and empty ``docs`` returns no rows. See :mod:`shoptide.llm.documents`
    for how duplicate rows and extra columns are handled.
    """
    results = materialize_result(
        docs.sparkSession, partial(_find_contamination, docs, benchmark, overlap)
    )
    spans = coalesce("spans", array())
    return join_on_doc_key(docs, results).withColumns(
        {
            "contaminated": col("spans").isNotNull(),
            "spans": spans,
            "n_words_matched": total_span_length(spans),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = DEFAULT_OVERLAP
) -> DataFrame:
    """Return the rows that :func:`mark_contamination` would not flag, unchanged."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _find_matching_windows(docs, benchmark, overlap).select(*DOC_KEY).distinct()
        )

    return without(docs, materialize_result(docs.sparkSession, find_contaminated_keys))


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Return ``DOC_KEY, spans, item_ids`` for each document with a matching window."""
    matches = materialize(_find_matching_windows(docs, benchmark, overlap))
    matched_items = matches.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return merge_spans(matches).join(matched_items, DOC_KEY)


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Return ``DOC_KEY, start, end, item_id``. Both sides are deduplicated before comparison."""
    benchmark_seeds = materialize(
        benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(
            partial(_emit_benchmark_windows, overlap=overlap),
            f"item_id long, {WINDOW_SCHEMA}",
        )
        .groupBy(col("words").alias("item_words"), "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "item_words", explode("seeds").alias("seed"))
    )
    n_seeds, lengths = benchmark_seeds.agg(
        count("*"), collect_set(F.size("item_words"))
    ).first()
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds, n_seeds)
    )
    candidates = materialize(
        docs.select(*key_columns(), text_or_empty().alias("text")).mapInArrow(
            partial(
                _emit_candidate_windows,
                overlap=overlap,
                lengths=lengths,
                seed_filter=seed_filter,
            ),
            f"id_key long, text_key long, {WINDOW_SCHEMA}",
        )
    )
    distinct_windows = candidates.select("words", "seeds").distinct()
    doc_seeds = distinct_windows.select("words", explode("seeds").alias("seed"))
    mismatches = zip_with("words", "item_words", lambda a, b: a != b)
    n_mismatches = F.size(F.filter(mismatches, lambda is_mismatch: is_mismatch))
    sort_key = struct(n_mismatches.alias("misses"), col("item_id").isNull(), "item_id")
    verified = (
        _join_candidates(doc_seeds, benchmark_seeds, overlap)
        .filter(
            n_mismatches * overlap.window <= overlap.substitutions * F.size("words")
        )
        .groupBy("words")
        .agg(F.min(sort_key)["item_id"].alias("item_id"))
    )
    end = col("start") + F.size("words")
    return skew_join(candidates, verified, "words").select(
        *DOC_KEY, "start", end.alias("end"), "item_id"
    )


def _join_candidates(
    doc_seeds: DataFrame, benchmark_seeds: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Join document windows to benchmark windows on ``seed``.

    Templated items share a seed, creating a hot key where each candidate would join to all of them.
    Such windows are rekeyed with finer masks that ignore at most the allowed number of
    substitutions. All windows sharing a finer seed match, so only the lowest item id is kept.
    """
    mask_sizes = range(overlap.substitutions + 1)
    n_masks = sum(math.comb(overlap.window, size) for size in mask_sizes)
    hot_seeds = (
        benchmark_seeds.groupBy("seed")
        .count()
        .filter(col("count") > n_masks)
        .select("seed")
    )
    if hot_seeds.isEmpty():
        return skew_join(doc_seeds, benchmark_seeds, "seed")
    masks = [
        list(mask)
        for size in mask_sizes
        for mask in combinations(range(overlap.window), size)
    ]

    def refine_hot_seeds(windows: DataFrame, words_column: str) -> DataFrame:
        unmasked_words = F.filter(
            words_column, lambda _, position: ~array_contains("ignored", position)
        )
        hot_windows = (
            skew_join(windows, hot_seeds, "seed", "left_semi").drop("seed").distinct()
        )
        masked = hot_windows.withColumn("ignored", explode(lit(masks)))
        return masked.select(
            *hot_windows.columns, xxhash64("ignored", unmasked_words).alias("seed")
        )

    min_item = F.min(struct(col("item_id").isNull(), "item_id", "item_words")).alias(
        "lowest"
    )
    representatives = (
        refine_hot_seeds(benchmark_seeds, "item_words").groupBy("seed").agg(min_item)
    )
    fine_pairs = skew_join(
        refine_hot_seeds(doc_seeds, "words"), representatives, "seed"
    )
    coarse_pairs = skew_join(
        doc_seeds, skew_join(benchmark_seeds, hot_seeds, "seed", "left_anti"), "seed"
    )
    return coarse_pairs.unionByName(
        fine_pairs.select("seed", "words", "lowest.item_id", "lowest.item_words")
    )


def _build_bloom_filter(benchmark_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build the filter's bitset. Executors aggregate it, so no 64-bit word is collected twice."""
    n_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_SEED << n_seeds.bit_length())
    bit_positions = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in FILTER_SHIFTS
    ]
    nonzero_cells = (
        benchmark_seeds.select(explode(array(*bit_positions)).alias("place"))
        .groupBy(shiftright("place", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint64)


def _emit_benchmark_windows(
    batches: Iterator[pa.RecordBatch], overlap: OverlapSettings
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        words = _Words.of(batch)
        lengths = np.minimum(words.counts, overlap.window)
        for length in set(lengths[lengths >= overlap.min_words].tolist()):
            seeds = words.seeds(length, overlap.allowed(length))
            starts = np.flatnonzero(np.repeat(lengths == length, words.counts))
            yield words.windows(starts, length, seeds)


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch],
    overlap: OverlapSettings,
    lengths: Sequence[int],
    seed_filter: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows with at least one seed that passes the Bloom filter."""
    bitset = seed_filter.value
    for batch in rebatch_by_bytes(batches, "text"):
        words = _Words.of(batch)
        for length in lengths:
            seeds = words.seeds(length, overlap.allowed(length))
            hit_indices = np.arange(seeds.size)
            for shift in FILTER_SHIFTS:
                bit_positions = (seeds.ravel()[hit_indices] >> shift) & (
                    64 * len(bitset) - 1
                )
                hit_indices = hit_indices[
                    (bitset[bit_positions >> 6] >> (bit_positions & 63)) & 1 == 1
                ]
            if len(hit_indices):
                yield words.windows(
                    np.unique(hit_indices % seeds.shape[1]), length, seeds
                )


@dataclass(frozen=True)
class _Words:
    """A tokenized batch: its non-text columns, concatenated word hashes and per-row word counts."""

    rows: pa.RecordBatch
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Words":
        hashes_by_row = [
            hash_tokens(TOKEN_PATTERN.findall(text.casefold()))
            for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(row_hashes) for row_hashes in hashes_by_row])
        return cls(batch.drop_columns("text"), np.concatenate(hashes_by_row), counts)

    def seeds(self, length: int, substitutions: int) -> np.ndarray:
        """Return a seed matrix with one row per mask and one column per window start."""
        n_windows = max(0, len(self.hashes) - length + 1)
        multipliers = mix64(np.arange(length, dtype=np.uint64) + length**2) | 1
        class_hashes = np.zeros((substitutions + 2, n_windows), np.uint64)
        for offset, multiplier in enumerate(multipliers):
            class_hashes[offset % len(class_hashes)] += (
                self.hashes[offset : offset + n_windows] * multiplier
            )
        return np.stack([mix64(a + b) for a, b in combinations(class_hashes, 2)])

    def windows(
        self, starts: np.ndarray, length: int, seeds: np.ndarray
    ) -> pa.RecordBatch:
        """Return one row per window in ``starts``, skipping those that cross a text boundary."""
        end_offsets = np.cumsum(self.counts)
        row_indices = np.searchsorted(end_offsets, starts, "right")
        in_bounds = starts + length <= end_offsets[row_indices]
        starts = starts[in_bounds]
        row_indices = row_indices[in_bounds]
        return (
            self.rows.take(row_indices)
            .append_column(
                "start", pa.array(starts - (end_offsets - self.counts)[row_indices])
            )
            .append_column(
                "words", to_list_array(self.hashes[starts[:, None] + np.arange(length)])
            )
            .append_column("seeds", to_list_array(seeds[:, starts].T))
        )
