"""Exact substring deduplication: remove long passages that occurred earlier in the corpus.

A *window* is a substring of ``min_length`` bytes, and a *chunk* is a range of consecutive windows
in a document. The corpus does not fit in one index, so windows are sharded by content:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings. Equal windows
   have equal anchors, so a window whose anchor occurs only once is unique and is filtered out.
2. Each anchor gets an *owner* (``home``), one of the chunks that contain it. Adjacent windows
   usually share an owner, so a duplicated passage is shuffled as a single chunk.
3. Each shard of owners builds a :class:`RunIndex`, whose long matches identify later occurrences.
   Windows whose hash is unique within the shard cannot match and are not indexed.
4. A skewed owner is salted across several shards. The duplicates they find are final, and the
   remaining text is reprocessed with longer, more selective anchors.

Hashes are only used for routing. Every removal is verified by comparing bytes in an index.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    udf,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.llm.arrays import (
    GOLDEN_RATIO_64,
    SPLITMIX_MULTIPLIERS,
    find_group_starts,
    pack_records,
    rebatch_by_bytes,
    unpack_records,
)
from shoptide.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    key_columns,
    merge_spans,
    eager_shuffle_cleanup,
    bytes_or_empty,
)
from shoptide.llm.run_index import RunIndex
from shoptide.operators.joins import skew_join
from shoptide.session import shuffle_partitions
from shoptide.sources.scratch import materialize, materialized, release

CHUNK_KEY = [*DOC_KEY, "start"]
CHUNK_SCHEMA = "id_key long, text_key long, start long"
SPAN_RESULT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in [*CHUNK_KEY, "end"]), ("data", pa.binary())]
)
# Number of passes until the anchor length reaches the window length.
ANCHOR_STEPS = 3
# Small shards are batched into one index up to this size, which fits in the CPU cache.
INDEX_BYTES = 2**17
# Anchors occur every few words, too often to shuffle as one row each. They are packed into arrays
# of these records: runs of adjacent windows that share an anchor, and per-anchor statistics.
RUN_DTYPE = np.dtype([("anchor", "<i8"), ("windows", "<i4"), ("recurs", "?")])
ANCHOR_STATS_DTYPE = np.dtype([("anchor", "<i8"), ("home", "<i8"), ("recurs", "?")])
# Target number of records per block of chunks and per bucket of anchors.
GROUP_RECORDS = 2**18
POSITION_MASK = np.uint64(2**32 - 1)


def remove_duplicate_passages(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 2**21
) -> DataFrame:
    """Add ``spans``, the maximal duplicate byte ranges, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a ``min_length``-byte window that also occurs
    earlier, in a previous document or the same one. Matches may overlap but never cross documents.
    ``kept`` is binary because a span may end mid-character. ``shard_bytes`` limits the index size
    and does not affect the result. Building an index takes about 100 times that much memory.

    Null, empty and short texts have no spans. Long texts are chunked and distributed across tasks.
    See :mod:`shoptide.llm.documents` for the handling of ties, duplicate rows and extra columns.
    Empty input returns an empty DataFrame.
    """
    if not 0 < 8 * min_length <= shard_bytes:
        raise ValueError(
            "min_length must be positive, and shard_bytes at least 8 times as large."
        )
    spark = docs.sparkSession
    # Once anchors cover whole windows, a shard leaves at most one chunk's worth unresolved. At this
    # chunk size, each further pass leaves at most a quarter of its input, so the loop terminates.
    chunks = _split_into_chunks(
        docs, min_length, windows=shard_bytes // (8 * min_length)
    )
    span_dfs = []
    with eager_shuffle_cleanup(spark):
        while not span_dfs or not chunks.isEmpty():
            anchor_length = min(
                min_length, math.ceil(min_length * (len(span_dfs) + 1) / ANCHOR_STEPS)
            )
            anchor_runs = chunks.mapInArrow(
                partial(
                    _emit_anchor_runs,
                    min_length=min_length,
                    anchor_length=anchor_length,
                ),
                f"{CHUNK_SCHEMA}, block long, runs binary",
            )
            with materialized(spark, anchor_runs) as anchors:
                routes = materialize(_routes(anchors, min_length))
            shard_results = materialize(
                _partition_by_shard(chunks, routes, shard_bytes).mapInArrow(
                    partial(_search_shards, min_length=min_length),
                    f"{CHUNK_SCHEMA}, end long, data binary",
                )
            )
            release(routes)
            span_dfs.append(shard_results.filter(col("data").isNull()).drop("data"))
            chunks = shard_results.filter(col("data").isNotNull()).drop("end")

    docs_with_spans = join_on_doc_key(
        docs, merge_spans(reduce(DataFrame.union, span_dfs))
    )
    spans = col("spans")
    remove_ranges_udf = udf(_remove_byte_ranges, "binary", useArrow=True)
    deduplicated = remove_ranges_udf(
        when(spans.isNotNull(), bytes_or_empty()), spans["start"], spans["end"]
    )
    return docs_with_spans.withColumns(
        {
            "spans": coalesce(spans, array()),
            "kept": coalesce(deduplicated, bytes_or_empty()),
        }
    )


def _split_into_chunks(docs: DataFrame, min_length: int, windows: int) -> DataFrame:
    """Split documents into overlapping chunks so that each window is in exactly one chunk."""
    last_window = F.length("data") - min_length
    starts = when(last_window >= 0, sequence(lit(0), last_window, lit(windows)))
    data = substring("data", col("start") + 1, windows + min_length - 1)
    return (
        docs.select(*key_columns(), bytes_or_empty().alias("data"))
        .withColumn("start", explode(starts))
        .select(*DOC_KEY, col("start").cast("long"), data.alias("data"))
    )


def _emit_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's key, its anchor ``runs``, and a ``block`` id shared by adjacent chunks."""
    block_records = GROUP_RECORDS
    for batch in rebatch_by_bytes(batches, "data", 2**16):
        if block_records >= GROUP_RECORDS:
            block_id = hash(tuple(batch[name][0].as_py() for name in CHUNK_KEY))
            block_records = 0
        runs, starts = _find_anchor_runs(
            batch["data"].to_pylist(), min_length, anchor_length
        )
        block_records += len(runs)
        run_columns = {
            "block": np.full(len(batch), block_id),
            "runs": pack_records(runs, starts),
        }
        yield pa.record_batch({name: batch[name] for name in CHUNK_KEY} | run_columns)


def _find_anchor_runs(
    chunks: list[bytes], min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return all anchor runs and the index of each chunk's first run.

    ``recurs`` is set if the anchor occurs more than once within the run.
    """
    sizes = np.array([len(chunk) for chunk in chunks])
    chunk_starts = np.cumsum(sizes) - sizes
    window_limits = chunk_starts + sizes - min_length + 1
    hashes = _hash_substrings(b"".join(chunks), anchor_length)
    hashes_per_window = min_length - anchor_length + 1
    minimizers = _sliding_reduce(
        _pack_positions(hashes), 1, hashes_per_window, lambda a, b, _: np.minimum(a, b)
    )

    is_boundary = np.concatenate(([True], minimizers[1:] != minimizers[:-1], [True]))
    is_boundary[chunk_starts] = is_boundary[window_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_indices = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
    in_bounds = np.flatnonzero(boundaries[:-1] < window_limits[chunk_indices])
    chunk_indices = chunk_indices[in_bounds]
    anchors = hashes[minimizers[boundaries[in_bounds]] & POSITION_MASK].view(np.int64)
    starts = find_group_starts(chunk_indices, anchors)
    runs = np.empty(len(starts), RUN_DTYPE)
    runs["anchor"] = anchors[starts]
    runs["windows"] = np.add.reduceat(np.diff(boundaries)[in_bounds], starts)
    runs["recurs"] = np.diff(starts, append=len(in_bounds)) > 1
    return runs, find_group_starts(chunk_indices[starts])


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position, reading eight bytes at a time."""
    width = min(length, 8)
    words = np.ndarray(
        len(text) - width + 1, "<u8", text + bytes(8), strides=1
    ) << 8 * (8 - width)
    words ^= words >> 32
    words *= SPLITMIX_MULTIPLIERS[0]
    return _sliding_reduce(words, width, length, _combine_polynomial_hashes)


def _pack_positions(hashes: np.ndarray) -> np.ndarray:
    """Store each hash's position in its low bits, so it can be recovered after a min or sort."""
    return (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Reduce over a sliding window by doubling each value's ``width`` up to ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:], step)
        width += step
    return values


def _combine_polynomial_hashes(
    left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    return left * pow(GOLDEN_RATIO_64, step, 2**64) + right


def _routes(anchors: DataFrame, min_length: int) -> DataFrame:
    """Return the ``offset``, ``size`` and owner (``home``) of each chunk segment to be routed.

    Anchor statistics are bucketed by anchor, and the owners of repeated anchors are joined back to
    their blocks. Blocks pre-aggregate by anchor, so a frequent passage does not skew a bucket.
    """
    (total_bytes,) = anchors.select(zeroifnull(F.sum(F.length("runs")))).first()
    buckets = total_bytes // (
        RUN_DTYPE.itemsize * GROUP_RECORDS
    ) + 4 * shuffle_partitions(anchors.sparkSession)
    owners = (
        anchors.select("block", "runs", xxhash64(*CHUNK_KEY).alias("piece"))
        .mapInArrow(
            partial(_emit_anchor_stats, buckets=buckets),
            "bucket long, block long, tallies binary",
        )
        .groupBy("bucket")
        .applyInArrow(_resolve_anchor_owners, "block long, homes binary")
    )
    return (
        anchors.groupBy("block")
        .cogroup(owners.groupBy("block"))
        .applyInArrow(
            lambda block, anchor_owners: _merge_adjacent_runs(
                block, anchor_owners, min_length
            ),
            f"{CHUNK_SCHEMA}, home long, offset int, size int",
        )
        .distinct()
    )


def _emit_anchor_stats(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield statistics for each block's distinct anchors, packed into one row per ``bucket``."""
    for batch in batches:
        for start, stop in pairwise(
            [*find_group_starts(batch["block"].to_numpy()), len(batch)]
        ):
            block = batch[start:stop]
            runs, chunk_indices = unpack_records(block["runs"], RUN_DTYPE)
            fields = [
                runs["anchor"],
                block["piece"].to_numpy()[chunk_indices],
                runs["recurs"],
            ]
            anchor_stats, _ = _aggregate_by_anchor(
                np.rec.fromarrays(fields, ANCHOR_STATS_DTYPE)
            )
            bucket_ids = anchor_stats["anchor"] % buckets
            order = np.argsort(bucket_ids)
            bucket_starts = find_group_starts(bucket_ids[order])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[bucket_starts]],
                    "block": pa.repeat(block["block"][0], len(bucket_starts)),
                    "tallies": pack_records(anchor_stats.take(order), bucket_starts),
                }
            )


def _aggregate_by_anchor(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per anchor with its minimum owner id, and each input's output index."""
    anchors, inverse, counts = np.unique(
        tallies["anchor"], return_inverse=True, return_counts=True
    )
    owners = np.full(len(anchors), np.iinfo(np.int64).max)
    is_repeated = counts > 1
    np.minimum.at(owners, inverse, tallies["home"].copy())
    is_repeated[inverse[tallies["recurs"]]] = True
    return (
        np.rec.fromarrays([anchors, owners, is_repeated], ANCHOR_STATS_DTYPE),
        inverse,
    )


def _resolve_anchor_owners(bucket: pa.Table) -> pa.Table:
    """Return, per block, the owners of this bucket's anchors that repeat anywhere in the input."""
    anchor_stats, row_indices = unpack_records(bucket["tallies"], ANCHOR_STATS_DTYPE)
    aggregated, inverse = _aggregate_by_anchor(anchor_stats)
    repeated = np.flatnonzero(aggregated["recurs"][inverse])
    starts = find_group_starts(row_indices[repeated])
    blocks = bucket["block"].take(row_indices[repeated[starts]])
    return pa.table(
        {
            "block": blocks,
            "homes": pack_records(aggregated.take(inverse[repeated]), starts),
        }
    )


def _merge_adjacent_runs(
    block: pa.Table, anchor_owners: pa.Table, min_length: int
) -> pa.Table:
    """Drop a block's runs that have no owner, and merge adjacent runs with the same owner."""
    runs, chunk_indices = unpack_records(block["runs"], RUN_DTYPE)
    anchor_stats, _ = unpack_records(anchor_owners["homes"], ANCHOR_STATS_DTYPE)
    stats_indices = pc.index_in(
        pa.array(runs["anchor"].copy()), pa.array(anchor_stats["anchor"].copy())
    )
    routed = np.flatnonzero(stats_indices.is_valid())
    owners = anchor_stats["home"][stats_indices.drop_null().to_numpy()]
    block_offsets = np.cumsum(runs["windows"]) - runs["windows"]
    offsets = (
        block_offsets - block_offsets[find_group_starts(chunk_indices)][chunk_indices]
    )
    skipped_counts = routed - np.arange(len(routed))
    starts = find_group_starts(chunk_indices[routed], owners, skipped_counts)
    sizes = np.add.reduceat(runs["windows"][routed], starts) + min_length - 1
    return pa.table(
        {
            **{
                name: block[name].take(chunk_indices[routed[starts]])
                for name in CHUNK_KEY
            },
            "home": owners[starts],
            "offset": offsets[routed[starts]].astype(np.int32),
            "size": sizes.astype(np.int32),
        }
    )


def _partition_by_shard(
    chunks: DataFrame, routes: DataFrame, shard_bytes: int
) -> DataFrame:
    """Extract the routed segments, then partition and sort by ``shard``, salting skewed owners."""
    skewed_owners = (
        routes.groupBy("home")
        .agg(ceil(F.sum("size") / shard_bytes).alias("parts"))
        .filter(col("parts") > 1)
    )
    salt = pmod(xxhash64(*CHUNK_KEY, "offset"), col("parts"))
    return (
        chunks.join(skew_join(routes, skewed_owners, "home", "left"), CHUNK_KEY)
        .select(
            *DOC_KEY,
            (col("start") + col("offset")).alias("start"),
            substring("data", col("offset") + 1, col("size")).alias("data"),
            col("parts").isNotNull().alias("is_split"),
            xxhash64("home", salt).alias("shard"),
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Search complete shards for duplicates, batching small shards into one index."""
    rows = (
        row
        for batch in rebatch_by_bytes(batches, "data")
        for row in zip(
            *(np.asarray(column).tolist() for column in batch.columns), strict=True
        )
    )
    # Use a set so that a document with duplicate input rows does not match itself.
    chunks, buffered_bytes = set(), 0
    for _, shard_rows in groupby(rows, itemgetter(-1)):
        for *chunk_key, data, is_split, _ in shard_rows:
            chunks.add((tuple(chunk_key), data, is_split))
            buffered_bytes += len(data)
        if buffered_bytes >= INDEX_BYTES:
            yield _classify_spans(sorted(chunks), min_length)
            chunks, buffered_bytes = set(), 0
    if chunks:
        yield _classify_spans(sorted(chunks), min_length)


def _classify_spans(
    chunks: list[tuple[tuple, bytes, bool]], min_length: int
) -> pa.RecordBatch:
    """Return duplicate spans (null ``data``) and salted owners' unresolved spans (with ``data``)."""
    distinct_data = list(dict.fromkeys(data for _, data, _ in chunks))
    pending_offsets = dict(
        zip(
            distinct_data,
            _find_duplicate_offsets(distinct_data, min_length),
            strict=True,
        )
    )
    spans = []
    for (*doc_key, start), data, is_split in chunks:
        if data not in pending_offsets:
            spans.append((*doc_key, start, start + len(data), None))
            continue
        boundaries = [0, *pending_offsets.pop(data), len(data) - min_length + 1]
        for index, (offset, stop) in enumerate(pairwise(boundaries)):
            end = stop + min_length - 1
            if index % 2:
                spans.append((*doc_key, start + offset, start + end, None))
            elif is_split and offset < stop:
                spans.append((*doc_key, start + offset, start + end, data[offset:end]))
    return pa.RecordBatch.from_struct_array(
        pa.array(spans, pa.struct(SPAN_RESULT_SCHEMA))
    )


def _find_duplicate_offsets(strings: list[bytes], min_length: int) -> list[list[int]]:
    """Return, per string, the alternating start and stop offsets of its duplicate window ranges."""
    text = b"\0".join([*strings, b""])
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes)
    hashes = np.sort(_pack_positions(_hash_substrings(text, min_length)))
    positions = (hashes & POSITION_MASK).view(np.int64)
    hash_matches = np.flatnonzero(hashes[1:] ^ hashes[:-1] <= POSITION_MASK)
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[positions[hash_matches]] = is_duplicate[
        positions[hash_matches + 1]
    ] = True
    is_duplicate[ends[:, None] - np.arange(1, min_length + 1)] = False

    # Index only the first occurrence of each candidate segment. Later copies stay flagged.
    first_offsets = {}
    for start, stop in _find_transitions(is_duplicate).reshape(-1, 2).tolist():
        first_offsets.setdefault(text[start : stop + min_length - 1], start)
    if first_offsets:
        seen = RunIndex.of(list(first_offsets)).seen_before(min_length)
        for segment, start in first_offsets.items():
            n_windows = len(segment) - min_length + 1
            is_duplicate[start : start + n_windows], seen = (
                seen[:n_windows],
                seen[len(segment) + 1 :],
            )

    transitions = _find_transitions(is_duplicate)
    offsets = (
        transitions - (ends - sizes)[np.searchsorted(ends, transitions, "right")]
    ).tolist()
    return [
        offsets[a:b]
        for a, b in pairwise([0, *np.searchsorted(transitions, ends).tolist()])
    ]


def _find_transitions(flags: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(flags, prepend=False))


def _remove_byte_ranges(
    data: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    if data is None:
        return None
    return b"".join(
        data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True)
    )
