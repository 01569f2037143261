"""Remove lines that are exact or near duplicates of an earlier line.

Two lines are within the edit distance threshold only if deleting a few tokens from each yields the
same *deletion variant* (Bocek, Hunt and Stiller, 2007). Each deletion either leaves a gap, which
represents a substitution, or closes it, which represents an insertion. Matching variants therefore
encode the distance between their lines, so a line is compared only with the earliest qualifying
match rather than with the whole group.

Variants are numerous, so two lossless pruning steps run first. Exact duplicates are collapsed, and
lines that share no part with another line are skipped: by the pigeonhole principle, ``d`` edits
leave at least one of ``d + 1`` parts intact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    udf,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shoptide.llm.arrays import GOLDEN_RATIO_64, rebatch_by_bytes, mix64, hash_tokens
from shoptide.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    key_columns,
    let,
    eager_shuffle_cleanup,
    text_or_empty,
)
from shoptide.operators.joins import prefilter_by_keys, skew_join
from shoptide.operators.ranking import rank_all
from shoptide.sources.scratch import materialize, materialize_result, materialized

LINE_KEY = [*DOC_KEY, "line_no"]
VARIANTS_PER_BATCH = 2**17


@dataclass(frozen=True)
class EditThreshold:
    """Matches lines within ``max_edits`` insertions, deletions or substitutions of a ``unit``.

    Lines shorter than ``min_length`` units must match exactly, as one edit changes their meaning.
    Whitespace only separates words. A line of n units has about ``n ** max_edits`` variants.
    """

    max_edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_length: int = 5

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_length
        ):
            raise ValueError(
                "The unit is word or character, and 0 <= max_edits < min_length."
            )

    def tokens(self, line: str) -> Sequence[str]:
        return line.split() if self.unit == "word" else " ".join(line.split())

    def holds(self, left: str, right: str) -> bool:
        return _is_within_edit_distance(
            self.tokens(left), self.tokens(right), self.max_edits
        )


DEFAULT_EDIT_THRESHOLD = EditThreshold()


def remove_duplicate_lines(
    docs: DataFrame, bound: EditThreshold = DEFAULT_EDIT_THRESHOLD
) -> DataFrame:
    """Remove lines found by :func:`find_duplicate_lines` from ``text`` and add ``n_lines_removed``.

    All other lines, including blank ones, are preserved verbatim. Texts without duplicates are
    unchanged, even if null or empty, and long texts are not truncated. See
    :mod:`shoptide.llm.documents` for how ties, duplicate rows and extra columns are handled. Empty
    input produces empty output.
    """
    line_numbers = sort_array(collect_list("line_no"))
    removals_df = (
        find_duplicate_lines(docs, bound)
        .groupBy(*DOC_KEY)
        .agg(line_numbers.alias("numbers"))
    )
    # Store the mask under the output column's name to avoid overwriting any other column.
    flagged_df = join_on_doc_key(
        docs,
        removals_df.select(
            *DOC_KEY, _build_line_mask(col("numbers")).alias("n_lines_removed")
        ),
    )
    mask = col("n_lines_removed")
    retained_lines = zip_with(
        split("text", "\n"), mask, lambda line, flag: when(flag.isNull(), line)
    )
    return flagged_df.withColumns(
        {
            "text": when(mask.isNull(), col("text")).otherwise(
                array_join(retained_lines, "\n")
            ),
            "n_lines_removed": coalesce(array_size(array_compact(mask)), lit(0)),
        }
    )


def find_duplicate_lines(
    docs: DataFrame, bound: EditThreshold = DEFAULT_EDIT_THRESHOLD
) -> DataFrame:
    """Return ``DOC_KEY`` and 0-based ``line_no`` for each line within ``bound`` of an earlier line.

    Lines are split on line feeds and compared against the original input, including lines that are
    themselves duplicates. Blank lines are ignored. Exact duplicates are matched by 128-bit digest;
    near duplicates are verified against the text.
    """
    spark = docs.sparkSession
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    hashed_df = texts.mapInArrow(
        partial(_hash_lines, bound=bound),
        "id_key long, text_key long, line_no int, digest binary,"
        " parts array<struct<part: long, surplus: int>>",
    )
    with eager_shuffle_cleanup(spark), materialized(spark, hashed_df) as lines:
        grouped_df = lines.groupBy("digest").agg(
            F.min(struct(*LINE_KEY)).alias("earliest"),
            count("*").alias("copies"),
            any_value("parts").alias("parts"),
        )
        with materialized(spark, grouped_df) as distinct:
            return materialize_result(
                spark, partial(_find_duplicate_keys, texts, lines, distinct, bound)
            )


def _find_duplicate_keys(
    texts: DataFrame, lines: DataFrame, distinct: DataFrame, bound: EditThreshold
) -> DataFrame:
    """Return the ``LINE_KEY`` of every exact or near duplicate of an earlier line."""
    duplicate_digests_df = distinct.filter(col("copies") > 1).select(
        "digest", "earliest"
    )
    exact_duplicates_df = skew_join(lines, duplicate_digests_df, "digest").filter(
        struct(*LINE_KEY) != col("earliest")
    )
    near_duplicates_df = _find_near_duplicates(
        _fetch_line_text(texts, _find_candidate_lines(distinct)), bound
    )
    return exact_duplicates_df.select(*LINE_KEY).union(near_duplicates_df).distinct()


def _hash_lines(
    batches: Iterator[pa.RecordBatch], bound: EditThreshold
) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line, with its digest and part hashes."""
    get_layout = lru_cache(4096)(partial(_part_layout, bound=bound))
    for batch in rebatch_by_bytes(batches, "text", 2**21):
        doc_indices, line_numbers, digests, part_hashes, length_diffs, offsets = (
            [],
            [],
            [],
            [],
            [],
            [0],
        )
        for doc_index, text in enumerate(batch["text"].to_pylist()):
            for line_no, tokens in enumerate(map(bound.tokens, text.split("\n"))):
                if not tokens:
                    continue
                for start, end, seed, length_diff in get_layout(len(tokens)):
                    part_hashes.append(
                        xxh3_64_intdigest(" ".join(tokens[start:end]).encode(), seed)
                    )
                    length_diffs.append(length_diff)
                doc_indices.append(doc_index)
                line_numbers.append(line_no)
                digests.append(xxh3_128_digest(" ".join(tokens).encode()))
                offsets.append(len(part_hashes))
        fields = [
            np.array(part_hashes, np.uint64).view(np.int64),
            np.array(length_diffs, np.int32),
        ]
        part_structs = pa.StructArray.from_arrays(fields, ["part", "surplus"])
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(np.array(doc_indices, int))
                    for name in DOC_KEY
                },
                "line_no": pa.array(line_numbers, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
                "parts": pa.ListArray.from_arrays(offsets, part_structs),
            }
        )


def _part_layout(length: int, bound: EditThreshold) -> list[tuple[int, int, int, int]]:
    """Return the spans that could match a part of a similar line ``length_diff`` tokens shorter.

    At least one part is intact with no more edits before it than there are parts before it, and
    likewise after it, which bounds how far it can shift (Li, Deng, Wang and Feng, 2011).
    """
    num_parts, layout = bound.max_edits + 1, []
    for length_diff in range(min(num_parts, length - bound.min_length + 1)):
        shorter_length = length - length_diff
        for parts_before in range(num_parts):
            parts_after = num_parts - 1 - parts_before
            start = shorter_length * parts_before // num_parts
            end = shorter_length * (parts_before + 1) // num_parts
            for shift in range(
                max(-parts_before, length_diff - parts_after),
                min(parts_before, length_diff + parts_after) + 1,
            ):
                layout.append(
                    (
                        start + shift,
                        end + shift,
                        shorter_length * num_parts + parts_before,
                        length_diff,
                    )
                )
    return layout


def _find_candidate_lines(distinct: DataFrame) -> DataFrame:
    """Return near-duplicate candidates with ``surplus``, their maximum extra length over a match."""
    parts_df = distinct.select("earliest.*", inline("parts"))
    shared_parts_df = (
        parts_df.groupBy("part")
        .agg(((count("*") > 1) & (F.min("surplus") == 0)).alias("is_shared"))
        .filter("is_shared")
        .select("part")
    )
    candidates_df = skew_join(parts_df, shared_parts_df, "part", "left_semi")
    return candidates_df.groupBy(*LINE_KEY).agg(F.max("surplus").alias("surplus"))


def _fetch_line_text(texts: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the candidate lines with their text and their ``rank`` in corpus order."""
    requests = collect_list(struct("line_no", "surplus")).alias("requests")
    requests_df = materialize(candidates_df.groupBy(*DOC_KEY).agg(requests))

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "requests", lambda row: row.withField("line", lines[row["line_no"]])
        )

    requested_lines = let(split("text", "\n"), attach_line_text)
    matched_docs_df = prefilter_by_keys(texts, requests_df, DOC_KEY).join(
        requests_df, DOC_KEY
    )
    line_text_df = matched_docs_df.select(*DOC_KEY, inline(requested_lines)).distinct()
    with materialized(texts.sparkSession, line_text_df) as lines:
        return rank_all(lines, [col(name) for name in LINE_KEY])


def _find_near_duplicates(lines: DataFrame, bound: EditThreshold) -> DataFrame:
    """Return the ``LINE_KEY`` of each line within ``bound`` of a line with a lower ``rank``."""
    raw_variants_df = lines.select("rank", "surplus", "line").mapInArrow(
        partial(_emit_variants, bound=bound),
        "variant long, rank long, closed long, spare long",
    )
    rank = col("rank")
    # With s edits remaining, a line matches lines that closed at most s gaps for this variant.
    min_ranks = [
        F.min(when(col("closed") <= s, rank)) for s in range(bound.max_edits + 1)
    ]
    with materialized(lines.sparkSession, raw_variants_df) as variants_df:
        shared_variants_df = (
            variants_df.groupBy("variant")
            .agg(array(*min_ranks).alias("firsts"), F.max(rank).alias("last"))
            .filter(array_min("firsts") < col("last"))
        )
        pairs_df = materialize(
            skew_join(variants_df, shared_variants_df, "variant")
            .select(rank, col("firsts")[col("spare")].alias("partner"))
            .filter(col("partner") < rank)
            .distinct()
        )
    earlier_lines_df = lines.select(rank.alias("partner"), col("line").alias("earlier"))
    is_near_duplicate = udf(
        partial(EditThreshold.holds, bound), "boolean", useArrow=True
    )
    text_pairs_df = skew_join(
        pairs_df.join(lines, "rank"), earlier_lines_df, "partner", "left"
    )
    return text_pairs_df.filter(is_near_duplicate("line", "earlier")).select(*LINE_KEY)


def _emit_variants(
    batches: Iterator[pa.RecordBatch], bound: EditThreshold
) -> Iterator[pa.RecordBatch]:
    hash_blocks, metadata, num_buffered = [], [], 0

    def build_batch() -> pa.RecordBatch:
        columns = np.repeat(
            np.array(metadata).T, [len(block) for block in hash_blocks], axis=1
        )
        names = ["variant", "rank", "closed", "spare"]
        return pa.record_batch(
            [np.concatenate(hash_blocks).view(np.int64), *columns], names=names
        )

    for batch in rebatch_by_bytes(batches, "line"):
        for rank, length_diff, line in zip(*batch.to_pydict().values(), strict=True):
            # Gaps closed beyond the length difference must also be closed in the other line.
            max_closed_gaps = (bound.max_edits + length_diff) // 2
            for block, edits, closed_gaps in _hash_deletion_variants(
                bound.tokens(line), bound.max_edits, max_closed_gaps
            ):
                hash_blocks.append(block)
                metadata.append((rank, closed_gaps, bound.max_edits - edits))
                num_buffered += len(block)
                if num_buffered >= VARIANTS_PER_BATCH:
                    yield build_batch()
                    hash_blocks, metadata, num_buffered = [], [], 0
    if hash_blocks:
        yield build_batch()


def _hash_deletion_variants(
    tokens: Sequence[str], max_edits: int, max_closed_gaps: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield blocks of variant hashes, each with its deletion count and closed gap count.

    A hash sums one term per (token, position), so prefix sums give each variant in constant time.
    """
    token_hashes = hash_tokens(tokens)
    positions = np.arange(len(tokens), dtype=np.uint64)
    position_salts = [
        (positions - closed_gaps + 1) * GOLDEN_RATIO_64
        for closed_gaps in range(max_closed_gaps + 1)
    ]
    prefix_sums = [
        np.cumulative_sum(mix64(token_hashes + salt), include_initial=True)
        for salt in position_salts
    ]

    def delete_token(
        prefix_hash: np.uint64, start: int, edits: int, closed_gaps: int
    ) -> Iterator:
        base_hashes = (
            prefix_sums[closed_gaps][start:-1]
            - prefix_sums[closed_gaps][start]
            + prefix_hash
        )
        branches = [
            (base_hashes + mix64(position_salts[closed_gaps][start:]), closed_gaps),
            (base_hashes, closed_gaps + 1),
        ]
        for prefix_hashes, next_closed in branches[
            : 1 + (closed_gaps < max_closed_gaps)
        ]:
            yield prefix_hashes - prefix_sums[next_closed][start + 1 :] + prefix_sums[
                next_closed
            ][-1], edits, next_closed
            if edits < max_edits:
                for next_start, next_prefix_hash in enumerate(
                    prefix_hashes[:-1], start + 1
                ):
                    yield from delete_token(
                        next_prefix_hash, next_start, edits + 1, next_closed
                    )

    yield prefix_sums[0][-1:], 0, 0
    if max_edits:
        yield from delete_token(np.uint64(0), 0, 1, 0)


def _is_within_edit_distance(
    left: Sequence[str], right: Sequence[str], max_edits: int
) -> bool:
    """Check for an edit distance of at most ``max_edits``, trying each edit at the first mismatch."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    pairs = enumerate(zip(left, right, strict=False))
    mismatch = next((i for i, (a, b) in pairs if a != b), None)
    if mismatch is None:
        return True
    offsets = (1, 1), (1, 0), (0, 1)
    return max_edits > 0 and any(
        _is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in offsets
    )


def _build_line_mask(line_numbers: Column) -> Column:
    """Convert ascending line numbers to a mask that is true at those indices and null elsewhere."""
    prev_line_numbers = F.slice(array_prepend(line_numbers, -1), 1, size(line_numbers))

    def build_segment(line_no: Column, prev_line_no: Column) -> Column:
        padding = array_repeat(lit(None).cast("boolean"), line_no - prev_line_no - 1)
        return array_append(padding, True)

    return flatten(zip_with(line_numbers, prev_line_numbers, build_segment))
