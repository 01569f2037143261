"""A run-length BWT index (r-index) over one shard of text (Gagie, Navarro and Prezza, 2020).

The Burrows-Wheeler transform (BWT) lists the symbol preceding each suffix, in suffix array order.
Repetitive text produces long runs of the same symbol. The index stores one entry per run and
samples the suffix array at both ends of the run, which is enough to recover every position's match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RunIndex:
    """Stores each BWT run's symbol, length, and ``first`` and ``last`` suffix array samples.

    ``overlaps`` holds the longest common prefix (LCP) length of each run's first suffix and the
    previous run's last suffix. Positions are offsets into the concatenated strings. Each string is
    followed by a unique separator, so matches never cross string boundaries.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray
    overlaps: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "RunIndex":
        """Build an index from one or more non-empty strings."""
        text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int32)
        text[np.cumsum([len(string) + 1 for string in strings]) - 1] = np.arange(
            -len(strings), 0
        )
        levels = _compute_prefix_ranks(text)
        suffix_array = np.empty(len(text), np.int32)
        suffix_array[levels[-1]] = np.arange(len(text))
        bwt = text[suffix_array - 1]
        starts = np.flatnonzero(_flag_run_starts(bwt))
        lengths = np.diff(starts, append=len(text))
        first = suffix_array[starts]
        last = suffix_array[starts + lengths - 1]
        lcp = _common_prefix_lengths(levels, first, np.roll(last, 1))
        return cls(bwt[starts], lengths, first, last, lcp)

    def __len__(self) -> int:
        return int(self.lengths.sum())

    def matching_statistics(
        self, batch_size: int = 2**16
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``positions, sources, lengths``: each suffix, its sorted predecessor and their LCP.

        Adjacent suffixes within a run are preceded by the same symbol, so they are also adjacent
        one text position earlier. Between samples, the source therefore advances by one and the
        match length decreases by one at each position.
        """
        text_order = np.argsort(self.first)
        samples = self.first[text_order]
        lcp = self.overlaps[text_order]
        sources = np.roll(self.last, 1)[text_order]
        size = len(self)
        for start in range(0, size, batch_size):
            positions = np.arange(
                start, min(start + batch_size, size), dtype=samples.dtype
            )
            sample_indices = np.searchsorted(samples, positions, "right") - 1
            offsets = positions - samples[sample_indices]
            yield positions, sources[sample_indices] + offsets, lcp[
                sample_indices
            ] - offsets

    def seen_before(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose ``length``-byte substring also occurs earlier.

        Matches of at least ``length`` bytes link all occurrences of a substring into one component.
        Every position except the earliest in each component is flagged.
        """
        all_positions = np.arange(len(self))
        parents = all_positions.copy()
        for positions, sources, lengths in self.matching_statistics():
            is_match = lengths >= length
            parents[positions[is_match]] = sources[is_match]
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        earliest = all_positions.copy()
        np.minimum.at(earliest, parents, all_positions)
        return earliest[parents] < all_positions


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))


def _compute_prefix_ranks(text: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling. Level k compares 2**k symbols, and the last has no ties."""
    size = len(text)
    tied_suffixes = np.arange(size)
    rows = np.arange(size, dtype=np.int32)
    keys = text
    rank, levels = np.empty(size, np.int32), []
    while len(tied_suffixes):
        keys, order = _sort_with_indices(keys)
        tied_suffixes = tied_suffixes[order]
        is_group_start = _flag_run_starts(keys)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        rank[tied_suffixes] = group_ranks
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied_suffixes = tied_suffixes[unresolved]
        rows = rows[unresolved]
        keys = (
            group_ranks[unresolved].astype(np.int64) * size
            + rank[tied_suffixes + (1 << len(levels))]
        )
        levels.append(rank.copy())
    return levels


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Both are packed into one int64 when they fit, which sorts several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def _common_prefix_lengths(
    levels: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    for level in reversed(range(len(levels) - 1)):
        lengths += (
            levels[level][left + lengths] == levels[level][right + lengths]
        ) << level
    return lengths
