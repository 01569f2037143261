"""Partition sizing and hot key detection for the user-merchant pairs in a log."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from shoptide.codes import PAIR_KEYS
from shoptide.functions.nulls import present
from shoptide.operators.joins import key_hash

# Actions are counted per pair hash bucket, so a log of any size yields at most this many counts.
HASH_BUCKETS = 4096
# Each action has three facets, so a task counts at most 750,000 facets.
ACTIONS_PER_TASK = 250_000


def pair_hash_bucket() -> Column:
    """Return the hash bucket of the row's user-merchant pair."""
    return pmod(key_hash(PAIR_KEYS), HASH_BUCKETS)


@dataclass(frozen=True)
class PairLoad:
    """The hash buckets that contain a hot pair, and the action count across all other buckets.

    These statistics affect only partitioning, never results.
    """

    hot_slots: tuple[int, ...]
    n_other_actions: int

    @classmethod
    def of(cls, log: DataFrame) -> "PairLoad":
        """Compute the load in one pass over the log's two key columns."""
        bucket_sizes = (
            log.filter(present(*PAIR_KEYS)).groupBy(pair_hash_bucket()).count()
        )
        return cls.of_slots(dict(bucket_sizes.collect()))

    @classmethod
    def of_slots(cls, bucket_sizes: Mapping[int, int]) -> "PairLoad":
        """Mark buckets as hot if they exceed the median size by more than ``ACTIONS_PER_TASK``."""
        threshold = (
            median(bucket_sizes.get(bucket, 0) for bucket in range(HASH_BUCKETS))
            + ACTIONS_PER_TASK
        )
        hot_buckets = tuple(
            bucket for bucket, size in bucket_sizes.items() if size > threshold
        )
        return cls(
            hot_buckets,
            sum(size for size in bucket_sizes.values() if size <= threshold),
        )

    def is_hot(self) -> Column:
        """Return whether the row's pair hashes to a hot bucket. Never null."""
        return (
            pair_hash_bucket().isin(*self.hot_slots) if self.hot_slots else lit(False)
        )

    def gather_others(self, actions: DataFrame) -> DataFrame:
        """Repartition the non-hot actions by pair, scaling the partition count to their volume."""
        parallelism = actions.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, math.ceil(self.n_other_actions / ACTIONS_PER_TASK)
        )
        return actions.filter(~self.is_hot()).repartition(n_partitions, *PAIR_KEYS)
