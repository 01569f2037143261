"""Persisted activity counts for all pairs, with incremental merging of new actions."""

import math
from collections.abc import Collection
from dataclasses import replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from shoptide.codes import PAIR_KEYS
from shoptide.functions.nulls import present
from shoptide.operators.activity import (
    ACTION_COUNTS,
    DISTINCT_COUNTS,
    FACETS,
    action_counts,
    complete_actions,
    facet_count_aggregates,
    facets,
)
from shoptide.operators.joins import prefilter_by_keys, salted_join
from shoptide.session import shuffle_partitions
from shoptide.sources.schemas import ACTIVITY, LOG, LONG, PAIRS, TEXT, schema_of
from shoptide.sources.scratch import materialized
from shoptide.stores.keyed_table import Buckets, AppendOnlyTable, KeyedTable

RECORDS_SCHEMA = schema_of(schema_of(record_id=LONG), LOG)
# A stored row holds either a single facet, or all of a pair's historical facets in these arrays.
FACET_LIST_COLUMNS = {facet: f"{facet}s" for facet in FACETS}
STORED_FACETS_SCHEMA = schema_of(
    PAIRS,
    [LOG[facet] for facet in FACETS],
    [ACTIVITY[count] for count in ("total_logs", *ACTION_COUNTS)],
    **{
        name: ArrayType(LOG[facet].dataType)
        for facet, name in FACET_LIST_COLUMNS.items()
    },
)
STORED_COUNTS_SCHEMA = schema_of(PAIRS, ACTIVITY, state=TEXT)
HISTORY = 0
# Target number of actions per task in the initial load, and the per-task limit for a single user.
ACTIONS_PER_TASK = 500_000


class ActivityStore:
    """Pair activity counts, updated incrementally without rescanning the log.

    Distinct counts are not additive, so the store also keeps each pair's facets: the items,
    categories and days seen so far. It keeps the merged records too, to deduplicate redeliveries.
    Each version writes its records first and its counts last. Every step in between is derived from
    stored data, so the next merge can resume an interrupted one.

    All three tables are hash-partitioned by user into ``buckets``, and a merge reads only the
    buckets of the users in its input. The bucket count is fixed when the store is created and
    defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.buckets = Buckets.by_hash(
            spark, path, buckets or shuffle_partitions(spark), PAIR_KEYS
        )
        self.records = AppendOnlyTable(
            spark, f"{path}/records", RECORDS_SCHEMA, self.buckets
        )
        self.facets = AppendOnlyTable(
            spark, f"{path}/facets", STORED_FACETS_SCHEMA, self.buckets
        )
        self.counts = KeyedTable(
            spark, f"{path}/counts", STORED_COUNTS_SCHEMA, PAIR_KEYS, self.buckets
        )

    def initialise(self, log: DataFrame) -> None:
        """Load the historical activity. No-op if the store is already initialised."""
        if self.facets.latest_version() < HISTORY:
            self._store_history(log)
        if self.counts.latest_version() < HISTORY:
            counts = self._history_counts()
            self.counts.replace(HISTORY, counts.withColumn("state", lit("unchanged")))

    def merge(self, batch_df: DataFrame) -> None:
        """Add the complete actions whose ``record_id`` has not been merged before."""
        version = self.counts.latest_version() + 1
        if version == HISTORY:
            raise FileNotFoundError(
                "Store the activity of the history before merging a delivery."
            )
        if self.records.latest_version() == version:
            self._count_in(version)
            version += 1
        records = complete_actions(batch_df).select(*RECORDS_SCHEMA.names).distinct()
        if self.records.latest_version() > HISTORY:
            stored_records = self.records.read(self.buckets.of(batch_df))
            existing_records = prefilter_by_keys(
                stored_records, batch_df, ["record_id"]
            )
            records = records.join(existing_records, "record_id", "left_anti")
        self.records.append(version, records)
        self._count_in(version)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the counts with a ``state`` relative to the history: inserted, updated or unchanged."""
        return self.counts.read(buckets)

    def _store_history(self, log: DataFrame) -> None:
        """Write the historical facets, aggregating hot users by facet value to avoid skew."""
        actions = complete_actions(log)
        user_counts = log.filter(present("user_id")).groupBy("user_id").count()
        hot_user = when(col("count") > ACTIONS_PER_TASK, col("user_id")).alias(
            "hot_user"
        )
        totals = user_counts.groupBy(hot_user).sum("count").toDF("user_id", "size")
        with materialized(actions.sparkSession, totals) as stored_totals:
            non_hot_total = zeroifnull(F.sum(when(isnull("user_id"), col("size"))))
            n_hot_users, n_other_actions = stored_totals.select(
                F.count("user_id"), non_hot_total
            ).first()
            hot_facet_dfs = []
            if n_hot_users:
                hot_users = stored_totals.select("user_id")
                hot_user_actions = salted_join(
                    actions, hot_users, ["user_id"], "left_semi"
                )
                actions = salted_join(actions, hot_users, ["user_id"], "left_anti")
                hot_facet_dfs.append(
                    self.buckets.deal(_single_facets(hot_user_actions))
                )
            facet_arrays = self._facets_by_bucket(actions, n_other_actions)
            self.facets.replace(
                HISTORY, reduce(DataFrame.unionByName, hot_facet_dfs, facet_arrays)
            )

    def _facets_by_bucket(self, actions: DataFrame, size: int) -> DataFrame:
        """Collect the facets of ``size`` actions into per-pair arrays in the task that writes them.

        There are more facets than actions, so the actions are shuffled instead, and only once, by a
        sub-partition of their bucket (``part``). The input excludes hot users, so no array exceeds
        ``ACTIONS_PER_TASK`` values.
        """
        cores = actions.sparkSession.sparkContext.defaultParallelism
        min_tasks = max(cores, math.ceil(size / ACTIONS_PER_TASK))
        n_subpartitions = self.buckets.count * math.ceil(min_tasks / self.buckets.count)
        n_tasks = min_tasks if min_tasks < self.buckets.count else n_subpartitions
        typed_columns = [col(field.name).cast(field.dataType) for field in LOG]
        array_aggs = [
            collect_set(facet).alias(name) for facet, name in FACET_LIST_COLUMNS.items()
        ]
        return (
            actions.select(*typed_columns)
            .withColumn("part", replace(self.buckets, count=n_subpartitions).column())
            .select("part", *PAIR_KEYS, *FACETS, "action_type")
            .repartitionById(n_tasks, "part")
            .groupBy(*PAIR_KEYS, "part")
            .agg(F.count("*").alias("total_logs"), *action_counts(), *array_aggs)
            .withColumns(dict.fromkeys(FACETS, lit(None)))
            .withColumn("bucket", self.buckets.column())
            .drop("part")
        )

    def _history_counts(self) -> DataFrame:
        """Compute the historical counts from the stored facets.

        A pair stored as arrays has a single row that is already bucketed, so it needs no shuffle.
        """
        facets_df = self.facets.read()
        is_single = reduce(or_, map(present, FACETS))
        agg_df = self.buckets.deal(
            facets_df.filter(is_single)
            .groupBy(*PAIR_KEYS)
            .agg(*facet_count_aggregates())
        )
        array_sizes = {
            name: F.size(FACET_LIST_COLUMNS[facet])
            for name, facet in DISTINCT_COUNTS.items()
        }
        arrays_df = facets_df.filter(~is_single).withColumns(
            array_sizes | {"bucket": self.buckets.column()}
        )
        return arrays_df.select(*agg_df.columns).union(agg_df)

    def _count_in(self, version: int) -> None:
        records = self.records.changes.read([version])
        if self.facets.latest_version() < version:
            self.facets.append(version, _single_facets(records))
        with materialized(
            records.sparkSession, records.select(*PAIR_KEYS).distinct()
        ) as affected_pairs:
            self.counts.upsert(version, self._new_counts(version, affected_pairs))

    def _new_counts(self, version: int, affected_pairs: DataFrame) -> DataFrame:
        """Compute the updated counts, prefiltering stored tables to the affected pairs before joining."""
        batch_facets = self.facets.changes.read([version])
        buckets = self.buckets.of(affected_pairs)
        prior_facets = prefilter_by_keys(
            self.facets.read(buckets, before=version), affected_pairs, PAIR_KEYS
        )
        seen_df = (
            _facet_values(prior_facets).distinct().select(struct("*").alias("seen"))
        )
        join_cond = reduce(
            and_,
            (
                col(name).eqNullSafe(seen_df.seen[name])
                for name in (*PAIR_KEYS, *FACETS)
            ),
        )
        increments = (
            batch_facets.join(seen_df, join_cond, "left")
            .groupBy(*PAIR_KEYS)
            .agg(*facet_count_aggregates(is_new=isnull("seen")))
        )

        stored_counts = prefilter_by_keys(
            self.counts.read(buckets), affected_pairs, PAIR_KEYS
        ).select(*PAIR_KEYS, struct(*ACTIVITY.names, "state").alias("stored"))
        sums = {
            name: col(name) + zeroifnull(f"stored.{name}") for name in ACTIVITY.names
        }
        state = when(col("stored.state") != "inserted", "updated").otherwise("inserted")
        return increments.join(stored_counts, list(PAIR_KEYS), "left").withColumns(
            sums | {"state": state}
        )


def _single_facets(actions: DataFrame) -> DataFrame:
    """Return one row per facet, a storage layout that scales to pairs of any size."""
    return facets(actions, PAIR_KEYS).withColumns(
        dict.fromkeys(FACET_LIST_COLUMNS.values(), lit(None))
    )


def _facet_values(facets_df: DataFrame) -> DataFrame:
    """Flatten both array and single-facet rows into rows of pair keys and one facet value."""

    def to_struct_array(facet: str) -> Column:
        def to_struct(value: Column) -> Column:
            fields = dict.fromkeys(FACETS, lit(None)) | {facet: value}
            return struct(*(field.alias(name) for name, field in fields.items()))

        return transform(FACET_LIST_COLUMNS[facet], to_struct)

    single_facet = array(struct(*FACETS))
    return facets_df.select(
        *PAIR_KEYS,
        inline(coalesce(concat(*map(to_struct_array, FACETS)), single_facet)),
    )
