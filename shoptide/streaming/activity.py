"""Streaming aggregations with exact distinct counts, per pair and per merchant and hour.

Structured Streaming does not support distinct aggregations. Each record is instead exploded into
*facts*, such as "this pair saw this item". Deduplicating the facts, which also removes redelivered
records, leaves rows that can be aggregated with a plain running count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    extract,
    inline,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptide.codes import PAIR_KEYS
from shoptide.functions.actions import is_late, is_purchase
from shoptide.functions.nulls import present
from shoptide.operators.activity import DISTINCT_COUNTS, action_counts, complete_actions
from shoptide.sources.schemas import (
    ACTIVITY,
    LOG,
    LONG,
    MOMENT,
    PAIRS,
    RECORD_METADATA,
    TEXT,
    schema_of,
)
from shoptide.streaming.feed import TableJob, first_seen, deduplicate_records
from shoptide.streaming.landing import build_append_writer, read_appended

QUARANTINE_SCHEMA = schema_of(RECORD_METADATA, LOG, reason=TEXT)


class LivePairActivity(TableJob):
    """The eight activity counts of every pair in the feed. Each batch upserts the pairs it changes."""

    schema = schema_of(PAIRS, ACTIVITY)
    keys = PAIR_KEYS

    def changes(self, feed: DataFrame) -> DataFrame:
        record_fact = {"record_id": col("record_id"), "action_type": col("action_type")}
        facet_facts = [{column: col(column)} for column in DISTINCT_COUNTS.values()]
        return (
            _deduplicate_facts(
                complete_actions(feed), self.keys, [record_fact, *facet_facts]
            )
            .groupBy(*self.keys)
            .agg(
                count("record_id").alias("total_logs"),
                *(
                    count(column).alias(name)
                    for name, column in DISTINCT_COUNTS.items()
                ),
                *action_counts(),
            )
        )


class MerchantHours(TableJob):
    """Action, purchase and buyer counts per merchant and clock hour of ``acted_at``.

    An hour's row is inserted on its first record and updated on each later one, without waiting for
    the window to close. Records that are late, or lack a timestamp or merchant, are quarantined.
    """

    schema = schema_of(
        merchant_id=LONG,
        hour_start=MOMENT,
        n_actions=LONG,
        n_purchases=LONG,
        n_buyers=LONG,
    )
    keys = ("merchant_id", "hour_start")

    def changes(self, feed: DataFrame) -> DataFrame:
        # Avoid date_trunc, which converts through the session time zone and is affected by DST gaps.
        midnight = to_date("acted_at").cast(MOMENT)
        hour_start = midnight + make_dt_interval(hours=extract(lit("hour"), "acted_at"))
        valid_df = feed.filter(_quarantine_reason().isNull()).withColumn(
            "hour_start", hour_start
        )
        record_fact = {"record_id": col("record_id"), "action_type": col("action_type")}
        buyer_fact = {"buyer": when(is_purchase(), col("user_id"))}
        return (
            _deduplicate_facts(valid_df, self.keys, [record_fact, buyer_fact])
            .groupBy(*self.keys)
            .agg(
                count("record_id").alias("n_actions"),
                count_if(is_purchase()).alias("n_purchases"),
                count("buyer").alias("n_buyers"),
            )
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        invalid_df = feed.withColumn("reason", _quarantine_reason()).filter(
            present("reason")
        )
        quarantine_writer = build_append_writer(
            deduplicate_records(invalid_df), f"{self.folder}/set_aside"
        )
        return super().writers(feed) | {"set_aside": quarantine_writer}

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined records, deduplicated and with their ``reason``."""
        return read_appended(self.spark, f"{self.folder}/set_aside", QUARANTINE_SCHEMA)


def _quarantine_reason() -> Column:
    return (
        when(isnull("acted_at"), "no_time")
        .when(isnull("merchant_id"), "no_merchant")
        .when(is_late(), "late")
    )


def _deduplicate_facts(
    records: DataFrame, keys: Sequence[str], facts: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per distinct key and fact, with the other facts' columns set to null."""
    names = list(dict.fromkeys(name for fact in facts for name in fact))
    null = lit(None)
    structs = [
        struct(*(fact.get(name, null).alias(name) for name in names)) for fact in facts
    ]
    exploded_df = records.select(*keys, inline(array(*structs))).dropna(
        how="all", subset=names
    )
    return first_seen(exploded_df)
