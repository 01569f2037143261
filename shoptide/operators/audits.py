"""Data quality audits: rows dropped by cleaning, and inputs that violate report assumptions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    to_date,
    try_divide,
    when,
)

from shoptide.codes import PAIR_KEYS, SEGMENT_KEYS
from shoptide.functions.actions import is_late, is_purchase
from shoptide.functions.days import DATES
from shoptide.functions.nulls import null_count, present
from shoptide.functions.profiles import is_valid_profile
from shoptide.operators.demographics import count_profile_copies
from shoptide.operators.features import feature_array
from shoptide.operators.joins import prefilter_by_keys, skew_join
from shoptide.sources.schemas import FEATURES, LABELLED_PAIRS, LOG, TEXT, schema_of
from shoptide.sources.scratch import materialize
from shoptide.sources.tables import small_table


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null counts with one row per column of each table, including empty tables.

    ``n_rows`` and ``n_dropped`` (rows with any null) are table-level counts. ``n_null`` counts the
    column's nulls, and ``n_only_null`` counts the rows where it is the only null column.
    """
    return reduce(
        DataFrame.union,
        (_count_missing_values(df, name) for name, df in tables.items()),
    )


def _count_missing_values(df: DataFrame, table_name: str) -> DataFrame:
    nulls = col("nulls")
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(nulls > 0).alias("n_dropped"),
            count_if(isnull(column)).alias("n_null"),
            count_if(isnull(column) & (nulls == 1)).alias("n_only_null"),
        )
        for column in df.columns
    ]
    with_null_counts = df.withColumn("nulls", null_count(*df.columns))
    return with_null_counts.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def profile_key_conflicts(profiles: DataFrame) -> DataFrame:
    """Return the users with more than one profile row.

    ``n_versions`` counts their distinct rows, so 1 means exact duplicates. ``n_valid`` is how many
    times the user is counted in the buyer shares, and ``n_complete`` in the feature table.
    """
    copies = col("copies")
    return (
        count_profile_copies(profiles.filter(present("user_id")))
        .groupBy("user_id")
        .agg(
            F.sum(copies).alias("n_rows"),
            count("*").alias("n_versions"),
            F.sum(when(is_valid_profile(), copies).otherwise(0)).alias("n_valid"),
            F.sum(when(present(*SEGMENT_KEYS), copies).otherwise(0)).alias(
                "n_complete"
            ),
        )
        .filter(col("n_rows") > 1)
    )


def pair_coverage(
    labelled: DataFrame, unlabelled: DataFrame, log: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count pair rows by their first missing feature input, as ``kind, status, n, ratio``."""

    def tag_pairs(pairs: DataFrame, kind: str, required_cols: list[str]) -> DataFrame:
        return pairs.select(
            lit(kind).alias("kind"), *PAIR_KEYS, present(*required_cols).alias("whole")
        )

    pairs = tag_pairs(labelled, "train", LABELLED_PAIRS.names).union(
        tag_pairs(unlabelled, "test", PAIR_KEYS)
    )
    profile_flags = profiles.groupBy("user_id").agg(
        bool_or(present(*SEGMENT_KEYS)).alias("profile")
    )
    filtered_log = prefilter_by_keys(log, pairs, PAIR_KEYS)
    log_flags = filtered_log.groupBy(*PAIR_KEYS).agg(
        bool_or(present(*LOG.names)).alias("action")
    )
    status = (
        when(~col("whole"), "null_field")
        .when(isnull("profile"), "no_profile")
        .when(~col("profile"), "incomplete_profile")
        .when(isnull("action"), "no_log")
        .when(~col("action"), "incomplete_log")
        .otherwise("usable")
    )
    joined = skew_join(
        skew_join(pairs, profile_flags, "user_id", "left"), log_flags, PAIR_KEYS, "left"
    )
    counts = joined.groupBy("kind", status.alias("status")).agg(count("*").alias("n"))
    return counts.withColumn(
        "ratio", col("n") / F.sum("n").over(Window.partitionBy("kind"))
    )


def label_conflicts(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Return the labelled pairs that are duplicated or also appear in the scoring set.

    A pair labelled with both classes gives no training signal, and a pair in both tables leaks its
    label to the model that scores it.
    """
    label_counts = (
        labelled.filter(present(*LABELLED_PAIRS.names))
        .groupBy(*PAIR_KEYS)
        .agg(
            count_if(col("label") != 0).alias("n_positive"),
            count_if(col("label") == 0).alias("n_negative"),
        )
    )
    scoring_pairs = unlabelled.select(
        *PAIR_KEYS, lit(True).alias("also_unlabelled")
    ).distinct()
    return (
        label_counts.join(scoring_pairs, list(PAIR_KEYS), "left")
        .fillna(False, ["also_unlabelled"])
        .filter((col("n_positive") + col("n_negative") > 1) | col("also_unlabelled"))
    )


def daily_coverage(log: DataFrame) -> DataFrame:
    """Count actions and purchases for every date from the first logged date to the last.

    Dates with no log rows are zero-filled, whereas a plain ``groupBy`` would omit them.
    """
    counts = log.groupBy("time_stamp").agg(
        count("*").alias("n_actions"), count_if(is_purchase()).alias("n_purchases")
    )
    calendar = small_table(log.sparkSession, zip(DATES), schema_of(time_stamp=TEXT))
    logged_date = when(present("n_actions"), col("time_stamp"))
    window = Window.partitionBy()
    in_span = col("time_stamp").between(
        F.min(logged_date).over(window), F.max(logged_date).over(window)
    )
    days = calendar.join(counts, "time_stamp", "left").withColumn("in_span", in_span)
    return days.filter("in_span").drop("in_span").fillna(0)


def crawler_suspects(log: DataFrame, multiplier: float = 10) -> DataFrame:
    """Return users with no purchases and at least ``multiplier`` times the mean actions per user.

    ``ratio`` is the user's share of all actions with a non-null ``user_id``.
    """
    user_counts = materialize(
        log.filter(present("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_actions"), count_if(is_purchase()).alias("n_purchases")
        )
    )
    total, average = (
        user_counts.agg(agg_fn("n_actions")).scalar() for agg_fn in (F.sum, avg)
    )
    suspects = user_counts.filter(
        (col("n_purchases") == 0) & (col("n_actions") >= multiplier * average)
    )
    return suspects.select(
        "user_id", "n_actions", (col("n_actions") / total).alias("ratio")
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Count records per received date, and how many were redelivered, late or had no event time."""
    records = feed.groupBy("record_id", "received_at", "acted_at").count()
    return records.groupBy(to_date("received_at").alias("received_on")).agg(
        count("*").alias("n_records"),
        count_if(col("count") > 1).alias("n_redelivered"),
        count_if(is_late()).alias("n_late"),
        count_if(isnull("acted_at")).alias("n_untimed"),
    )


def feature_drift(weighted_rows: DataFrame, scoring_features: DataFrame) -> DataFrame:
    """Return each feature's training mean, scoring mean and distribution ``distance``.

    The distance is the Kolmogorov-Smirnov statistic: the maximum difference between the two
    empirical CDFs, from 0 (identical) to 1 (fully separated). It is null if either input is empty.
    """
    datasets = "training", "scoring"
    training_df = weighted_rows.select("features", "copies", lit(0))
    combined = training_df.union(
        scoring_features.select(feature_array(), lit(0), lit(1))
    )
    histogram = (
        combined.toDF("features", *datasets)
        .select(*datasets, posexplode("features").alias("place", "value"))
        .groupBy(get(lit(FEATURES.names), "place").alias("feature"), "value")
        .agg(*(F.sum(dataset).alias(dataset) for dataset in datasets))
    )
    window = Window.partitionBy("feature")
    training_cdf, scoring_cdf = (
        try_divide(
            F.sum(dataset).over(window.orderBy("value")), F.sum(dataset).over(window)
        )
        for dataset in datasets
    )
    means = [
        try_divide(F.sum(col(dataset) * col("value")), F.sum(dataset)).alias(
            f"mean_{dataset}"
        )
        for dataset in datasets
    ]
    cdf_gaps = histogram.withColumn("gap", F.abs(training_cdf - scoring_cdf))
    return cdf_gaps.groupBy("feature").agg(*means, F.max("gap").alias("distance"))
