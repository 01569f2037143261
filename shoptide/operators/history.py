"""Point-in-time repeat-buyer examples derived from the log, as of each pair's first purchase day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, get, lit, sort_array

from shoptide.codes import PAIR_KEYS
from shoptide.functions.days import DATES, day_of_year, parse_day_of_year
from shoptide.operators.activity import complete_actions, count_pair_actions
from shoptide.operators.features import FeatureSource
from shoptide.operators.joins import salted_join
from shoptide.operators.loyalty import pair_purchases
from shoptide.operators.pair_load import PairLoad, pair_hash_bucket
from shoptide.sources.schemas import FEATURES
from shoptide.sources.scratch import materialize

TIMING_COLUMNS = ("first_day", "days_to_repeat", "days_observed")


def first_purchase_features(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each purchasing pair's ten features as of its ``first_day``, ignoring later actions.

    ``days_to_repeat`` counts days to the pair's next purchase day (null if there is none), and
    ``days_observed`` to the log's last date. Actions without a valid date are excluded.
    """
    dated_log = log.filter(col("time_stamp").isin(*DATES))
    load, last_day = _load_and_last_day(dated_log)
    # The collected set is bounded at 365 days per pair.
    purchase_days = sort_array(collect_set(day_of_year())).alias("days")
    first_day, second_day = (get("days", index) for index in (0, 1))
    first_purchases = materialize(
        pair_purchases(dated_log)
        .groupBy(*PAIR_KEYS)
        .agg(purchase_days)
        .select(
            *PAIR_KEYS,
            get(lit(list(DATES)), first_day - 1).alias("first_day"),
            (second_day - first_day).alias("days_to_repeat"),
            (last_day - first_day).alias("days_observed"),
        )
    )
    cutoff_days = first_purchases.select(*PAIR_KEYS, "first_day")
    actions = salted_join(
        complete_actions(dated_log), cutoff_days, PAIR_KEYS, is_hot=load.is_hot()
    )
    as_of_actions = actions.filter(col("time_stamp") <= col("first_day"))
    source = FeatureSource(count_pair_actions(as_of_actions, load), profiles)
    return source.scoring_features(first_purchases, keep=TIMING_COLUMNS).select(
        *PAIR_KEYS, *TIMING_COLUMNS, *FEATURES.names
    )


def _load_and_last_day(dated_log: DataFrame) -> tuple[PairLoad, int]:
    """Compute the load and last day in one pass. Dates are cast, as a string max forces a sort."""
    max_date = F.max(col("time_stamp").try_cast("int"))
    bucket_stats = (
        dated_log.groupBy(pair_hash_bucket()).agg(count("*"), max_date).collect()
    )
    last_day = max(
        (parse_day_of_year(f"{date:04d}") for _, _, date in bucket_stats), default=0
    )
    return (
        PairLoad.of_slots({bucket: size for bucket, size, _ in bucket_stats}),
        last_day,
    )
