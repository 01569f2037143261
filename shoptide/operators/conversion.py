"""Conversion funnels and sale-day lift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shoptide.codes import CLICK, PAIR_KEYS, PURCHASE, SALE_DAY, SAVE_ACTIONS
from shoptide.functions.actions import is_action, is_purchase
from shoptide.functions.days import (
    is_before_day,
    day_of_year,
    has_day_code,
    is_on_day,
    parse_day_of_year,
)
from shoptide.functions.nulls import present


def merchant_funnel(log: DataFrame) -> DataFrame:
    """Count the users per merchant who clicked, then carted or favourited, and then purchased.

    The log has no time of day, so steps on the same day are treated as being in order.
    """
    day = col("time_stamp").cast("int")
    valid_actions = log.filter(present(*PAIR_KEYS) & has_day_code())
    clicked_pairs = (
        valid_actions.filter(is_action([CLICK, PURCHASE]))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(when(~is_purchase(), day)).alias("first_click"),
            F.max(when(is_purchase(), day)).alias("last_purchase"),
        )
        .filter(present("first_click"))
    )
    # Collect days only for save actions, which are rare. Four-digit day codes bound the set size.
    saves = (
        valid_actions.filter(is_action(SAVE_ACTIONS))
        .groupBy(*PAIR_KEYS)
        .agg(collect_set(day).alias("saves"))
    )
    first_save = array_min(
        F.filter("saves", lambda save_day: save_day >= col("first_click"))
    )
    return (
        clicked_pairs.join(saves, list(PAIR_KEYS), "left")
        .withColumn("first_save", first_save)
        .groupBy("merchant_id")
        .agg(
            count("*").alias("n_clicked"),
            count("first_save").alias("n_saved"),
            count_if(col("first_save") <= col("last_purchase")).alias("n_bought"),
        )
        .withColumn("conversion", col("n_bought") / col("n_clicked"))
    )


def presale_intent_conversion(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Compute the conversion on ``day`` of previously carted or favourited items, by lead time.

    An intent is a distinct user, item and action type (cart or favourite). Its lead time is the
    number of days from its latest occurrence to ``day``.
    """
    is_presale_save = is_action(SAVE_ACTIONS) & (col("time_stamp") < day)
    intents = [
        struct(
            lit(action).alias("action_type"),
            F.min(when(is_action([action]), col("lead"))).alias("lead_days"),
        )
        for action in SAVE_ACTIONS
    ]
    return (
        log.filter(
            present("user_id", "item_id")
            & (is_presale_save | (is_purchase() & is_on_day(day)))
        )
        .withColumn("lead", parse_day_of_year(day) - day_of_year())
        .groupBy("user_id", "item_id")
        .agg(array(*intents).alias("intents"), bool_or(is_purchase()).alias("bought"))
        .select(inline("intents"), "bought")
        .filter(present("lead_days"))
        .groupBy("action_type", "lead_days")
        .agg(count("*").alias("n_intents"), count_if("bought").alias("n_bought"))
        .withColumn("conversion", col("n_bought") / col("n_intents"))
    )


def category_sale_day_lift(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Return each category's purchases on ``day`` and their ``lift`` over its prior daily average.

    The average is taken over all earlier days with any logged activity.
    """
    # count_if evaluates the predicate once per distinct day; a filter would evaluate it per row.
    n_prior_days = (
        log.select("time_stamp").distinct().agg(count_if(is_before_day(day))).scalar()
    )
    return (
        log.filter(
            is_purchase() & present("cat_id") & (is_on_day(day) | is_before_day(day))
        )
        .groupBy("cat_id")
        .agg(
            count_if(is_on_day(day)).alias("n_sale"),
            count_if(~is_on_day(day)).alias("n_earlier"),
        )
        .withColumn("lift", try_divide(col("n_sale") * n_prior_days, "n_earlier"))
    )
