"""Predicates on action log rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from shoptide.codes import PURCHASE


def is_action(actions: Sequence[int]) -> Column:
    """Return whether the action type is one of ``actions``."""
    return col("action_type").isin(*actions)


def is_purchase() -> Column:
    """Return whether the action is a purchase."""
    return col("action_type") == PURCHASE


def one_day_interval() -> Column:
    """Return a 24-hour interval."""
    return expr("INTERVAL 24 HOURS")


def is_late() -> Column:
    """Return whether a feed record arrived more than 24 hours after its event time. Never null."""
    return coalesce(
        col("received_at") > col("acted_at") + one_day_interval(), lit(False)
    )
