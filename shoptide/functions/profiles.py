"""Profile predicates used by the reports. Each evaluates to true or false, never null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

from shoptide.codes import SEGMENT_KEYS, UNKNOWN_AGE, UNKNOWN_GENDER, YOUNG_AGES
from shoptide.functions.nulls import present


def is_young(young_ages: Sequence[int] = YOUNG_AGES) -> Column:
    """Return whether the profile's age code is in ``young_ages``, regardless of gender."""
    return present("age_range") & col("age_range").isin(*young_ages)


def is_not_young(young_ages: Sequence[int] = YOUNG_AGES) -> Column:
    """Return whether the profile has a gender and a single-digit age code not in ``young_ages``.

    This is not the negation of :func:`is_young`: a profile that is incomplete or has an
    out-of-range age code can match neither, while the "unknown" age 0 counts as not young.
    """
    age = col("age_range")
    return present(*SEGMENT_KEYS) & age.between(0, 9) & ~age.isin(*young_ages)


def is_valid_profile() -> Column:
    """Return whether both age and gender are known, as required for demographic shares."""
    is_known = (col("age_range") != UNKNOWN_AGE) & (col("gender") != UNKNOWN_GENDER)
    return present(*SEGMENT_KEYS) & is_known
