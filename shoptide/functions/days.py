"""Date helpers for the log's ``time_stamp`` column, an MMdd string that may be malformed."""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, substring, when

# The log has no year, so assume a non-leap year.
MONTH_LENGTHS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
DAYS_BEFORE_MONTH = list(accumulate(MONTH_LENGTHS[:-1], initial=0))
DATES = tuple(
    f"{month_number:02d}{day:02d}"
    for month_number, length in enumerate(MONTH_LENGTHS, start=1)
    for day in range(1, length + 1)
)


def is_on_day(day: str) -> Column:
    """Return whether ``time_stamp`` exactly matches ``day``."""
    return col("time_stamp") == day


def has_day_code() -> Column:
    """Return whether ``time_stamp`` is four ASCII digits, and so sorts correctly as a string."""
    return col("time_stamp").rlike(r"\A[0-9]{4}\z")


def is_before_day(day: str) -> Column:
    """Return whether ``time_stamp`` is four ASCII digits and precedes ``day``."""
    return (col("time_stamp") < day) & has_day_code()


def month() -> Column:
    """Parse the first two characters of ``time_stamp`` as the month number."""
    return substring("time_stamp", 1, 2).try_cast("int")


def day_of_year() -> Column:
    """Return the day of year (1 to 365), or null if ``time_stamp`` is not a valid date."""
    day_of_month = substring("time_stamp", 3, 2).try_cast("int")
    month_index = month() - 1
    is_valid = day_of_month.between(1, get(lit(MONTH_LENGTHS), month_index))
    return when(
        has_day_code() & is_valid,
        get(lit(DAYS_BEFORE_MONTH), month_index) + day_of_month,
    )


def parse_day_of_year(day: str) -> int:
    """Return the day of year for a valid MMdd string, matching :func:`day_of_year`."""
    return DATES.index(day) + 1
