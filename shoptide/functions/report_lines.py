"""Line formatting for the text reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, format_string, lit, when

# Formats expected by downstream consumers. The Chinese labels mean merchant id, count,
# gender, age bucket and share.
RANK_LINE_FORMAT = "%d:%s,%d"
MERCHANT_LINE_FORMAT = "商家id:%s,次数:%d"
GENDER_LINE_FORMAT = "性别:%s,比例:%s"
AGE_LINE_FORMAT = "年龄段:%s,比例:%s"


def _string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def format_rank_line() -> Column:
    """Format ``rank, item_id, n`` as a report line. A null item becomes an empty string."""
    return format_string(RANK_LINE_FORMAT, "rank", _string_or_empty("item_id"), "n")


def format_merchant_line() -> Column:
    """Format ``merchant_id, n`` as a report line."""
    return format_string(MERCHANT_LINE_FORMAT, _string_or_empty("merchant_id"), "n")


def format_share_line() -> Column:
    """Format ``dim, bucket, ratio`` as a report line, with the ratio at full precision."""
    values = _string_or_empty("bucket"), _string_or_empty("ratio")
    gender_line = format_string(GENDER_LINE_FORMAT, *values)
    age_line = format_string(AGE_LINE_FORMAT, *values)
    return when(col("dim") == "gender", gender_line).otherwise(age_line)
