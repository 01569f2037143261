"""Schemas of the stored tables. All columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
MOMENT = TimestampNTZType()


def schema_of(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns``."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for part in parts for field in part] + extra_fields)


# Source and storage schema of the log, where the merchant key is named seller_id.
USER_LOG = schema_of(
    user_id=LONG,
    item_id=LONG,
    cat_id=LONG,
    seller_id=LONG,
    brand_id=LONG,
    time_stamp=TEXT,
    action_type=INT,
)
# Log schema expected by the operators.
LOG_RENAMES = {"seller_id": "merchant_id"}
LOG = schema_of(
    **{LOG_RENAMES.get(field.name, field.name): field.dataType for field in USER_LOG}
)

PROFILES = schema_of(user_id=LONG, age_range=INT, gender=INT)
PAIRS = schema_of(user_id=LONG, merchant_id=LONG)
LABELLED_PAIRS = schema_of(PAIRS, label=INT)
LINES = schema_of(file_id=LONG, line_no=LONG, raw_line=TEXT)
RECORD_METADATA = schema_of(record_id=LONG, received_at=MOMENT, acted_at=MOMENT)
FEED = schema_of(RECORD_METADATA, USER_LOG)
PROFILE_UPDATES = schema_of(
    update_id=LONG,
    user_id=LONG,
    changed_at=MOMENT,
    erased=FLAG,
    age_range=INT,
    gender=INT,
)
BALLOTS = schema_of(
    schema_of(ballot_id=LONG),
    PAIRS,
    num_voters=INT,
    fold=INT,
    truth=INT,
    votes=ArrayType(INT),
)

ACTIVITY = schema_of(
    total_logs=LONG,
    unique_item_ids=LONG,
    categories=LONG,
    browse_days=LONG,
    one_clicks=LONG,
    shopping_carts=LONG,
    purchase_times=LONG,
    favourite_times=LONG,
)
FEATURES = schema_of(schema_of(age_range=INT, gender=INT), ACTIVITY)
FEATURE_TABLE = schema_of(LABELLED_PAIRS, FEATURES)
SCORING_TABLE = schema_of(PAIRS, FEATURES)

STORED_TABLES = {
    "user_log": USER_LOG,
    "user_info": PROFILES,
    "train_pairs": LABELLED_PAIRS,
    "test_pairs": PAIRS,
    "log_lines": LINES,
    "info_lines": LINES,
    "pair_lines": LINES,
    "log_feed": FEED,
    "profile_updates": PROFILE_UPDATES,
    "tree_votes": BALLOTS,
}
