"""Code values and key columns of the marketplace tables."""

# Days are MMdd strings, without a year.
SALE_DAY = "1111"

# Values of action_type.
CLICK, CART, PURCHASE, FAVOURITE = 0, 1, 2, 3
ACTIONS = (CLICK, CART, PURCHASE, FAVOURITE)
ENGAGEMENT_ACTIONS = (CART, PURCHASE, FAVOURITE)
SAVE_ACTIONS = (CART, FAVOURITE)

# Profile codes: the age buckets under 30, and the sentinel values for "unknown".
YOUNG_AGES = (1, 2, 3)
UNKNOWN_AGE = 0
UNKNOWN_GENDER = 2

# Key columns for a user-merchant pair and for a demographic segment.
PAIR_KEYS = ("user_id", "merchant_id")
SEGMENT_KEYS = ("age_range", "gender")
