"""The ten repeat-buyer features of a user-merchant pair: age, gender and eight activity counts.

Input rows with a null in any column are dropped. Duplicate rows and unexpected codes are kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from shoptide.codes import PAIR_KEYS, SEGMENT_KEYS, UNKNOWN_AGE, UNKNOWN_GENDER
from shoptide.functions.nulls import present
from shoptide.functions.votes import as_sign
from shoptide.operators.activity import complete_actions, count_pair_actions
from shoptide.operators.demographics import count_profile_copies
from shoptide.operators.joins import prefilter_by_keys, skew_join
from shoptide.sources.schemas import (
    ACTIVITY,
    FEATURE_TABLE,
    FEATURES,
    LABELLED_PAIRS,
    PROFILES,
    SCORING_TABLE,
)
from shoptide.sources.scratch import materialize

# These counts default to 0 for a pair with no actions. The other three stay null, which excludes
# the pair from training.
ZERO_FILL_COLUMNS = [
    "categories",
    "one_clicks",
    "shopping_carts",
    "purchase_times",
    "favourite_times",
]


@dataclass(frozen=True)
class FeatureSource:
    """The per-pair activity counts and user profiles that features are built from."""

    activity: DataFrame
    profiles: DataFrame

    @classmethod
    def for_pairs(
        cls, pairs: DataFrame, log: DataFrame, profiles: DataFrame
    ) -> "FeatureSource":
        """Build a source for ``pairs``, filtering out other pairs' actions before aggregating."""
        return cls(
            count_pair_actions(
                prefilter_by_keys(complete_actions(log), pairs, PAIR_KEYS)
            ),
            profiles,
        )

    @classmethod
    def for_both(
        cls,
        labelled: DataFrame,
        unlabelled: DataFrame,
        log: DataFrame,
        profiles: DataFrame,
    ) -> "FeatureSource":
        """Materialize the counts for both training and scoring, so the log is scanned only once."""
        pairs = labelled.select(*PAIR_KEYS).union(unlabelled.select(*PAIR_KEYS))
        return cls(materialize(cls.for_pairs(pairs, log, profiles).activity), profiles)

    def feature_table(self, labelled: DataFrame) -> DataFrame:
        """Return one row per combination of labelled pair row and matching profile row.

        A pair with no profile keeps one row, with null age and gender.
        """
        pairs = _select_complete_rows(labelled, LABELLED_PAIRS.names)
        profiles = _select_complete_rows(self.profiles, PROFILES.names)
        pair_activity = skew_join(pairs, self.activity, PAIR_KEYS, "left").fillna(
            0, ZERO_FILL_COLUMNS
        )
        # An outer join cannot split a skewed user with many profile rows, but an inner join can.
        # Add a null placeholder profile for each user without one, so an inner join loses no rows.
        users = pairs.select("user_id").distinct()
        unmatched_users = users.join(
            profiles.select("user_id").distinct(), "user_id", "left_anti"
        )
        padded_profiles = profiles.unionByName(
            unmatched_users, allowMissingColumns=True
        )
        return skew_join(pair_activity, padded_profiles, "user_id").select(
            *FEATURE_TABLE.names
        )

    def weighted_training_rows(self, labelled: DataFrame) -> DataFrame:
        """Return the feature table's :func:`training_rows`, deduplicated with a ``copies`` weight.

        Duplicate pairs and profiles multiply the weight instead of fanning out the join.
        """
        pairs = (
            _select_complete_rows(labelled, LABELLED_PAIRS.names)
            .groupBy(*LABELLED_PAIRS.names)
            .count()
        )
        profiles = count_profile_copies(
            _select_complete_rows(self.profiles, PROFILES.names)
        )
        joined = skew_join(
            pairs.join(self.activity, list(PAIR_KEYS)), profiles, "user_id"
        )
        copies = col("count") * col("copies")
        return joined.select(*_training_columns(), copies.alias("copies"))

    def scoring_features(
        self, unlabelled: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return exactly one row of non-null features for each distinct pair.

        If a user has several profiles, the one with the lowest age, then gender, is used. Missing
        profiles default to the unknown codes, and missing counts to 0. The columns in ``keep`` are
        passed through unchanged, including nulls, and must have one value per pair.
        """
        pairs = (
            unlabelled.select(*PAIR_KEYS, *keep).filter(present(*PAIR_KEYS)).distinct()
        )
        pair_activity = pairs.join(self.activity, list(PAIR_KEYS), "left").fillna(
            0, ACTIVITY.names
        )
        deduplicated_profiles = (
            _select_complete_rows(self.profiles, PROFILES.names)
            .groupBy("user_id")
            .agg(F.min(struct(*SEGMENT_KEYS)).alias("profile"))
            .select("user_id", "profile.*")
        )
        return (
            skew_join(pair_activity, deduplicated_profiles, "user_id", "left")
            .fillna({"age_range": UNKNOWN_AGE, "gender": UNKNOWN_GENDER})
            .select(*SCORING_TABLE.names, *keep)
        )


def pair_features(pairs: DataFrame, log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the :meth:`FeatureSource.feature_table` for labelled pairs."""
    return FeatureSource.for_pairs(pairs, log, profiles).feature_table(pairs)


def weighted_training_rows(
    pairs: DataFrame, log: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the :meth:`FeatureSource.weighted_training_rows` for labelled pairs."""
    return FeatureSource.for_pairs(pairs, log, profiles).weighted_training_rows(pairs)


def scoring_features(
    pairs: DataFrame, log: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build the :meth:`FeatureSource.scoring_features` for labelled or unlabelled pairs."""
    return FeatureSource.for_pairs(pairs, log, profiles).scoring_features(pairs)


def training_rows(feature_table: DataFrame) -> DataFrame:
    """The complete rows as ``user_id, merchant_id, truth, features``.

    ``truth`` is -1 for label 0 and 1 for any other label.
    """
    return _select_complete_rows(feature_table, FEATURE_TABLE.names).select(
        *_training_columns()
    )


def feature_array() -> Column:
    """Assemble the ten features into an array of doubles, without scaling or encoding."""
    return array(*FEATURES.names).cast("array<double>")


def _training_columns() -> list[Column | str]:
    return [
        *PAIR_KEYS,
        as_sign(col("label") != 0).alias("truth"),
        feature_array().alias("features"),
    ]


def _select_complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).filter(present(*columns))
