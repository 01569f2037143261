"""The persisted profile table, with incremental merging of updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from shoptide.codes import SEGMENT_KEYS
from shoptide.functions.nulls import present
from shoptide.operators.ranking import top_k_per_group
from shoptide.sources.schemas import PROFILE_UPDATES, PROFILES
from shoptide.stores.keyed_table import KeyedTable

# A user's latest update takes precedence, with ties broken by the highest update ID.
PRECEDENCE_COLUMNS = ("changed_at", "update_id")


class ProfileStore:
    """A profile table that applies inserts, updates and erasures idempotently and in any order.

    Each row records the update that produced it, and an erasure leaves a tombstone with null age
    and gender. This allows late-arriving older updates to be detected as stale.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, PROFILE_UPDATES, ["user_id"])

    def initialise(self, profiles: DataFrame) -> None:
        """Load the initial profiles as is, including duplicates. No-op if already initialised."""
        if self.table.latest_version() < 0:
            default_metadata = dict.fromkeys(PRECEDENCE_COLUMNS, lit(None)) | {
                "erased": lit(False)
            }
            self.table.replace(0, profiles.withColumns(default_metadata))

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of updates, writing only the rows of the users it changes."""
        version = self.table.latest_version() + 1
        if version == 0:
            raise FileNotFoundError("Store the first profiles before merging updates.")
        latest_updates = top_k_per_group(
            updates, ["user_id"], list(map(desc, PRECEDENCE_COLUMNS)), 1
        )
        applied_updates = (
            self.table.read()
            .filter(present(*PRECEDENCE_COLUMNS))
            .select("user_id", struct(*PRECEDENCE_COLUMNS).alias("applied"))
        )
        newer_updates = latest_updates.join(applied_updates, "user_id", "left").filter(
            isnull("applied") | (struct(*PRECEDENCE_COLUMNS) > col("applied"))
        )
        redacted_columns = {
            name: when(~col("erased"), col(name)) for name in SEGMENT_KEYS
        }
        self.table.upsert(version, newer_updates.withColumns(redacted_columns))

    def read(self) -> DataFrame:
        """Return the current profiles. ``changed_at`` is null for those never updated."""
        return (
            self.table.read()
            .filter(~col("erased"))
            .select(*PROFILES.names, "changed_at")
        )
