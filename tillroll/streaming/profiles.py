"""Maintains the profile table by upserting from the stream of profile changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.profiles import CHANGE_ORDER, latest_changes
from tillroll.schemas import ENVELOPE, INPUT_TABLES, PROFILE
from tillroll.sources.inputs import read_location, stored_columns
from tillroll.sources.tables import INITIAL_BATCH_ID, KeyedTable
from tillroll.sources.workspace import Workspace
from tillroll.streaming.runner import start_foreach_batch


def profile_table(space: Workspace) -> KeyedTable:
    """Return the table of each user's latest change. Tombstones are retained so older changes cannot undo a delete."""
    return KeyedTable(
        space.spark,
        space.output_path("profiles"),
        INPUT_TABLES["profile_log"],
        ["user_id"],
    )


def read_profiles(space: Workspace) -> DataFrame:
    return _extract_active_profiles(profile_table(space).read())


def profiles_at(spark: SparkSession, location: str) -> DataFrame:
    """Read one profile per user from a snapshot or from any table of changes, such as the upserted profile table."""
    if "profile" in (stored_columns(spark, location) or ()):
        return _extract_active_profiles(
            latest_changes(read_location(spark, location, INPUT_TABLES["profile_log"]))
        )
    return read_location(spark, location, INPUT_TABLES["user_profiles"])


def start_profile_upserts(
    changes: DataFrame, snapshot: DataFrame, space: Workspace
) -> StreamingQuery:
    """Initialize the profile table from `snapshot` and upsert `changes`, which may arrive out of order."""
    table = profile_table(space)
    # Snapshot rows have a null position, so they sort before any change.
    initial_profiles = snapshot.withColumns(
        {"profile": F.struct(*PROFILE)} | dict.fromkeys(ENVELOPE, F.lit(None))
    )
    table.replace(initial_profiles, INITIAL_BATCH_ID)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_changes(batch)
        with table.lookup(latest, before=batch_id) as current:
            stored = current.select("user_id", F.struct(*CHANGE_ORDER).alias("stored"))
            is_newer = F.col("stored").isNull() | (
                F.struct(*CHANGE_ORDER) > F.col("stored")
            )
            table.upsert(
                latest.join(stored, "user_id", "left").filter(is_newer), batch_id
            )

    return start_foreach_batch(changes, space, "profile-upserts", upsert_batch, [table])


def _extract_active_profiles(latest_per_user: DataFrame) -> DataFrame:
    return latest_per_user.filter(F.col("profile").isNotNull()).select(
        "user_id", "profile.*"
    )
