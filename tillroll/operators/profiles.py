"""Current state and history of customer profiles, built from a change log where a null profile marks a delete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.logs import latest_by_key
from tillroll.operators.sequences import Running, Sequences
from tillroll.schemas import POSITION, PROFILE

# The latest change is determined by log position, not by the producer's timestamp.
CHANGE_ORDER = ("msg_offset", "partition_id", "topic")
EMAIL_DOMAIN = "example.com"


def from_customers(customers: DataFrame) -> DataFrame:
    """Derive a user id, name and email address for each row of a customer table with zero-based keys."""
    return customers.select(
        F.format_string("user-%02d", F.col("c_custkey") + 1).alias("user_id"),
        F.col("c_name").alias("name"),
        F.concat(F.lower("c_name"), F.lit(f"@{EMAIL_DOMAIN}")).alias("email"),
    )


def latest_changes(profile_log: DataFrame) -> DataFrame:
    """Return the latest message for each user, including deletes."""
    return latest_by_key(profile_log, ["user_id"], CHANGE_ORDER)


def compact_profile_log(profile_log: DataFrame) -> DataFrame:
    """Return the latest message for each user, excluding deleted users."""
    return latest_changes(profile_log).filter(F.col("profile").isNotNull())


def diff_with_snapshot(profiles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add a `merge_result` marking each profile as inserted, updated or unchanged relative to `snapshot`."""
    existing = snapshot.select("user_id", F.struct(*PROFILE).alias("former"))
    merge_result = (
        F.when(F.col("former").isNull(), "inserted")
        .when(F.col("former") == F.struct(*PROFILE), "unchanged")
        .otherwise("updated")
    )
    return profiles.join(existing, "user_id", "left").select(
        *profiles.columns, merge_result.alias("merge_result")
    )


def build_history(profile_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per profile version, effective from `valid_from` until `valid_to`."""
    states = latest_by_key(profile_log, ["user_id", "msg_time"], POSITION).select(
        "user_id", "msg_time", "profile"
    )
    timeline = Sequences(profile_log, ["user_id"], ["msg_time"])
    profile = F.col("profile")
    previous = F.col("previous.profile")
    changes = timeline.running(
        states, previous=Running.last(F.struct(profile)).before()
    )
    changes = timeline.running(
        changes.filter(~profile.eqNullSafe(previous)),
        opened=Running.count(profile.isNotNull()),
    )

    # A change opens a version unless it is a delete, and closes one unless it follows a delete.
    opened_version = F.when(profile.isNotNull(), F.col("opened"))
    closed_version = F.when(
        previous.isNotNull(), F.col("opened") - profile.isNotNull().cast("int")
    )
    boundaries = changes.select(
        "*",
        F.posexplode(F.array(opened_version, closed_version)).alias(
            "side", "version_no"
        ),
    )
    is_start = F.col("side") == 0
    return (
        boundaries.filter(F.col("version_no").isNotNull())
        .groupBy("user_id", "version_no")
        .agg(
            F.max(F.when(is_start, profile)).alias("profile"),
            F.min("msg_time").alias("valid_from"),
            F.max(F.when(~is_start, F.col("msg_time"))).alias("valid_to"),
        )
        .select("user_id", "version_no", "profile.*", "valid_from", "valid_to")
    )
