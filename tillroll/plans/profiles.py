"""Customer profiles and their changelog."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import housekeeping
from tillroll.operators import enrichment, profiles
from tillroll.operators.validation import is_valid
from tillroll.plans import sql_parts as sql
from tillroll.schemas import NET, POSITION
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.profile_join import (
    processed_log_with_source,
    start_processor_with_changes,
)
from tillroll.streaming.profiles import read_profiles, start_profile_upserts
from tillroll.streaming.runner import await_all

_LATEST_CHANGES = """(
    FROM profile_log
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_offset DESC, partition_id DESC, topic DESC) = 1)"""


def profile_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a user ID and email address for each row of the customer table."""
    return profiles.from_customers(read_table(spark, data_dir, "customer"))


PROFILE_DIMENSION_SQL = """
SELECT printf('user-%02d', c_custkey + 1) AS user_id, c_name AS name, lower(c_name) || '@example.com' AS email
FROM customer"""


def compact_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the profile log to the latest message per user, dropping deleted users."""
    compacted = housekeeping.compact_profiles(
        read_table(spark, data_dir, "profile_log"), Workspace.scratch(spark)
    )
    return compacted.read().select("user_id", "profile.*", *POSITION)


COMPACT_PROFILES_SQL = f"SELECT user_id, profile.*, {sql.POSITION} FROM {_LATEST_CHANGES} WHERE profile IS NOT NULL"


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed profile changes into a copy of the profile table and return each user's merge result."""
    workspace = Workspace.scratch(spark)
    snapshot = read_table(spark, data_dir, "user_profiles")
    await_all(
        start_profile_upserts(
            stream_table(spark, data_dir, "profile_log"), snapshot, workspace
        )
    )
    return profiles.diff_with_snapshot(read_profiles(workspace), snapshot)


UPSERT_PROFILES_SQL = f"""
SELECT user_id, profile.*,
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN profile.name IS NOT DISTINCT FROM s.name AND profile.tier IS NOT DISTINCT FROM s.tier
             AND profile.email IS NOT DISTINCT FROM s.email THEN 'unchanged'
            ELSE 'updated' END AS merge_result
FROM {_LATEST_CHANGES} LEFT JOIN user_profiles s USING (user_id) WHERE profile IS NOT NULL
UNION ALL
SELECT user_id, name, tier, email, 'unchanged' FROM user_profiles ANTI JOIN profile_log USING (user_id)"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's profile history as an SCD Type 2 table, with one row per version."""
    profile_log = read_table(spark, data_dir, "profile_log")
    return housekeeping.write_profile_history(
        profile_log, Workspace.scratch(spark)
    ).read()


_PROFILE_STATES = f"""(
    FROM {sql.PROFILE_LOG}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, msg_time ORDER BY topic DESC, partition_id DESC, msg_offset DESC) = 1)"""

PROFILE_HISTORY_SQL = f"""
WITH changes AS (
    FROM {_PROFILE_STATES} QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY msg_time))
SELECT user_id, count(profile) OVER timeline AS version_no, profile.*,
       msg_time AS valid_from, lead(msg_time) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY user_id ORDER BY msg_time) QUALIFY profile IS NOT NULL"""


def join_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process orders joined with the profile change stream, so that tier updates and deletes take effect."""
    workspace = Workspace.scratch(spark)
    streams = (
        stream_table(spark, data_dir, name) for name in ("order_log", "profile_log")
    )
    pricing_tables = (
        read_table(spark, data_dir, name)
        for name in ("user_profiles", "tier_discounts")
    )
    # Both logs are complete, so there is no need to wait for late-arriving profile changes.
    await_all(
        start_processor_with_changes(
            *streams, *pricing_tables, workspace, max_wait_ms=0
        )
    )
    customer_cols = "profile_source", "customer_name", "customer_tier"
    return (
        processed_log_with_source(workspace)
        .read()
        .select(*POSITION, "user_id", "amount", *customer_cols, "discount", NET)
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each valid request using the user's profile as of the time the request was received."""
    requests = read_table(spark, data_dir, "order_requests").filter(is_valid())
    orders = requests.select(
        "request_id", "received_at", "user_id", "amount"
    ).distinct()
    enriched_df = enrichment.with_customer_as_of(
        orders, read_table(spark, data_dir, "profile_log")
    )
    return enrichment.apply_discounts(
        enriched_df, read_table(spark, data_dir, "tier_discounts")
    ).select(
        "request_id",
        "user_id",
        "amount",
        "customer_name",
        "customer_tier",
        "discount",
        NET,
    )


ENRICH_AS_OF_SQL = f"""
WITH named AS (
    SELECT r.*, p.profile.name, p.profile.tier
    FROM (FROM {sql.REQUESTS} WHERE {sql.IS_VALID}) r
    ASOF LEFT JOIN {_PROFILE_STATES} p ON r.user_id = p.user_id AND r.received_at >= p.msg_time)
SELECT request_id, user_id, amount, {sql.PRICE_FIELDS} FROM {sql.priced("named")}"""
