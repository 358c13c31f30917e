"""Enrich orders with customer details, tier discounts and net prices.

No join here uses a broadcast hint. Spark broadcasts a dimension table when its statistics show it is small enough;
otherwise, adaptive query execution splits a hot user's skewed partition across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.functions.text import coalesce_unknown
from tillroll.functions.times import current_iso_timestamp
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.profiles import CHANGE_ORDER
from tillroll.operators.sequences import Running, as_of
from tillroll.schemas import NET, POSITION

PROCESSOR_VERSION = "processor-v1"


def with_customer(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `customer_name` and `customer_tier` from `profiles`, which must have one row per user."""
    current_profiles = profiles.select(
        "user_id", F.struct("name", "tier").alias("profile")
    )
    return _flatten_profile(orders.join(current_profiles, "user_id", "left"))


def with_customer_as_of(requests: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Add the customer's name and tier from the profile log, as of the time each request was received."""
    # A delete becomes a profile with null fields, which supersedes the previous one like any other change.
    profile = F.struct("profile.name", "profile.tier").alias("profile")
    changes = deduplicate_messages(
        profile_log, "user_id", F.col("msg_time").alias("received_at"), profile
    )
    tiebreakers = [*POSITION, "request_id"]
    return _flatten_profile(
        as_of(
            requests,
            changes,
            ["user_id"],
            "received_at",
            tiebreakers,
            profile=Running.last("profile"),
        )
    )


def with_customer_at_send_time(
    orders: DataFrame, changes: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Add the name and tier from the latest change at or before each order's timestamp, falling back to `snapshot`.

    `profile_source` records the origin: 'change', 'deleted', 'snapshot' or 'none'. Both logs must be deduplicated.
    """
    events = changes.select(
        "user_id",
        "msg_time",
        *POSITION,
        F.struct(*CHANGE_ORDER, "profile").alias("change")
    )
    joined = as_of(
        orders, events, ["user_id"], "msg_time", POSITION, change=Running.max("change")
    )
    fallback = snapshot.select(
        "user_id", F.struct("name", "tier", "email").alias("stored")
    )
    source = """case when change.profile is not null then 'change' when change is not null then 'deleted'
                     when stored is not null then 'snapshot' else 'none' end"""
    profile_cols = {
        "profile": F.expr("if(change is null, stored, change.profile)"),
        "profile_source": F.expr(source),
    }
    return _flatten_profile(
        joined.join(fallback, "user_id", "left").withColumns(profile_cols)
    ).drop("change", "stored")


def with_tier_rate(
    orders: DataFrame, discounts: DataFrame, name: str = "discount"
) -> DataFrame:
    """Add the discount rate for each order's `customer_tier` as the column `name`, defaulting to 0."""
    rates = discounts.select(
        F.col("tier").alias("customer_tier"), F.col("discount").alias("_rate")
    )
    return (
        orders.join(rates, "customer_tier", "left")
        .withColumn(name, F.coalesce("_rate", F.lit(0.0)))
        .drop("_rate")
    )


def apply_discounts(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Add the tier's `discount`, the net price and the version of the pricing rules."""
    net = round_money(F.col("amount") * (1 - F.col("discount")))
    return with_tier_rate(orders, discounts).withColumns(
        {NET: net, "processor_version": F.lit(PROCESSOR_VERSION)}
    )


def enrich(orders: DataFrame, profiles: DataFrame, discounts: DataFrame) -> DataFrame:
    """Convert orders to processed orders without dropping or duplicating rows."""
    return with_processed_at(
        apply_discounts(with_customer(orders, profiles), discounts)
    )


def with_processed_at(orders: DataFrame) -> DataFrame:
    return orders.withColumn("processed_at", current_iso_timestamp())


def _flatten_profile(orders: DataFrame) -> DataFrame:
    columns = {
        "customer_name": coalesce_unknown("profile.name"),
        "customer_tier": coalesce_unknown("profile.tier"),
    }
    return orders.withColumns(columns).drop("profile")
