"""Cumulative spend per user and VIP threshold alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, is_positive, money_text, to_cents
from tillroll.operators.joins import join_aggregates
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.sequences import Running, running
from tillroll.schemas import ENVELOPE, NET, POSITION, TIME_ORDER
from tillroll.session import materialize

# Both thresholds are in pounds and exclusive.
VIP_THRESHOLD = 50.0
HIGH_VALUE_THRESHOLD = 5.0
VIP_ALERT_TYPE = "VIP_THRESHOLD"


def filter_paid_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a user id and a positive net amount, adding that amount as `cents`. Does not deduplicate."""
    return orders.filter(F.col("user_id").isNotNull() & is_positive(NET)).withColumn(
        "cents", to_cents(NET)
    )


def payments(orders: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated paid orders with their position, timestamp, user id, cents and `columns`."""
    return deduplicate_messages(
        filter_paid_orders(orders), "msg_time", "user_id", "cents", *columns
    )


def spend_by_user(orders: DataFrame) -> DataFrame:
    """Return each paying user's total spend as `spent_cents`."""
    return (
        deduplicate_messages(filter_paid_orders(orders), "user_id", "cents")
        .groupBy("user_id")
        .agg(F.sum("cents").alias("spent_cents"))
    )


def filter_high_value(
    orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Keep orders with a finite, positive net amount above `threshold`. Does not deduplicate."""
    return orders.filter(is_positive(NET) & (F.col(NET) > threshold))


def running_spend(orders: DataFrame, threshold: float = VIP_THRESHOLD) -> DataFrame:
    """Return each paid order with the user's cumulative spend up to and including that order."""
    lifetime_spend = from_cents("spent")
    return running(
        payments(orders), ["user_id"], TIME_ORDER, spent=Running.sum("cents")
    ).select(
        *POSITION,
        "user_id",
        from_cents("cents").alias("net"),
        lifetime_spend.alias("lifetime_spend"),
        (lifetime_spend > threshold).alias("is_vip"),
    )


def threshold_crossings(
    customer_payments: DataFrame, threshold: float, opening_cents: Column
) -> DataFrame:
    """Return each user's first payment that takes `opening_cents` plus their running total above `threshold`.

    Running totals never decrease, so at most one payment per user crosses the threshold.
    """
    running_totals = running(
        customer_payments,
        ["user_id"],
        TIME_ORDER,
        spent=Running.sum("cents").before(),
        orders_needed=Running.count(),
    )
    previous_cents = opening_cents + F.coalesce("spent", F.lit(0.0))
    lifetime_spend = from_cents(previous_cents + F.col("cents"))
    return (
        running_totals.filter(
            (from_cents(previous_cents) <= threshold) & (lifetime_spend > threshold)
        )
        .withColumns(
            {
                "alert_type": F.lit(VIP_ALERT_TYPE),
                "name": F.col("customer_name"),
                "lifetime": lifetime_spend,
            }
        )
        .drop("spent")
    )


def vip_alerts(orders: DataFrame, threshold: float = VIP_THRESHOLD) -> DataFrame:
    """Return one alert per user whose lifetime spend exceeds `threshold`, with the triggering order's envelope."""
    customer_payments = payments(orders, "customer_name")
    vips = (
        customer_payments.groupBy("user_id")
        .agg(F.sum("cents").alias("spent"))
        .filter(from_cents("spent") > threshold)
    )
    vip_payments = materialize(
        join_aggregates(customer_payments, vips, ["user_id"], "left_semi")
    )
    crossings = threshold_crossings(vip_payments, threshold, F.lit(0.0))
    return crossings.select(
        *ENVELOPE,
        "alert_type",
        "user_id",
        "name",
        "lifetime",
        "orders_needed",
        alert_message().alias("message"),
    )


def alert_message() -> Column:
    """Format the staff-facing alert message from the `name` and `lifetime` columns."""
    name = F.coalesce("name", F.lit("None"))
    return F.format_string(
        "VIP ALERT: %s reached £%s lifetime spend", name, money_text("lifetime")
    )
