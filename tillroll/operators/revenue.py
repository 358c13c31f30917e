"""Revenue reports over processed orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import (
    from_cents,
    is_finite,
    is_positive,
    to_cents,
    sum_pounds_or_zero,
)
from tillroll.functions.text import coalesce_unknown
from tillroll.functions.times import utc_day, utc_week
from tillroll.operators.enrichment import with_tier_rate
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.spend import HIGH_VALUE_THRESHOLD
from tillroll.schemas import NET


def reconcile_revenue(orders: DataFrame) -> DataFrame:
    """Compare daily revenue between the per-user and per-category windows, including amounts counted by only one."""
    cents = F.col("cents")
    in_category_window = F.col("has_category")
    in_user_window = F.col("has_user") & (cents > 0)
    return (
        deduplicate_messages(
            orders,
            utc_day("msg_time").alias("order_day"),
            F.col("user_id").isNotNull().alias("has_user"),
            F.col("category").isNotNull().alias("has_category"),
            to_cents(NET).alias("cents"),
        )
        .groupBy("order_day")
        .agg(
            F.count("*").alias("orders"),
            sum_pounds_or_zero(F.when(in_user_window, cents)).alias("user_revenue"),
            sum_pounds_or_zero(F.when(in_category_window, cents)).alias(
                "category_revenue"
            ),
            sum_pounds_or_zero(
                F.when(in_user_window & ~in_category_window, cents)
            ).alias("only_in_user"),
            sum_pounds_or_zero(
                F.when(in_category_window & ~in_user_window, cents)
            ).alias("only_in_category"),
        )
    )


def rollup(
    orders: DataFrame, high_value_threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Roll up orders, users and revenue from day, category and tier (`grain` 3) to the grand total (`grain` 0).

    Orders are pre-aggregated per user, so those aggregates rather than raw orders are replicated for the four grains.
    """
    dimensions = ["order_day", "category", "customer_tier"]
    per_user = (
        deduplicate_messages(
            orders,
            utc_day("msg_time").alias("order_day"),
            coalesce_unknown("category").alias("category"),
            coalesce_unknown("customer_tier").alias("customer_tier"),
            "user_id",
            to_cents(NET).alias("cents"),
        )
        .groupBy(*dimensions, "user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("cents").alias("cents"),
            F.count_if(from_cents("cents") > high_value_threshold).alias(
                "high_value_orders"
            ),
        )
    )
    measures = {
        "orders": F.sum("orders"),
        "users": F.count_distinct("user_id"),
        "revenue": sum_pounds_or_zero("cents"),
        "high_value_orders": F.sum("high_value_orders"),
    }
    grain = len(dimensions) - F.bit_count(F.grouping_id())
    labels = (
        F.coalesce(F.col(name).cast("string"), F.lit("ALL")).alias(name)
        for name in dimensions
    )
    return (
        per_user.rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", *labels, *measures)
    )


def discount_cost(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Report discount cost and the number of orders whose rate differs from their tier's, per week and tier."""
    amount = F.col("amount")
    net = F.col(NET)
    discount = F.col("discount")
    sales = deduplicate_messages(
        orders.filter(is_positive(amount) & is_finite(net)),
        utc_week("msg_time").alias("week_start"),
        coalesce_unknown("customer_tier").alias("customer_tier"),
        amount,
        net,
        discount,
    )
    per_rate = sales.groupBy("week_start", "customer_tier", discount).agg(
        F.count("*").alias("orders"),
        F.sum(amount).alias("gross"),
        F.sum(net).alias("revenue"),
        F.sum(F.when(is_positive(discount), amount - net).otherwise(0.0)).alias(
            "discount_cost"
        ),
    )
    off_rate_orders = F.when(discount == F.col("tier_rate"), 0).otherwise(
        F.col("orders")
    )
    return (
        with_tier_rate(per_rate, discounts, "tier_rate")
        .groupBy("week_start", "customer_tier", "tier_rate")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("orders", "gross", "revenue", "discount_cost")
            ),
            F.sum(off_rate_orders).alias("off_rate_orders"),
        )
    )


def menu_ranking(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return every menu item with its sales, and its revenue rank (`place`) and share within its category."""
    sales = (
        deduplicate_messages(
            orders.filter(is_positive(NET)),
            "item",
            "user_id",
            to_cents(NET).alias("cents"),
        )
        .groupBy("item")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("cents").alias("cents"),
        )
    )
    category_window = Window.partitionBy("category")
    return (
        menu.join(sales, "item", "left")
        .fillna(0, ["orders", "buyers", "cents"])
        .select(
            "item",
            "category",
            "list_price",
            "orders",
            "buyers",
            from_cents("cents").alias("revenue"),
            F.row_number()
            .over(category_window.orderBy(F.desc("cents"), "item"))
            .alias("place"),
            F.try_divide("cents", F.sum("cents").over(category_window)).alias(
                "category_share"
            ),
        )
    )
