"""Hourly demand forecasts per category.

A forecast is the chain-wide average order count for the weekday, times the category's share of all orders, times the
share of its orders placed in that hour. Small categories have too few orders for a reliable hourly profile, so each
profile is shrunk towards the chain-wide one. Every factor is a ratio of counts, so results are exactly reproducible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import HOUR_MS
from tillroll.models.holdout import HELD_OUT_DAYS, first_held_out_day
from tillroll.operators.logs import deduplicate_messages
from tillroll.session import materialize

# Order count at which a category's hourly profile has the same weight as the chain-wide prior.
PRIOR_ORDERS = 500


def forecast_held_out_week(orders: DataFrame) -> DataFrame:
    """Return predicted and actual orders for each hour of the held-out week and each category seen before it."""
    cutoff_hour = first_held_out_day(orders) * 24
    hour = F.floor(F.unix_millis("msg_time") / HOUR_MS).alias("hour")
    deduplicated = deduplicate_messages(
        orders.filter(F.col("category").isNotNull()), "category", hour
    )
    hourly = materialize(
        deduplicated.groupBy("category", "hour").agg(F.count("*").alias("orders"))
    )
    return (
        forecast(
            hourly.filter(F.col("hour") < cutoff_hour), cutoff_hour, HELD_OUT_DAYS * 24
        )
        .join(hourly, ["category", "hour"], "left")
        .select(
            "category",
            F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            "predicted_orders",
        )
    )


def forecast(hourly: DataFrame, first_hour: int, horizon_hours: int) -> DataFrame:
    """Return `predicted_orders` for `horizon_hours` from `first_hour`, given `orders` per `category` and epoch `hour`."""
    calendar_cols = {
        "hour_of_day": F.expr("int(pmod(hour, 24))"),
        "weekday": F.expr("int(pmod(floor(hour / 24), 7))"),
    }
    history = hourly.withColumns(calendar_cols)
    by_hour_sql = f"array({', '.join(f'sum(if(hour_of_day = {hour}, orders, 0))' for hour in range(24))}) as by_hour"

    day_count = F.expr("count(distinct floor(hour / 24)) as days")
    weekday_stats = (
        history.groupBy("weekday").agg(F.expr(by_hour_sql), day_count).collect()
    )
    total_orders = max(sum(sum(row.by_hour) for row in weekday_stats), 1)
    global_profile = [
        sum(row.by_hour[hour] for row in weekday_stats) / total_orders
        for hour in range(24)
    ]
    weekday_means = {row.weekday: sum(row.by_hour) / row.days for row in weekday_stats}
    daily_mean = total_orders / max(sum(row.days for row in weekday_stats), 1)

    hour_of_day = F.col("hour_of_day")
    category_orders = F.col("own_orders")
    daily_orders = F.lit(
        [weekday_means.get(weekday, daily_mean) for weekday in range(7)]
    )[F.col("weekday")]
    smoothed_count = (
        F.col("by_hour")[hour_of_day]
        + F.lit(global_profile)[hour_of_day] * PRIOR_ORDERS
    )
    predicted = (
        daily_orders
        * (category_orders / total_orders)
        * (smoothed_count / (category_orders + PRIOR_ORDERS))
    )
    forecast_hours = F.sequence(
        F.lit(first_hour).cast("bigint"), F.lit(first_hour + horizon_hours - 1)
    )
    return (
        history.groupBy("category")
        .agg(F.expr(by_hour_sql), F.sum("orders").alias("own_orders"))
        .withColumn("hour", F.explode(forecast_hours))
        .withColumns(calendar_cols)
        .select("category", "hour", predicted.alias("predicted_orders"))
    )
