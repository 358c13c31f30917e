"""Approximate aggregations using sketches whose size does not depend on the number of orders or users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import is_positive
from tillroll.functions.times import utc_day
from tillroll.operators.logs import deduplicate_messages
from tillroll.schemas import NET

# 2^14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_user_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per category and day. Duplicate orders do not affect the sketch."""
    # Hash the user ids because sketches ignore the empty string, which is a valid id.
    return (
        orders.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", utc_day("msg_time").alias("order_day"))
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("sketch"))
    )


def active_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct users per category for each day with a sketch, and over its trailing `window_days` days."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.select(
            "*",
            F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("days_later"),
        )
        .groupBy("category", F.date_add("order_day", "days_later").alias("order_day"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_users"),
        )
        .filter(F.col("daily_users").isNotNull())
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the net amount per category and tier."""
    group_cols = ["category", "customer_tier"]
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sales = orders.filter(
        F.col("category").isNotNull()
        & F.col("customer_tier").isNotNull()
        & is_positive(NET)
    )
    quantiles = F.percentile_approx(
        NET, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_messages(sales, *group_cols, NET)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("orders"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities))
        )
    )


def hot_keys(log: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find the keys that account for at least `min_percent` percent of all keyed deliveries, including duplicates.

    The first pass finds candidates using 200 / `min_percent` Misra-Gries counters, with no false negatives. The second
    pass counts only those candidates, so the returned counts are exact.
    """
    keys = log.filter(F.length("msg_key") > 0).select(F.hex("msg_key").alias("key"))
    candidates = keys.freqItems(["key"], min_percent / 200).first()[0]
    counts = keys.groupBy(
        F.when(F.col("key").isin(candidates), F.col("key")).alias("key")
    ).count()
    total = counts.agg(
        F.sum("count").alias("deliveries"),
        F.collect_list(F.struct("key", "count")).alias("counts"),
    )
    return (
        total.select("deliveries", F.inline("counts"))
        .filter(
            F.col("key").isNotNull()
            & (F.col("count") * 100 >= F.col("deliveries") * min_percent)
        )
        .select(
            F.lower("key").alias("key_hex"),
            F.col("count").alias("estimated_deliveries"),
            "deliveries",
        )
    )
