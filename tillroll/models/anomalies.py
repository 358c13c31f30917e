"""Anomaly detection for orders that pass validation but look like mistakes or abuse.

Each order gets four signals, measured in standard deviations from a learned baseline:

    item_price      amount vs. the item's baseline, in either direction
    customer_spend  amount above the customer's baseline
    discount        discount rate above the customer's baseline
    burst           the customer's order count in that minute above their typical busy minute

Small-sample estimates shrink towards a prior: the list price for an item, global statistics for a customer.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import is_finite
from tillroll.functions.times import window_start
from tillroll.operators.joins import join_aggregates
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.validation import is_valid
from tillroll.schemas import NET, POSITION
from tillroll.session import materialize, written_out

SIGNALS = ("item_price", "customer_spend", "discount", "burst")
ANOMALY_THRESHOLD = 6.0

# Weight of the prior, as a pseudo-count of orders.
_PRIOR_ORDERS = 10

# Floor the standard deviation so that a one-cent difference from a fixed price is not an outlier.
_MIN_STDDEV = {"log_amount": 0.2, "share_off": 0.05}
_SUFFICIENT_STATS = ("count", "sum", "squares")


def anomaly_scores(
    orders: DataFrame, menu: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each valid order with the L2 norm of its four signals as `score` and the largest signal as `reason`."""
    features = written_out(_extract_features(orders, menu))
    agg_exprs = [expr for name in _MIN_STDDEV for expr in _sufficient_stats(name)]
    item_stats = materialize(
        features.groupBy("menu_item", "list_price").agg(*agg_exprs)
    )
    minute_stats = materialize(
        features.groupBy("user_id", "minute").agg(
            F.count("*").alias("in_minute"), *agg_exprs
        )
    )
    prior = _global_stats(item_stats)

    with_customer = join_aggregates(
        features, _customer_baselines(minute_stats, prior), ["user_id", "minute"]
    )
    deviations = join_aggregates(
        with_customer, _item_baselines(item_stats, prior), ["menu_item"]
    ).selectExpr(
        *POSITION,
        "user_id",
        "item",
        "amount",
        "abs(log_amount - item_mean) / item_spread as item_price",
        "greatest((log_amount - log_amount_mean) / log_amount_spread, 0) as customer_spend",
        "greatest((share_off - share_off_mean) / share_off_spread, 0) as discount",
        "greatest((in_minute - busy_minute) / busy_minute, 0) as burst",
    )
    score = (
        F.rint(F.sqrt(sum(F.col(signal) * F.col(signal) for signal in SIGNALS)) * 1000)
        / 1000
    )
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    score_cols = {
        "score": score,
        "reason": top_signal["name"],
        "is_suspect": score >= threshold,
    }
    return deviations.withColumns(score_cols).drop(*SIGNALS)


def _extract_features(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return deduplicated valid orders with their features. All off-menu items share a null `menu_item`."""
    net_ratio = F.when(
        is_finite(NET),
        F.greatest(F.least(F.col(NET) / F.col("amount"), F.lit(1.0)), F.lit(0.0)),
    )
    return (
        deduplicate_messages(
            orders.filter(is_valid()),
            "msg_time",
            "user_id",
            "item",
            "amount",
            (1 - net_ratio).alias("share_off"),
        )
        .join(menu.select("item", "list_price"), "item", "left")
        .withColumns(
            {
                "menu_item": F.when(F.col("list_price").isNotNull(), F.col("item")),
                "log_amount": F.ln("amount"),
                "minute": window_start("msg_time"),
            }
        )
        .drop("msg_time")
    )


def _global_stats(item_stats: DataFrame) -> dict[str, Column]:
    """Return the mean and standard deviation of each feature over all orders."""
    moments = item_stats.select(*_merge_sufficient_stats()).select(
        *(moment for name in _MIN_STDDEV for moment in _smoothed_moments(name))
    )
    return {
        name: F.lit(value or 0.0) for name, value in moments.first().asDict().items()
    }


def _item_baselines(item_stats: DataFrame, prior: dict[str, Column]) -> DataFrame:
    prior_mean = F.coalesce(F.ln("list_price"), prior["log_amount_mean"])
    baselines = item_stats.select(
        "menu_item",
        *_smoothed_moments("log_amount", prior_mean, prior["log_amount_spread"]),
    )
    return baselines.toDF("menu_item", "item_mean", "item_spread")


def _customer_baselines(minute_stats: DataFrame, prior: dict[str, Column]) -> DataFrame:
    """Return the order count (`in_minute`) per customer and minute, joined with that customer's baselines."""
    moments = [
        _smoothed_moments(name, prior[f"{name}_mean"], prior[f"{name}_spread"])
        for name in _MIN_STDDEV
    ]
    # Order-weighted mean of orders per minute, which for a busy account is far above the unweighted mean. Exclude
    # the peak minute so that a burst does not inflate its own baseline.
    sum_squares = F.sum(F.pow("in_minute", 2)) - F.pow(F.max("in_minute"), 2)
    baseline_rate = (sum_squares + _PRIOR_ORDERS) / (
        F.sum("in_minute") - F.max("in_minute") + _PRIOR_ORDERS
    )
    user_stats = minute_stats.groupBy("user_id").agg(
        *_merge_sufficient_stats(), baseline_rate.alias("busy_minute")
    )
    user_stats = user_stats.select(
        "user_id", "busy_minute", *chain.from_iterable(moments)
    )
    return join_aggregates(
        minute_stats.select("user_id", "minute", "in_minute"), user_stats, ["user_id"]
    )


def _merge_sufficient_stats() -> list[Column]:
    """Return expressions that sum the partial aggregates from `_sufficient_stats`."""
    return [
        F.sum(f"{name}_{stat}").alias(f"{name}_{stat}")
        for name in _MIN_STDDEV
        for stat in _SUFFICIENT_STATS
    ]


def _sufficient_stats(name: str) -> list[Column]:
    return [
        F.count(name).alias(f"{name}_count"),
        F.sum(name).alias(f"{name}_sum"),
        F.sum(F.pow(name, 2)).alias(f"{name}_squares"),
    ]


def _smoothed_moments(
    name: str, prior_mean: Column | None = None, prior_stddev: Column | None = None
) -> list[Column]:
    """Compute the mean and standard deviation from `_sufficient_stats`, adding any prior as pseudo-observations."""
    count, total, sum_squares = (
        F.zeroifnull(f"{name}_{stat}") for stat in _SUFFICIENT_STATS
    )
    if prior_mean is not None:
        count += _PRIOR_ORDERS
        total += prior_mean * _PRIOR_ORDERS
        sum_squares += (prior_mean**2 + prior_stddev**2) * _PRIOR_ORDERS
    mean = F.try_divide(total, count)
    variance = F.greatest(
        F.try_divide(sum_squares, count) - mean**2, F.lit(_MIN_STDDEV[name] ** 2)
    )
    return [mean.alias(f"{name}_mean"), F.sqrt(variance).alias(f"{name}_spread")]
