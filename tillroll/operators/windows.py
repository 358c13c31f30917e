"""Tumbling windows over stored orders. Windows are epoch-aligned, end-exclusive and expressed in milliseconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, to_cents, sum_pounds_or_zero
from tillroll.functions.times import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    epoch_ms_to_date,
    floor_ms,
    iso_seconds,
    window_start,
)
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.sequences import Running, running
from tillroll.operators.spend import filter_paid_orders, payments
from tillroll.schemas import NET, PARTITION, POSITION, WINDOW

# Grace period during which a category window still accepts late orders.
GRACE_MS = DAY_MS
DEFAULT_GRACE_PERIODS_MS = tuple(
    minutes * MINUTE_MS for minutes in (0, 1, 5, 15, 60, 6 * 60, 24 * 60, 48 * 60)
)


def window_end(size_ms: int = MINUTE_MS) -> Column:
    return (F.col("window_start") + size_ms).alias("window_end")


def user_windows(orders: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate paid order count and revenue per user and `msg_time` window."""
    return (
        payments(orders)
        .groupBy("user_id", window_start("msg_time", size_ms).alias("window_start"))
        .agg(
            F.count("*").alias("order_count"),
            from_cents(F.sum("cents")).alias("total_revenue"),
        )
        .select(
            "*",
            window_end(size_ms),
            epoch_ms_to_date("window_start").alias("window_day"),
        )
    )


def category_windows_by_creation(
    orders: DataFrame, size_ms: int = MINUTE_MS
) -> DataFrame:
    """Aggregate orders and revenue per category and `created_at` window, falling back to `msg_time` if unparseable."""
    timestamped_orders = deduplicate_messages(
        orders.filter(F.col("category").isNotNull()),
        "category",
        "msg_time",
        (iso_seconds("created_at") * SECOND_MS).alias("created_ms"),
        to_cents(NET).alias("cents"),
    )
    start_ms = floor_ms(F.coalesce("created_ms", F.unix_millis("msg_time")), size_ms)
    return (
        timestamped_orders.groupBy("category", start_ms.alias("window_start"))
        .agg(
            F.count("*").alias("orders"),
            from_cents(F.sum("cents")).alias("revenue"),
            F.count_if(F.col("created_ms").isNull()).alias("fallback_orders"),
        )
        .select("*", window_end(size_ms))
    )


def late_orders(
    orders: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return orders that arrived after their partition's stream time reached their window end, with their lateness."""
    past_grace = (F.col("late_ms") >= grace_ms).alias("past_grace")
    return _find_late_arrivals(orders, size_ms, "user_id").select(
        *POSITION, "user_id", *WINDOW, "late_ms", past_grace
    )


def losses_by_grace(
    orders: DataFrame, grace_periods_ms: Sequence[int] = DEFAULT_GRACE_PERIODS_MS
) -> DataFrame:
    """Total the late orders and revenue, if any, that one-minute windows would drop per `window_kind` and grace period.

    Any order with a category in the same partition can close a category window. A user window is closed only by that
    user's own paid orders in the partition.
    """
    late_orders_by_kind = {
        "category": _find_late_arrivals(
            orders.filter(F.col("category").isNotNull()), MINUTE_MS, NET
        ),
        "user": _find_late_arrivals(
            filter_paid_orders(orders),
            MINUTE_MS,
            NET,
            "user_id",
            sender=[*PARTITION, "user_id"],
        ),
    }

    def aggregate_dropped_orders(grace_ms: int) -> Column:
        is_dropped = F.col("late_ms") >= grace_ms
        return F.struct(
            F.lit(grace_ms).cast("bigint").alias("grace_ms"),
            F.count_if(is_dropped).alias("dropped_orders"),
            sum_pounds_or_zero(F.when(is_dropped, F.col("cents"))).alias(
                "dropped_revenue"
            ),
        )

    losses_by_kind = (
        df.withColumn("cents", to_cents(NET))
        .agg(F.array(*map(aggregate_dropped_orders, grace_periods_ms)).alias("losses"))
        .select(F.lit(kind).alias("window_kind"), F.inline("losses"))
        for kind, df in late_orders_by_kind.items()
    )
    return DataFrame.union(*losses_by_kind)


def window_arrivals(messages: DataFrame) -> DataFrame:
    """Return the first and last message offset per partition and `window_start`."""
    return messages.groupBy(*PARTITION, "window_start").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def windows_with_late_arrivals(
    arrivals: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Filter `window_arrivals` to windows that received a message after their grace period expired at `closing_offset`.

    The input has one row per partition and window regardless of message volume, so this avoids sorting messages.
    """
    if grace_ms % size_ms:
        raise ValueError("the grace must be a whole number of windows")
    newest_first = Window.partitionBy(*PARTITION).orderBy(F.desc("window_start"))
    after_grace_frame = newest_first.rangeBetween(
        Window.unboundedPreceding, -(size_ms + grace_ms)
    )
    return (
        arrivals.withColumn(
            "closing_offset", F.min("first_offset").over(after_grace_frame)
        )
        .filter(F.col("closing_offset") < F.col("last_offset"))
        .select(*PARTITION, "window_start", "closing_offset")
    )


def _find_late_arrivals(
    orders: DataFrame, size_ms: int, *columns: str, sender: Sequence[str] = PARTITION
) -> DataFrame:
    stream_time = Running.max(F.unix_millis("msg_time"))
    return (
        running(
            deduplicate_messages(orders, "msg_time", *columns),
            sender,
            ["msg_offset"],
            stream_ms=stream_time,
        )
        .withColumn("window_start", window_start("msg_time", size_ms))
        .select("*", window_end(size_ms))
        .withColumn("late_ms", F.col("stream_ms") - F.col("window_end"))
        .filter(F.col("late_ms") >= 0)
    )
