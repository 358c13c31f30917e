"""Windowed aggregations over the order archive, which contains out-of-order records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import backfill
from tillroll.operators import windows
from tillroll.plans import sql_parts as sql
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import out_of_order
from tillroll.streaming.runner import await_all

log = logging.getLogger(__name__)


def user_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill paid order counts and revenue per user and minute into a table partitioned by day."""
    return backfill.backfill_user_windows(
        read_table(spark, data_dir, "order_history"), Workspace.scratch(spark)
    ).read()


USER_WINDOWS_BACKFILL_SQL = f"""
SELECT user_id, window_start, window_end, make_timestamp(window_start * 1000)::DATE AS window_day,
       order_count, total_revenue
FROM {sql.user_windows(sql.HISTORY)}"""


def window_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the closed per-user windows, expire those that ended over a day ago, and return the rest."""
    space = Workspace.scratch(spark)
    orders = read_table(spark, data_dir, "order_history")
    now_ms = backfill.get_latest_paid_order_ms(orders)
    table = backfill.store_closed_windows(orders, space, now_ms)
    backfill.expire_user_windows(space, now_ms)
    return table.read().drop("window_day")


WINDOW_RETENTION_SQL = f"""
SELECT * EXCLUDE (present) FROM {sql.user_windows(sql.HISTORY)}
WHERE window_end BETWEEN present - 86400000 AND present"""


def category_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue per category and minute by order creation time, so processing delays do not affect it."""
    orders = read_table(spark, data_dir, "order_history")
    return backfill.backfill_category_revenue(orders, Workspace.scratch(spark)).read()


CATEGORY_REVENUE_BACKFILL_SQL = f"""
SELECT category, count(*) AS orders, sum(net)::DOUBLE AS revenue, window_start, window_start + 60000 AS window_end,
       count(*) - count(created) AS fallback_orders
FROM (SELECT *, {sql.parse_iso_timestamp("created_at")} AS created, {sql.minute("coalesce(created, msg_time)")} AS window_start
      FROM {sql.HISTORY} WHERE category IS NOT NULL)
GROUP BY ALL"""


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that arrived after their one-minute window ended, flagging those past the 24-hour grace period."""
    return windows.late_orders(read_table(spark, data_dir, "order_history"))


_STREAM_TIME = """max(epoch_ms(msg_time)) OVER (
    PARTITION BY topic, partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

LATE_ORDERS_SQL = f"""
SELECT {sql.POSITION}, user_id, {sql.minute()} AS window_start, window_start + 60000 AS window_end,
       {_STREAM_TIME} - window_end AS late_ms, late_ms >= 86400000 AS past_grace
FROM {sql.HISTORY} QUALIFY late_ms >= 0"""


def grace_period_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate grace periods by the orders and revenue that category and user windows would drop."""
    return windows.losses_by_grace(read_table(spark, data_dir, "order_history"))


GRACE_PERIOD_LOSSES_SQL = f"""
WITH lateness AS (
    SELECT 'category' AS window_kind, net, {_STREAM_TIME} - ({sql.minute()}) - 60000 AS late_ms
    FROM {sql.HISTORY} WHERE category IS NOT NULL
    UNION ALL
    SELECT 'user', net, {_STREAM_TIME.replace("partition_id", "partition_id, user_id")} - ({sql.minute()}) - 60000
    FROM {sql.filter_paid_orders(sql.HISTORY)}
    UNION ALL SELECT unnest(['category', 'user']), NULL, NULL)
SELECT window_kind, grace_ms, count(*) FILTER (late_ms >= grace_ms) AS dropped_orders,
       coalesce(sum(net) FILTER (late_ms >= grace_ms), 0)::DOUBLE AS dropped_revenue
FROM (SELECT *, unnest({list(windows.DEFAULT_GRACE_PERIODS_MS)})::BIGINT AS grace_ms FROM lateness) GROUP BY ALL"""


def stream_category_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and aggregate revenue per category and minute, excluding orders 24 hours or more late."""
    space = Workspace.scratch(spark)
    await_all(
        out_of_order.start_revenue_with_grace(
            stream_table(spark, data_dir, "order_history"), space
        )
    )
    return out_of_order.read_revenue_with_grace(space)


STREAM_CATEGORY_GRACE_SQL = f"""
WITH accepted AS (
    FROM {sql.HISTORY} WHERE category IS NOT NULL
    QUALIFY coalesce({_STREAM_TIME} - ({sql.minute()} + 60000) < 86400000, true))
SELECT * FROM {sql.category_windows("accepted")}"""


def stream_user_windows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into per-user one-minute windows, each finalized once that user orders in a later window."""
    space = Workspace.scratch(spark)
    await_all(
        out_of_order.start_strict_windows(
            stream_table(spark, data_dir, "order_history"), space
        )
    )
    log.info("orders dropped as late: %d", out_of_order.count_dropped_orders(space))
    return out_of_order.read_strict_windows(space)


STREAM_USER_WINDOWS_STRICT_SQL = f"""
SELECT topic, partition_id, user_id, window_start, window_start + 60000 AS window_end,
       count(*) AS order_count, sum(net)::DOUBLE AS total_revenue
FROM (SELECT *, {sql.minute()} AS window_start FROM {sql.filter_paid_orders(sql.HISTORY)}
      WINDOW sender AS (PARTITION BY topic, partition_id, user_id)
      QUALIFY window_start = max(window_start) OVER (sender ORDER BY msg_offset)
          AND window_start < max(window_start) OVER sender)
GROUP BY ALL"""
