"""Backfill windowed aggregates from the order archive, and expire old windows."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import DAY_MS, MINUTE_MS, utc_day
from tillroll.operators import sketches, windows
from tillroll.operators.logs import once_whole
from tillroll.operators.spend import filter_high_value, filter_paid_orders
from tillroll.schemas import ARCHIVED_ORDER, DECLARED_ORDER, ENVELOPE, WINDOW
from tillroll.sources.tables import DailyTable, Table
from tillroll.sources.workspace import Workspace

WINDOW_RETENTION_MS = DAY_MS


def user_window_table(workspace: Workspace) -> DailyTable:
    schema = (
        {"user_id": "string"}
        | WINDOW
        | {"window_day": "date", "order_count": "bigint", "total_revenue": "double"}
    )
    return DailyTable(
        workspace.spark, workspace.output_path("user-windows"), schema, "window_day"
    )


def backfill_user_windows(
    orders: DataFrame, workspace: Workspace, days: Sequence[date] = ()
) -> DailyTable:
    """Overwrite the per-user minute windows for `days`, or for all days in `orders`. Other days are unchanged."""
    if days:
        start, end = (
            datetime.combine(day, time(), UTC)
            for day in (min(days), max(days) + timedelta(1))
        )
        msg_time = F.col("msg_time")
        orders = orders.filter(
            (msg_time >= start) & (msg_time < end) & utc_day(msg_time).isin(*days)
        )
    table = user_window_table(workspace)
    table.replace_days(windows.user_windows(orders), days)
    return table


def get_latest_paid_order_ms(orders: DataFrame) -> int:
    """Return the timestamp of the latest paid order, which determines when per-user windows close and expire."""
    return (
        filter_paid_orders(orders).select(F.unix_millis(F.max("msg_time"))).first()[0]
        or 0
    )


def store_closed_windows(
    orders: DataFrame, workspace: Workspace, now_ms: int
) -> DailyTable:
    """Store the per-user minute windows that have ended by `now_ms`."""
    table = user_window_table(workspace)
    table.overwrite(windows.user_windows(orders).filter(F.col("window_end") <= now_ms))
    return table


def expire_user_windows(
    workspace: Workspace, now_ms: int, retention_ms: int = WINDOW_RETENTION_MS
) -> list[date]:
    """Delete windows that ended more than `retention_ms` before `now_ms`, and return the affected days.

    Older partitions are truncated without being read. Only the partition containing the cutoff is rewritten.
    """
    table = user_window_table(workspace)
    cutoff_ms = now_ms - retention_ms
    cutoff_day = date(1970, 1, 1) + timedelta((cutoff_ms - MINUTE_MS) // DAY_MS)
    is_retained = F.col("window_end") >= cutoff_ms
    affected_days = [day for day in table.days() if day < cutoff_day]
    table.empty_days(affected_days)
    if not table.read_days([cutoff_day]).filter(~is_retained).isEmpty():
        table.rewrite_days([cutoff_day], lambda df: df.filter(is_retained))
        affected_days.append(cutoff_day)
    return affected_days


def backfill_category_revenue(orders: DataFrame, workspace: Workspace) -> Table:
    """Overwrite the table of order counts and revenue per category and creation minute."""
    schema = (
        {"category": "string", "orders": "bigint", "revenue": "double"}
        | WINDOW
        | {"fallback_orders": "bigint"}
    )
    table = Table(
        workspace.spark, workspace.output_path("category-revenue-by-creation"), schema
    )
    table.overwrite(windows.category_windows_by_creation(orders))
    return table


def backfill_high_value_orders(orders: DataFrame, workspace: Workspace) -> Table:
    """Overwrite the table of archived orders that the high-value stream would have emitted."""
    schema = ENVELOPE | {name: ARCHIVED_ORDER[name] for name in DECLARED_ORDER}
    table = Table(
        workspace.spark, workspace.output_path("archived-high-value-orders"), schema
    )
    table.overwrite(once_whole(filter_high_value(orders).select(*schema)))
    return table


def store_user_sketches(orders: DataFrame, workspace: Workspace) -> DailyTable:
    """Overwrite the distinct-user sketches for the days in `orders`."""
    schema = {"category": "string", "order_day": "date", "sketch": "binary"}
    table = DailyTable(
        workspace.spark, workspace.output_path("user-sketches"), schema, "order_day"
    )
    table.overwrite(sketches.daily_user_sketches(orders))
    return table
