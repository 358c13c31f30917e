"""Windowed aggregations for streams that arrive in offset order but not in event-time order.

Whether an order is late depends only on the preceding orders in its partition, not on processing time, so the result
is the same however the input is split into batches and runs. Dropped orders are recorded in separate tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.times import MINUTE_MS, window_start
from tillroll.operators.joins import join_aggregates
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.sequences import Running, Sequences
from tillroll.operators.spend import filter_paid_orders, payments
from tillroll.operators.windows import (
    GRACE_MS,
    windows_with_late_arrivals,
    window_arrivals,
    window_end,
)
from tillroll.schemas import ENVELOPE, NET, PARTITION, WINDOW
from tillroll.session import cached, sized
from tillroll.sources.tables import KeyedTable, Table, route_to_tables
from tillroll.sources.workspace import Workspace
from tillroll.streaming.deliveries import MicroBatch, start_deduplicated_batches

_PARTITION_SCHEMA = {name: ENVELOPE[name] for name in PARTITION}
_MIN_OFFSET = -(2**63)
_PARTITION_USER_KEY = [*PARTITION, "user_id"]
_USER_WINDOW_SCHEMA = (
    _PARTITION_SCHEMA
    | {"user_id": "string"}
    | WINDOW
    | {"order_count": "bigint", "cents": "double"}
)


def revenue_with_grace_table(workspace: Workspace) -> KeyedTable:
    schema = {"category": "string", "orders": "bigint", "cents": "double"} | WINDOW
    return KeyedTable(
        workspace.spark,
        workspace.output_path("category-revenue-graced"),
        schema,
        ["category", *WINDOW],
    )


def read_revenue_with_grace(workspace: Workspace) -> DataFrame:
    revenue = from_cents("cents").alias("revenue")
    return (
        revenue_with_grace_table(workspace)
        .read()
        .select("category", "orders", revenue, *WINDOW)
    )


def late_orders_log(workspace: Workspace) -> Table:
    """Return the table of orders that arrived after the grace period of their category's window."""
    schema = ENVELOPE | {"category": "string", NET: "double"}
    return Table(workspace.spark, workspace.output_path("orders-past-grace"), schema)


def start_revenue_with_grace(
    orders_df: DataFrame,
    workspace: Workspace,
    window_ms: int = MINUTE_MS,
    grace_ms: int = GRACE_MS,
) -> StreamingQuery:
    """Aggregate revenue per category and window.

    An order is accepted until its partition's event time is `grace_ms` past the end of its window.
    """
    job_name = "category-revenue-graced"
    revenue_table = revenue_with_grace_table(workspace)
    late_log = late_orders_log(workspace)
    state_schema = _PARTITION_SCHEMA | {"window_start": "bigint"}
    latest_windows = KeyedTable(
        workspace.spark,
        workspace.checkpoint_path(job_name, "newest-windows"),
        state_schema,
        PARTITION,
    )

    def write_outputs(df: DataFrame, batch_id: int) -> None:
        is_late = F.col("msg_offset") > F.col("closing_offset")
        late_log.append(df.filter(is_late), batch_id)
        accepted_df = df.filter(~is_late.eqNullSafe(True))
        batch_revenue_df = accepted_df.groupBy(
            "category", "window_start", window_end(window_ms)
        ).agg(F.count("*").alias("orders"), F.sum(to_cents(NET)).alias("cents"))
        revenue_table.accumulate(
            batch_revenue_df, batch_id, {"orders": F.sum, "cents": F.sum}
        )

    def process_batch(batch: MicroBatch) -> None:
        new_orders_df = deduplicate_messages(
            batch.unseen.filter(F.col("category").isNotNull()),
            "msg_time",
            "category",
            NET,
        )
        new_orders_df = new_orders_df.withColumn(
            "window_start", window_start("msg_time", window_ms)
        )
        state_df = latest_windows.read(before=batch.number).withColumn(
            "first_offset", F.lit(_MIN_OFFSET)
        )
        with cached(new_orders_df), cached(
            window_arrivals(new_orders_df)
        ) as arrivals_df:
            late_windows_df = windows_with_late_arrivals(
                arrivals_df.unionByName(state_df, allowMissingColumns=True),
                window_ms,
                grace_ms,
            )
            with sized(late_windows_df):
                write_outputs(
                    join_aggregates(
                        new_orders_df, late_windows_df, [*PARTITION, "window_start"]
                    ),
                    batch.number,
                )
            max_window_df = arrivals_df.groupBy(*PARTITION).agg(
                F.max("window_start").alias("window_start")
            )
            latest_windows.accumulate(
                max_window_df, batch.number, {"window_start": F.max}
            )

    return start_deduplicated_batches(
        orders_df.select(*ENVELOPE, "category", NET),
        workspace,
        job_name,
        process_batch,
        [revenue_table, late_log],
    )


def strict_window_log(workspace: Workspace) -> Table:
    return Table(
        workspace.spark,
        workspace.output_path("user-windows-strict"),
        _USER_WINDOW_SCHEMA,
    )


def read_strict_windows(workspace: Workspace) -> DataFrame:
    return (
        strict_window_log(workspace)
        .read()
        .withColumn("total_revenue", from_cents("cents"))
        .drop("cents")
    )


def strict_drop_log(workspace: Workspace) -> Table:
    """Return the table of orders that arrived after their window closed, aggregated by micro-batch, user and window."""
    return Table(
        workspace.spark,
        workspace.output_path("user-windows-dropped"),
        _USER_WINDOW_SCHEMA,
    )


def count_dropped_orders(workspace: Workspace) -> int:
    return (
        strict_drop_log(workspace).read().select(F.sum("order_count")).first()[0] or 0
    )


def start_strict_windows(
    orders_df: DataFrame, workspace: Workspace, window_ms: int = MINUTE_MS
) -> StreamingQuery:
    """Close and emit a user's window as soon as their first order for a later window arrives in the same partition."""
    job_name = "user-windows-strict"
    open_windows = KeyedTable(
        workspace.spark,
        workspace.checkpoint_path(job_name, "open-windows"),
        _USER_WINDOW_SCHEMA,
        _PARTITION_USER_KEY,
    )
    outputs = {
        "closed": strict_window_log(workspace),
        "dropped": strict_drop_log(workspace),
    }

    def process_batch(batch: MicroBatch) -> None:
        with open_windows.lookup(
            filter_paid_orders(batch.unseen).select(*_PARTITION_USER_KEY).distinct(),
            batch.number,
        ) as open_windows_df:
            windows_df = _compute_strict_windows(
                batch.unseen, open_windows_df, window_ms
            )
            route_to_tables(
                windows_df, "state", outputs | {"open": open_windows}, batch.number
            )
        open_windows.snapshot_if_due(batch.number)

    return start_deduplicated_batches(
        orders_df.select(*ENVELOPE, "user_id", NET),
        workspace,
        job_name,
        process_batch,
        list(outputs.values()),
    )


def _compute_strict_windows(
    orders_df: DataFrame, open_windows_df: DataFrame, window_ms: int
) -> DataFrame:
    """Aggregate new orders with the previously open windows, and set each window's `state`: open, closed or dropped."""
    payments_df = payments(orders_df).withColumns(
        {"window_start": window_start("msg_time", window_ms), "order_count": F.lit(1)}
    )
    # An open window has a null offset, so it sorts first in its sequence and acts as one pre-aggregated earlier order.
    running_max_df = Sequences(
        filter_paid_orders(orders_df), _PARTITION_USER_KEY, ["msg_offset"]
    ).running(
        payments_df.unionByName(open_windows_df, allowMissingColumns=True),
        newest=Running.max("window_start"),
    )
    start = F.col("window_start")
    windows_df = running_max_df.groupBy(
        *_PARTITION_USER_KEY, start, (start < F.col("newest")).alias("is_late")
    ).agg(F.sum("order_count").alias("order_count"), F.sum("cents").alias("cents"))
    # Each window partition holds at most two rows per minute spanned by the batch, regardless of order volume.
    is_latest = start == F.max(start).over(Window.partitionBy(*_PARTITION_USER_KEY))
    state = (
        F.when(F.col("is_late"), "dropped").when(is_latest, "open").otherwise("closed")
    )
    return windows_df.select("*", window_end(window_ms), state.alias("state"))
