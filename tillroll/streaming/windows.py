"""Event-time window aggregations on the live streams.

Each task pre-aggregates its rows before the shuffle, so a hot key produces one row per task and window. State between
micro-batches holds one row per key and window, never one per message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.json_values import serialize_json
from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.text import coalesce_unknown
from tillroll.functions.times import HOUR_MS, MINUTE_MS, window_start
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.messages import decode_declared_orders, written_records
from tillroll.operators.spend import payments
from tillroll.operators.validation import is_valid
from tillroll.operators.windows import window_end
from tillroll.schemas import NET, RESULT_MESSAGE, WINDOW, Schema
from tillroll.sources.tables import KeyedTable, Table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.changelogs import Changelog
from tillroll.streaming.cycles import (
    CycleRunner,
    CycleStage,
    build_watermarked_aggregation,
    late_records_log,
    pending_table,
    start_in_cycles,
)
from tillroll.streaming.deliveries import MicroBatch, start_deduplicated_batches

ORDER_COUNTS = "order-counts"
ORDER_REVENUE = "order-revenue"
USER_WINDOWS = (ORDER_COUNTS, ORDER_REVENUE)
CATEGORY_REVENUE = "category-revenue"
MOVING_REVENUE = "category-revenue-moving"
REJECT_ALERTS = "reject-rate-alerts"

USER_WINDOW_SCHEMAS: dict[str, Schema] = {
    ORDER_COUNTS: {"user_id": "string"} | WINDOW | {"order_count": "bigint"},
    ORDER_REVENUE: {"user_id": "string"} | WINDOW | {"total_revenue": "double"},
}
CATEGORY_KEY_SCHEMA: Schema = {"category": "string", "window_start": "bigint"}
CATEGORY_METRICS_SCHEMA = {"orders": "bigint", "revenue": "double"} | WINDOW
REJECT_ALERT_SCHEMA: Schema = {
    "source": "string",
    "hour_start": "timestamp",
    "orders": "bigint",
    "rejected": "bigint",
    "reject_rate": "double",
}

_PARTIAL_AGG_SCHEMA: Schema = {"window_start": "bigint", "newest_us": "bigint"}
_USER_PARTIAL_AGG_SCHEMA = {
    "user_id": "string",
    "order_count": "bigint",
    "cents": "double",
} | _PARTIAL_AGG_SCHEMA
_SOURCE_PARTIAL_AGG_SCHEMA = {
    "source": "string",
    "orders": "bigint",
    "rejected": "bigint",
} | _PARTIAL_AGG_SCHEMA


def user_window_log(space: Workspace, name: str) -> Table:
    """Return the log of JSON messages keyed by user, one per closed window, timestamped with the window end."""
    return Table(space.spark, space.output_path(name), RESULT_MESSAGE)


def read_user_windows(space: Workspace, name: str) -> DataFrame:
    schema = USER_WINDOW_SCHEMAS[name]
    return written_records(user_window_log(space, name).read(), schema).select(*schema)


def read_open_windows(
    space: Workspace, outputs: Sequence[str] = USER_WINDOWS
) -> DataFrame:
    """Read the `order_count` and `cents` of user windows that have not closed yet."""
    return pending_table(space, _job_name(outputs), _USER_PARTIAL_AGG_SCHEMA).read()


def read_late_orders(
    space: Workspace, outputs: Sequence[str] = USER_WINDOWS
) -> DataFrame:
    """Read the `order_count` and `cents` of orders that arrived after their user window had closed."""
    return late_records_log(space, _job_name(outputs), _USER_PARTIAL_AGG_SCHEMA).read()


def build_user_window_stage(
    space: Workspace,
    outputs: Sequence[str] = USER_WINDOWS,
    size_ms: int = MINUTE_MS,
    grace_ms: int = 0,
) -> CycleStage:
    """Build the stage that aggregates payments into one message per user and closed window for each of `outputs`."""

    def pre_aggregate(orders: DataFrame) -> DataFrame:
        return _sum_by_window(
            _assign_windows(orders, size_ms),
            "user_id",
            order_count=F.lit(1),
            cents=F.col("cents"),
        )

    def merge(partials: DataFrame) -> DataFrame:
        return _merge_partial_aggregates(
            partials, size_ms, "user_id", "order_count", "cents"
        )

    def finalize(windows: DataFrame) -> DataFrame:
        json_values = (
            F.when(F.col("output") == name, serialize_json(USER_WINDOW_SCHEMAS[name]))
            for name in outputs
        )
        message_columns = {
            "msg_time": F.timestamp_millis("window_end"),
            "msg_key": F.col("user_id"),
        }
        with_revenue = windows.withColumn("total_revenue", from_cents("cents"))
        return with_revenue.withColumns(
            message_columns | {"msg_value": F.coalesce(*json_values)}
        )

    logs = {name: user_window_log(space, name) for name in outputs}
    return build_watermarked_aggregation(
        space,
        _job_name(outputs),
        _USER_PARTIAL_AGG_SCHEMA,
        pre_aggregate,
        merge,
        logs,
        finalize,
        grace_ms,
    )


def start_user_windows(
    messages: DataFrame,
    space: Workspace,
    outputs: Sequence[str] = USER_WINDOWS,
    size_ms: int = MINUTE_MS,
    grace_ms: int = 0,
) -> CycleRunner:
    """Emit each user's paid order count and revenue once per window, when the paid-order watermark reaches its end."""

    def extract_payments(new_messages: DataFrame) -> DataFrame:
        return payments(decode_declared_orders(new_messages, "user_id"))

    stage = build_user_window_stage(space, outputs, size_ms, grace_ms)
    return start_in_cycles(messages, space, _job_name(outputs), extract_payments, stage)


def category_revenue_table(
    space: Workspace, name: str = CATEGORY_REVENUE
) -> KeyedTable:
    path = space.output_path(f"{name}-table")
    schema = {"category": "string"} | CATEGORY_METRICS_SCHEMA
    return KeyedTable(
        space.spark,
        path,
        schema,
        list(CATEGORY_KEY_SCHEMA),
        bucket=F.col("window_start"),
    )


def category_revenue_changelog(
    space: Workspace, name: str = CATEGORY_REVENUE
) -> Changelog:
    return Changelog(space, name, CATEGORY_KEY_SCHEMA, CATEGORY_METRICS_SCHEMA)


def start_category_revenue(
    messages: DataFrame,
    space: Workspace,
    name: str = CATEGORY_REVENUE,
    size_ms: int = MINUTE_MS,
    step_ms: int | None = None,
) -> StreamingQuery:
    """Maintain order counts and revenue per category and window. Windows never close, so late orders are included.

    For sliding windows, pass a `step_ms` that evenly divides `size_ms`.
    """
    step_ms = step_ms or size_ms
    if size_ms % step_ms:
        raise ValueError("a window must be a whole number of steps")
    table = category_revenue_table(space, name)
    changelog = category_revenue_changelog(space, name)
    agg_funcs = {
        "orders": F.sum,
        "revenue": lambda revenue: from_cents(F.sum(to_cents(revenue))),
        "window_end": F.max,
    }

    def process_batch(batch: MicroBatch) -> None:
        orders = decode_declared_orders(batch.unseen, "category").filter(
            F.col("category").isNotNull()
        )
        step_start = window_start("msg_time", step_ms).alias("window_start")
        cents = to_cents(NET).alias("cents")
        agg_exprs = F.sum("orders").alias("orders"), F.sum("cents").alias("cents")
        increments = (
            deduplicate_messages(orders, "category", step_start, cents)
            .withColumn("orders", F.lit(1))
            .groupBy(*CATEGORY_KEY_SCHEMA)
            .agg(*agg_exprs)
        )
        if step_ms < size_ms:
            window_starts = F.expr(
                f"explode(sequence(window_start - {size_ms - step_ms}L, window_start, {step_ms}L))"
            )
            increments = (
                increments.withColumn("window_start", window_starts)
                .groupBy(*CATEGORY_KEY_SCHEMA)
                .agg(*agg_exprs)
            )
        increments = increments.select(
            *CATEGORY_KEY_SCHEMA,
            "orders",
            from_cents("cents").alias("revenue"),
            window_end(size_ms),
        )
        table.accumulate(increments, batch.number, agg_funcs)
        changelog.publish(table.changes(batch.number), batch.number)

    return start_deduplicated_batches(
        messages, space, name, process_batch, [table, changelog.log]
    )


def start_moving_revenue(messages: DataFrame, space: Workspace) -> StreamingQuery:
    """Maintain category revenue over five-minute windows that slide every minute."""
    return start_category_revenue(
        messages, space, MOVING_REVENUE, size_ms=5 * MINUTE_MS, step_ms=MINUTE_MS
    )


def start_reject_rate_alerts(
    requests: DataFrame, space: Workspace, min_orders: int = 5, min_rate: float = 0.25
) -> CycleRunner:
    """When an hourly window closes, alert on sources that reach both `min_orders` and a reject rate of `min_rate`."""

    def deduplicate_and_validate(new_requests: DataFrame) -> DataFrame:
        return deduplicate_messages(
            new_requests,
            "msg_time",
            coalesce_unknown("source").alias("source"),
            (~is_valid()).alias("is_rejected"),
        )

    def pre_aggregate(validated: DataFrame) -> DataFrame:
        return _sum_by_window(
            _assign_windows(validated, HOUR_MS),
            "source",
            orders=F.lit(1),
            rejected=F.expr("int(is_rejected)"),
        )

    def merge(partials: DataFrame) -> DataFrame:
        return _merge_partial_aggregates(
            partials, HOUR_MS, "source", "orders", "rejected"
        )

    def finalize(windows: DataFrame) -> DataFrame:
        alert_columns = {
            "hour_start": F.timestamp_millis("window_start"),
            "reject_rate": F.expr("rejected / orders"),
        }
        should_alert = (F.col("orders") >= min_orders) & (
            F.col("reject_rate") >= min_rate
        )
        return windows.withColumns(alert_columns).filter(
            (F.col("output") != REJECT_ALERTS) | should_alert
        )

    # Use the request ID as the offset so that it serves as the deduplication key.
    envelope_exprs = (
        "'requests' as topic",
        "0L as partition_id",
        "request_id as msg_offset",
        "received_at as msg_time",
    )
    outputs = {REJECT_ALERTS: _reject_alert_log(space)}
    stage = build_watermarked_aggregation(
        space,
        REJECT_ALERTS,
        _SOURCE_PARTIAL_AGG_SCHEMA,
        pre_aggregate,
        merge,
        outputs,
        finalize,
    )
    return start_in_cycles(
        requests.selectExpr("*", *envelope_exprs),
        space,
        REJECT_ALERTS,
        deduplicate_and_validate,
        stage,
    )


def read_reject_rate_alerts(space: Workspace) -> DataFrame:
    return _reject_alert_log(space).read()


def _reject_alert_log(space: Workspace) -> Table:
    return Table(space.spark, space.output_path(REJECT_ALERTS), REJECT_ALERT_SCHEMA)


def _job_name(outputs: Sequence[str]) -> str:
    return "-and-".join(outputs)


def _assign_windows(messages: DataFrame, size_ms: int) -> DataFrame:
    time_columns = {
        "window_start": window_start("msg_time", size_ms),
        "newest_us": F.unix_micros("msg_time"),
    }
    return messages.withColumns(time_columns)


def _sum_by_window(rows: DataFrame, key: str, **measures: Column) -> DataFrame:
    agg_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    return rows.groupBy(key, "window_start").agg(
        *agg_exprs, F.max("newest_us").alias("newest_us")
    )


def _merge_partial_aggregates(
    partials: DataFrame, size_ms: int, key: str, *sum_columns: str
) -> DataFrame:
    windows = _sum_by_window(
        partials, key, **{name: F.col(name) for name in sum_columns}
    ).select("*", window_end(size_ms))
    return windows.withColumn("due_us", F.col("window_end") * 1000)
