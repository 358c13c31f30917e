"""Compose the streaming jobs into deployable applications."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import to_cents, sum_pounds_or_zero
from tillroll.schemas import CUSTOMER, DECLARED_ORDER, ENVELOPE, NET, POSITION
from tillroll.sources.inputs import stream_location
from tillroll.sources.workspace import Workspace
from tillroll.streaming import declared, processor, vip, windows
from tillroll.streaming.cycles import CycleRunner, start_in_cycles
from tillroll.streaming.runner import Job, await_all, has_started, stopping
from tillroll.streaming.watch import HealthMonitor

STREAM_APP = "stream-app"

# Each job is named after its output.
ANALYTIC_JOBS: dict[str, Callable[[DataFrame, Workspace], Job]] = {
    vip.JOB: vip.start_vip_alerts,
    windows.ORDER_COUNTS: partial(
        windows.start_user_windows, outputs=[windows.ORDER_COUNTS]
    ),
    windows.ORDER_REVENUE: partial(
        windows.start_user_windows, outputs=[windows.ORDER_REVENUE]
    ),
    declared.LIFETIME_STATS: declared.start_lifetime_stats,
    windows.CATEGORY_REVENUE: windows.start_category_revenue,
    declared.HIGH_VALUE_ORDERS: declared.start_high_value_orders,
}

# Prune columns per job: every pass over a micro-batch reads all columns of its stream, even unused ones.
_JOB_INPUT_COLUMNS = {
    vip.JOB: (*ENVELOPE, "user_id", "customer_name", NET),
    windows.ORDER_COUNTS: (*ENVELOPE, "user_id", NET),
    windows.ORDER_REVENUE: (*ENVELOPE, "user_id", NET),
    declared.LIFETIME_STATS: (*POSITION, *CUSTOMER, NET),
    windows.CATEGORY_REVENUE: (*ENVELOPE, "category", NET),
    declared.HIGH_VALUE_ORDERS: (*ENVELOPE, "msg_key", *DECLARED_ORDER),
}


def start_stream_app(processed_df: DataFrame, workspace: Workspace) -> CycleRunner:
    """Start VIP alerts and per-user, per-minute counts and revenue from a single read of the processed log."""
    stages = vip.build_alert_stage(workspace), windows.build_user_window_stage(
        workspace
    )
    return start_in_cycles(
        processed_df, workspace, STREAM_APP, vip.named_payments, *stages
    )


def start_tables(processed_df: DataFrame, workspace: Workspace) -> list[StreamingQuery]:
    """Start the jobs that maintain the tables for pull queries: lifetime statistics and category revenue."""
    return [
        declared.start_lifetime_stats(processed_df, workspace),
        windows.start_category_revenue(processed_df, workspace),
    ]


def read_processed_stream(workspace: Workspace) -> DataFrame:
    """Stream the typed columns of the processor's output log in `workspace`."""
    log = processor.processed_log(workspace)
    log.files.make_folder(log.path)
    return stream_location(
        workspace.spark,
        log.path,
        ENVELOPE | {"msg_key": "binary"} | DECLARED_ORDER,
        workspace.max_files,
    )


def start_analytics(
    workspace: Workspace, job_names: Iterable[str] = ANALYTIC_JOBS
) -> list[Job]:
    """Start analytic jobs on the processed log. Separate checkpoints let each be stopped or rebuilt independently."""
    processed_df = read_processed_stream(workspace)
    return [
        ANALYTIC_JOBS[name](processed_df.select(*_JOB_INPUT_COLUMNS[name]), workspace)
        for name in job_names
    ]


def create_health_monitor(
    orders_df: DataFrame, processed_df: DataFrame, workspace: Workspace
) -> HealthMonitor:
    """Create a monitor for the processor and analytic jobs. Once started, the stream app replaces its three jobs."""
    consumers = set(ANALYTIC_JOBS)
    if has_started(workspace, STREAM_APP):
        consumers = consumers - {vip.JOB, *windows.USER_WINDOWS} | {STREAM_APP}
    source_by_job = {processor.JOB: "orders"} | dict.fromkeys(consumers, "processed")
    return HealthMonitor(
        workspace, {"orders": orders_df, "processed": processed_df}, source_by_job
    )


def run_end_to_end(
    messages: DataFrame,
    profiles: processor.Lookup,
    discounts: processor.Lookup,
    workspace: Workspace,
) -> None:
    """Run the processor and the six analytic jobs that consume its output."""
    processor_query = processor.start_processor(
        messages, profiles, discounts, workspace
    )
    with stopping(processor_query):
        if workspace.interval is None:
            # Jobs that stop at the end of their input must not start before it is complete.
            await_all(processor_query)
        await_all(processor_query, *start_analytics(workspace))


def output_totals(workspace: Workspace) -> DataFrame:
    """Return the record count and main metric total for each of the eight outputs. The dead-letter total is null."""
    output_metrics = {
        "processed-orders": (processor.processed_log(workspace).read(), NET),
        "orders-dlq": (processor.dead_letter_log(workspace).read(), "null"),
        "order-alerts": (vip.read_alerts(workspace), "lifetime"),
        "order-counts": (
            windows.read_user_windows(workspace, windows.ORDER_COUNTS),
            "order_count",
        ),
        "order-revenue": (
            windows.read_user_windows(workspace, windows.ORDER_REVENUE),
            "total_revenue",
        ),
        "user-lifetime-stats": (
            declared.read_lifetime_stats(workspace),
            "lifetime_spend",
        ),
        "category-revenue": (
            windows.category_revenue_table(workspace).read(),
            "revenue",
        ),
        "high-value-orders": (declared.read_high_value_orders(workspace), NET),
    }
    agg_exprs = [
        F.count("*").alias("records"),
        sum_pounds_or_zero(to_cents("figure")).alias("total"),
    ]
    totals = (
        df.selectExpr(f"double({metric}) as figure").select(
            F.lit(name).alias("output_topic"), *agg_exprs
        )
        for name, (df, metric) in output_metrics.items()
    )
    return reduce(DataFrame.union, totals).withColumn(
        "total", F.expr("if(output_topic = 'orders-dlq', null, total)")
    )
