"""Sessionizes each user's orders into visits separated by an inactivity gap."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.functions.times import MINUTE_MS, window_start
from tillroll.operators.messages import decode_declared_orders
from tillroll.operators.spend import payments
from tillroll.schemas import Schema
from tillroll.sources.tables import Table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.cycles import (
    CycleRunner,
    build_watermarked_aggregation,
    start_in_cycles,
)

OUTPUT_NAME = "user-visits"
VISIT_SCHEMA: Schema = {
    "user_id": "string",
    "first_order_at": "timestamp",
    "last_order_at": "timestamp",
    "orders": "bigint",
    "spend": "double",
}
_PARTIAL_VISIT_SCHEMA = {
    "user_id": "string",
    "oldest_us": "bigint",
    "newest_us": "bigint",
    "orders": "bigint",
    "cents": "double",
}


def start_visits(
    messages: DataFrame,
    space: Workspace,
    max_pause_ms: int = 5 * MINUTE_MS,
    grace_ms: int = 0,
) -> CycleRunner:
    """Emit a visit once the stream's event time is more than `max_pause_ms` plus `grace_ms` past its last order.

    A user's orders within one tumbling window of `max_pause_ms` always share a visit, so they are pre-aggregated per
    window. Only one row per user and window is then sorted, even for a hot key such as the walk-in account.
    """
    max_gap_us = max_pause_ms * 1000

    def extract_payments(new_messages: DataFrame) -> DataFrame:
        return payments(decode_declared_orders(new_messages, "user_id"))

    def pre_aggregate(orders: DataFrame) -> DataFrame:
        event_time_us = F.unix_micros("msg_time")
        partials = orders.withColumns(
            {"oldest_us": event_time_us, "newest_us": event_time_us, "orders": F.lit(1)}
        )
        return _merge_partial_visits(
            partials.groupBy("user_id", window_start("msg_time", max_pause_ms))
        )

    def merge(partials: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("oldest_us")
        previous_end_us = F.max("newest_us").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_gap_flags = partials.withColumn(
            "follows_pause", F.col("oldest_us") - previous_end_us > max_gap_us
        )
        with_visit_ids = with_gap_flags.withColumn(
            "visit", F.count_if("follows_pause").over(user_window)
        )
        return _merge_partial_visits(
            with_visit_ids.groupBy("user_id", "visit")
        ).withColumn("due_us", F.col("newest_us") + max_gap_us + 1)

    def finalize(visits: DataFrame) -> DataFrame:
        time_columns = {
            "first_order_at": F.timestamp_micros("oldest_us"),
            "last_order_at": F.timestamp_micros("newest_us"),
        }
        return visits.withColumns(time_columns | {"spend": from_cents("cents")})

    stage = build_watermarked_aggregation(
        space,
        OUTPUT_NAME,
        _PARTIAL_VISIT_SCHEMA,
        pre_aggregate,
        merge,
        {OUTPUT_NAME: _visit_log(space)},
        finalize,
        grace_ms,
    )
    return start_in_cycles(messages, space, OUTPUT_NAME, extract_payments, stage)


def read_visits(space: Workspace) -> DataFrame:
    return _visit_log(space).read()


def _visit_log(space: Workspace) -> Table:
    return Table(space.spark, space.output_path(OUTPUT_NAME), VISIT_SCHEMA)


def _merge_partial_visits(grouped: GroupedData) -> DataFrame:
    agg_funcs = {
        "oldest_us": F.min,
        "newest_us": F.max,
        "orders": F.sum,
        "cents": F.sum,
    }
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
