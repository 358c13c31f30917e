"""Order processor that prices each order using a point-in-time join with a second stream of profile changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE_MS
from tillroll.operators import enrichment, routing
from tillroll.operators.logs import once_whole
from tillroll.schemas import INPUT_TABLES, MESSAGE, ORDER, PROCESSED_ORDER
from tillroll.sources.tables import Table, route_to_tables
from tillroll.sources.workspace import Workspace
from tillroll.streaming.cycles import (
    CycleRunner,
    CycleStage,
    pending_table,
    start_in_cycles,
)
from tillroll.streaming.deliveries import union_streams, with_own_topic
from tillroll.streaming.processor import dead_letter_log, processed_log

JOB = "order-processor-with-changes"

_PROFILE_CHANGE_SCHEMA = INPUT_TABLES["profile_log"]
_VALIDATED_ORDER_SCHEMA = (
    MESSAGE | ORDER | {"cause": "string", "error_message": "string"}
)


def processed_log_with_source(space: Workspace) -> Table:
    """Return the processed log with a `profile_source` column giving the source of the customer name and tier."""
    return Table(
        space.spark,
        processed_log(space).path,
        MESSAGE | PROCESSED_ORDER | {"profile_source": "string"},
    )


def start_processor_with_changes(
    messages: DataFrame,
    changes: DataFrame,
    snapshot: DataFrame,
    discounts: DataFrame,
    space: Workspace,
    max_wait_ms: int = MINUTE_MS,
) -> CycleRunner:
    """Write the processed and dead-letter logs. Users with no profile change yet fall back to `snapshot`.

    An order is buffered until the change stream passes its event time, so it does not matter which stream is ahead.
    Changes may be rare, so it is also released once the order stream is `max_wait_ms` past it; 0 disables buffering.
    """
    pending = pending_table(
        space,
        JOB,
        _VALIDATED_ORDER_SCHEMA | _PROFILE_CHANGE_SCHEMA | {"side": "string"},
    )
    history = Table(
        space.spark, space.checkpoint_path(JOB, "changes"), _PROFILE_CHANGE_SCHEMA
    )
    logs = {
        routing.PROCESSED: processed_log_with_source(space),
        routing.DEAD: dead_letter_log(space),
    }
    event_time_us = F.unix_micros("msg_time")

    def deduplicate_and_decode(df: DataFrame) -> DataFrame:
        orders = routing.decode_and_validate(
            once_whole(df.filter("side = 'orders'").select("side", *MESSAGE))
        )
        profile_changes = once_whole(
            df.filter("side = 'changes'").select("side", *_PROFILE_CHANGE_SCHEMA)
        )
        return orders.withColumn("msg_value", F.lit(None)).unionByName(
            profile_changes, allowMissingColumns=True
        )

    def process_cycle(cycle_id: int) -> None:
        history.append(pending.read().filter("side = 'changes'"), cycle_id)
        history.snapshot_if_due(cycle_id)
        orders = pending.read().filter("side = 'orders'")
        latest_change_us, latest_order_us = (
            df.agg(F.max(event_time_us)).first()[0] for df in (history.read(), orders)
        )
        has_timed_out = (
            event_time_us <= F.lit(latest_order_us).cast("bigint") - max_wait_ms * 1000
        )
        is_ready = has_timed_out | (event_time_us < F.lit(latest_change_us)).eqNullSafe(
            True
        )
        ready_orders = orders.filter(is_ready).select(*_VALIDATED_ORDER_SCHEMA)
        priced = enrichment.apply_discounts(
            enrichment.with_customer_at_send_time(
                ready_orders, history.read(), snapshot
            ),
            discounts,
        )
        route_to_tables(
            routing.as_messages(enrichment.with_processed_at(priced)),
            "outcome",
            logs,
            cycle_id,
        )
        pending.replace(orders.filter(~is_ready), cycle_id)

    stage = CycleStage(
        pending, [history, *logs.values()], deduplicate_and_decode, process_cycle
    )
    return start_in_cycles(
        union_streams(orders=messages, changes=changes),
        space,
        JOB,
        with_own_topic,
        stage,
    )
