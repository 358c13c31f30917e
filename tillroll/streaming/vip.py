"""Emits a one-time alert when a user's lifetime spend first exceeds the threshold.

Totals are stored in a keyed table and joined with each cycle's payments. A per-key state function would send all
orders of the walk-in account, a hot key, to one Python task. Instead, orders are pre-aggregated map-side, and only the
orders of users who cross the threshold in that cycle are sorted, in slices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.functions.times import current_iso_timestamp
from tillroll.operators.joins import join_aggregates
from tillroll.operators.logs import after_bounds, offset_bounds
from tillroll.operators.messages import (
    decode_declared_orders,
    encode_json,
    written_records,
)
from tillroll.operators.spend import (
    VIP_THRESHOLD,
    payments,
    spend_by_user,
    threshold_crossings,
)
from tillroll.schemas import BOUNDS, ENVELOPE, MESSAGE, Schema
from tillroll.session import cached
from tillroll.sources.tables import INITIAL_BATCH_ID, SNAPSHOT, KeyedTable, Table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.cycles import (
    CycleRunner,
    CycleStage,
    pending_table,
    start_in_cycles,
)

JOB = "order-alerts"
ALERT_SCHEMA: Schema = {
    "alert_type": "string",
    "user_id": "string",
    "name": "string",
    "lifetime": "double",
    "detected_at": "string",
}


def alert_log(space: Workspace) -> Table:
    """Return the log of alert messages, keyed by user, with the position and timestamp of each triggering order."""
    return Table(space.spark, space.output_path(JOB), MESSAGE)


def read_alerts(space: Workspace) -> DataFrame:
    return written_records(alert_log(space).read(), ALERT_SCHEMA)


def spend_totals_table(space: Workspace) -> KeyedTable:
    """Return the state table of each user's lifetime spend and `alerted` flag. Entries never expire."""
    schema = {"user_id": "string", "spent_cents": "double", "alerted": "boolean"}
    return KeyedTable(
        space.spark,
        space.checkpoint_path(JOB, "totals"),
        schema,
        ["user_id"],
        keeps_changes=False,
    )


def bootstrap_spend_totals(
    archive: DataFrame, space: Workspace, threshold: float = VIP_THRESHOLD
) -> None:
    """Initialize spend totals from `archive` and record its offsets so that the stream skips them.

    Must run before the stream is first started. Subsequent calls are no-ops.
    """
    totals = spend_totals_table(space)
    archived_offsets = _archived_offsets_table(space)
    if archived_offsets.has(INITIAL_BATCH_ID, SNAPSHOT):
        return
    if totals.next_number() > 0:
        raise ValueError(
            "opening totals must be loaded before the alert stream is first started"
        )
    totals.replace(
        spend_by_user(archive).withColumn(
            "alerted", from_cents("spent_cents") > threshold
        ),
        INITIAL_BATCH_ID,
    )
    archived_offsets.replace(offset_bounds(archive), INITIAL_BATCH_ID)


def named_payments(messages: DataFrame) -> DataFrame:
    return payments(
        decode_declared_orders(messages, "user_id", "customer_name"), "customer_name"
    )


def build_alert_stage(space: Workspace, threshold: float = VIP_THRESHOLD) -> CycleStage:
    """Build the stage that turns `named_payments` into alerts. Each cycle applies a user's orders by event time."""
    alerts = alert_log(space)
    totals = spend_totals_table(space)
    archived_offsets = _archived_offsets_table(space)
    pending = pending_table(
        space,
        JOB,
        ENVELOPE | {"user_id": "string", "cents": "double", "customer_name": "string"},
    )

    def exclude_archived(orders: DataFrame) -> DataFrame:
        return (
            orders
            if archived_offsets.is_new()
            else after_bounds(orders, archived_offsets.read())
        )

    def process_cycle(cycle_id: int) -> None:
        orders = pending.read()
        increments = orders.groupBy("user_id").agg(F.sum("cents").alias("added_cents"))
        with totals.lookup(increments, cycle_id) as stored, cached(
            _compute_updated_totals(increments, stored, threshold)
        ) as updated:
            totals.upsert(updated, cycle_id)
            new_vips = updated.filter("alerted and not alerted_before").select(
                "user_id", "opening_cents"
            )
            # Cache because running totals take three passes: computing slice boundaries, summing and sorting.
            with cached(
                join_aggregates(orders, new_vips, ["user_id"], "inner")
            ) as new_vip_orders:
                crossings = threshold_crossings(
                    new_vip_orders, threshold, F.col("opening_cents")
                )
                alerts.append(
                    encode_json(
                        crossings.withColumn("detected_at", current_iso_timestamp()),
                        ALERT_SCHEMA,
                        "user_id",
                    ),
                    cycle_id,
                )
        pending.clear(cycle_id)

    return CycleStage(pending, [totals, alerts], exclude_archived, process_cycle)


def start_vip_alerts(
    messages: DataFrame, space: Workspace, threshold: float = VIP_THRESHOLD
) -> CycleRunner:
    """Monitor the processed log and alert on users whose lifetime spend exceeds `threshold`."""
    return start_in_cycles(
        messages, space, JOB, named_payments, build_alert_stage(space, threshold)
    )


def _compute_updated_totals(
    increments: DataFrame, stored: DataFrame, threshold: float
) -> DataFrame:
    """Return the previous and updated spend and alert flag for each user in `increments`."""
    opening_cents = F.coalesce("spent_cents", F.lit(0.0))
    alerted_before = F.coalesce("alerted", F.lit(False))
    spent_cents = opening_cents + F.col("added_cents")
    return increments.join(stored, "user_id", "left").select(
        "user_id",
        opening_cents.alias("opening_cents"),
        alerted_before.alias("alerted_before"),
        spent_cents.alias("spent_cents"),
        (alerted_before | (from_cents(spent_cents) > threshold)).alias("alerted"),
    )


def _archived_offsets_table(space: Workspace) -> Table:
    return Table(space.spark, space.checkpoint_path(JOB, "archived-offsets"), BOUNDS)
