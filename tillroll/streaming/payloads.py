"""Enriches dead letters with their original payload by joining the dead-letter stream with the order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import HOUR_MS
from tillroll.operators.logs import once_whole
from tillroll.schemas import DEAD_LETTER, ENVELOPE, ORIGINAL_POSITION, POSITION
from tillroll.sources.tables import Table, route_to_tables
from tillroll.sources.workspace import Workspace
from tillroll.streaming.cycles import (
    LATE,
    OPEN,
    CycleRunner,
    CycleStage,
    late_records_log,
    pending_table,
    start_in_cycles,
)
from tillroll.streaming.deliveries import union_streams, with_own_topic

OUTPUT_NAME = "letters-with-payload"
_DEAD_LETTER_SCHEMA = ENVELOPE | {
    name: DEAD_LETTER[name] for name in (*ORIGINAL_POSITION, "error_message")
}
DEAD_LETTER_WITH_PAYLOAD_SCHEMA = _DEAD_LETTER_SCHEMA | {
    "order_msg_time": "timestamp",
    "payload": "binary",
}

_HOUR_US = HOUR_MS * 1000


def start_payload_join(
    dead_letters: DataFrame,
    orders: DataFrame,
    space: Workspace,
    within_hours: int = 24,
    grace_hours: int = 24,
) -> CycleRunner:
    """Join each dead letter to its original message, if their event times are at most `within_hours` apart.

    Either side may arrive first. Records are buffered until both streams are `grace_hours` past the latest event time
    that a match could have. Dead letters still unmatched by then go to the late-records log.
    """
    pending = pending_table(
        space,
        OUTPUT_NAME,
        _DEAD_LETTER_SCHEMA | {"side": "string", "payload": "binary"},
    )
    outputs = {
        OUTPUT_NAME: _matched_log(space),
        LATE: late_records_log(space, OUTPUT_NAME, _DEAD_LETTER_SCHEMA),
    }
    event_time_us = F.unix_micros("msg_time")

    def process_cycle(cycle_id: int) -> None:
        buffered = pending.read()
        max_time_by_side = dict(
            buffered.groupBy("side").agg(F.max(event_time_us)).collect()
        )
        is_unexpired = F.lit(True)
        if len(max_time_by_side) == 2:
            is_unexpired = (
                event_time_us
                >= min(max_time_by_side.values())
                - (within_hours + grace_hours) * _HOUR_US
            )

        messages = buffered.filter("side = 'orders'")
        join_keys = (
            F.col(name).alias(original)
            for name, original in zip(POSITION, ORIGINAL_POSITION)
        )
        payloads = messages.select(
            *join_keys, F.col("msg_time").alias("order_msg_time"), "payload"
        )
        pending_dead_letters = buffered.filter(
            "side = 'letters' and msg_offset is not null"
        ).drop("payload")
        is_within_interval = (
            F.abs(event_time_us - F.unix_micros("order_msg_time"))
            <= within_hours * _HOUR_US
        )
        routed = pending_dead_letters.join(
            payloads, list(ORIGINAL_POSITION), "left"
        ).withColumn(
            "output",
            F.when(is_within_interval, OUTPUT_NAME)
            .when(is_unexpired, OPEN)
            .otherwise(LATE),
        )
        # Matched dead letters are evicted, so a marker row without a position preserves their stream's max event time.
        progress_marker = (
            buffered.filter("side = 'letters'")
            .groupBy("side")
            .agg(F.max("msg_time").alias("msg_time"))
        )
        retained = messages.filter(is_unexpired).unionByName(
            progress_marker, allowMissingColumns=True
        )
        routed = routed.unionByName(
            retained.withColumn("output", F.lit(OPEN)), allowMissingColumns=True
        )
        route_to_tables(
            routed, "output", outputs | {OPEN: pending}, cycle_id, snapshots=[OPEN]
        )

    combined = union_streams(
        letters=dead_letters.select(*_DEAD_LETTER_SCHEMA),
        orders=orders.selectExpr(*ENVELOPE, "msg_value as payload"),
    )
    stage = CycleStage(pending, list(outputs.values()), once_whole, process_cycle)
    return start_in_cycles(combined, space, OUTPUT_NAME, with_own_topic, stage)


def read_dead_letters_with_payload(space: Workspace) -> DataFrame:
    return _matched_log(space).read()


def _matched_log(space: Workspace) -> Table:
    return Table(
        space.spark, space.output_path(OUTPUT_NAME), DEAD_LETTER_WITH_PAYLOAD_SCHEMA
    )
