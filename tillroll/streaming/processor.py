"""Order processor: reads Avro orders and writes processed orders and dead letters with exactly-once semantics."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import routing
from tillroll.operators.messages import written_records
from tillroll.schemas import (
    DEAD_LETTER,
    INPUT_TABLES,
    MESSAGE,
    NET,
    POSITION,
    PROCESSED_ORDER,
)
from tillroll.sources.inputs import read_location, stored_columns
from tillroll.sources.tables import KeyedTable, Table, route_to_tables
from tillroll.sources.workspace import Workspace
from tillroll.streaming.deliveries import MicroBatch, start_deduplicated_batches
from tillroll.streaming.runner import await_all

log = logging.getLogger(__name__)

JOB = "order-processor"
DLQ_NAME = "orders-dlq"

# A static lookup table, or a function that reloads it for each micro-batch.
Lookup = DataFrame | Callable[[], DataFrame]


class ProcessorCounts(NamedTuple):
    processed: int
    dead_letters: int


def processed_log(space: Workspace) -> Table:
    """Return the processed log: 13-field JSON messages with the position, timestamp and key of their source message.

    The fields are also stored as typed columns, so downstream jobs do not have to parse them again.
    """
    return Table(
        space.spark, space.output_path("processed-orders"), MESSAGE | PROCESSED_ORDER
    )


def dead_letter_log(space: Workspace) -> Table:
    """Return the dead-letter log: 7-field JSON messages without payload, keyed by the failed message's key bytes."""
    return Table(space.spark, space.output_path(DLQ_NAME), MESSAGE)


def read_dead_letters(space: Workspace) -> DataFrame:
    return written_records(dead_letter_log(space).read(), DEAD_LETTER)


def letters_at(spark: SparkSession, location: str) -> DataFrame:
    """Read dead letters from `location`, whether stored as typed columns or as JSON messages."""
    schema = INPUT_TABLES["dead_letter_log"]
    if "msg_value" in (stored_columns(spark, location) or ()):
        return written_records(
            read_location(spark, location, MESSAGE), DEAD_LETTER
        ).select(*schema)
    return read_location(spark, location, schema)


def start_processor(
    messages: DataFrame, profiles: Lookup, discounts: Lookup, space: Workspace
) -> StreamingQuery:
    """Decode, validate and price `messages`, writing both logs in a single pass over each micro-batch."""
    logs = {
        routing.PROCESSED: processed_log(space),
        routing.DEAD: dead_letter_log(space),
    }

    def process_batch(batch: MicroBatch) -> None:
        lookups = (
            table() if callable(table) else table for table in (profiles, discounts)
        )
        route_to_tables(
            routing.route(batch.unseen, *lookups), "outcome", logs, batch.number
        )

    return start_deduplicated_batches(
        messages, space, JOB, process_batch, list(logs.values())
    )


def run_processor(
    messages: DataFrame, profiles: Lookup, discounts: Lookup, space: Workspace
) -> ProcessorCounts:
    """Run the processor until it terminates and return the total message count of each output log."""
    await_all(start_processor(messages, profiles, discounts, space))
    counts = ProcessorCounts(
        processed_log(space).read().count(), dead_letter_log(space).read().count()
    )
    log.info("processor stopped: processed=%d dead_letters=%d", *counts)
    return counts


def outcomes_by_position(space: Workspace) -> DataFrame:
    """Return the `outcome`, `copies` and net amount per position across both logs, to audit exactly-once processing."""
    processed = processed_log(space).read()
    dead_letters = dead_letter_log(space).read().withColumn(NET, F.lit(None))
    return (
        processed.select(*POSITION, NET, F.lit(True).alias("passed"))
        .unionByName(dead_letters.select(*POSITION, NET, F.lit(False).alias("passed")))
        .groupBy(*POSITION)
        .agg(
            F.when(F.max("passed"), routing.PROCESSED)
            .otherwise(routing.DEAD)
            .alias("outcome"),
            F.count("*").alias("copies"),
            F.max(NET).alias(NET),
        )
    )


def start_dead_letters(messages: DataFrame, space: Workspace) -> StreamingQuery:
    """Write only the dead-letter log. This needs no profiles and can rebuild a log emptied by retention."""
    dlq = dead_letter_log(space)

    def process_batch(batch: MicroBatch) -> None:
        dlq.append(routing.dead_letters(batch.unseen), batch.number)

    return start_deduplicated_batches(
        messages, space, "dead-letters", process_batch, [dlq]
    )


def start_outcome_counters(messages: DataFrame, space: Workspace) -> StreamingQuery:
    """Maintain running counts of deliveries and of messages by processing outcome."""
    counters = _counters_table(space)

    def process_batch(batch: MicroBatch) -> None:
        outcomes = routing.count_causes(batch.unseen).selectExpr(
            "coalesce(cause, 'processed') as counter", "count"
        )
        deliveries = batch.deliveries.selectExpr(
            "'deliveries' as counter", "count(*) as count"
        )
        counters.accumulate(
            outcomes.unionByName(deliveries), batch.number, {"count": F.sum}
        )

    return start_deduplicated_batches(
        messages, space, "outcome-counters", process_batch, [counters]
    )


def outcome_counts(space: Workspace) -> DataFrame:
    """Return the counters pivoted into a single row."""
    counters_by_column = {
        "deliveries": ["deliveries"],
        "messages": ["processed", *routing.CAUSES],
        "processed": ["processed"],
        "dlq": routing.CAUSES,
    } | {cause: [cause] for cause in routing.CAUSES}
    totals = (
        F.coalesce(
            F.sum(F.when(F.col("counter").isin(*counters), F.col("count"))), F.lit(0)
        ).alias(name)
        for name, counters in counters_by_column.items()
    )
    return _counters_table(space).read().select(*totals)


def _counters_table(space: Workspace) -> KeyedTable:
    schema = {"counter": "string", "count": "bigint"}
    return KeyedTable(
        space.spark, space.output_path("outcome-counters"), schema, ["counter"]
    )
