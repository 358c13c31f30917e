"""Publish order tables as message logs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import avro
from tillroll.operators.logs import offset_bounds, deduplicate_messages, once_whole
from tillroll.operators.messages import decode_json, encode_json
from tillroll.operators.sequences import Running, Sequences, running
from tillroll.operators.validation import schema_violation
from tillroll.schemas import (
    DEAD_LETTER,
    INPUT_TABLES,
    MESSAGE,
    ORDER,
    ORIGINAL_POSITION,
    PARTITION,
    PAYLOAD,
    POSITION,
    PROCESSED_ORDER,
)
from tillroll.session import written_out
from tillroll.sources.tables import Table
from tillroll.sources.workspace import Workspace

log = logging.getLogger(__name__)

ORDERS_TOPIC = "orders"
DEFAULT_PARTITIONS = 3


class PublishCounts(NamedTuple):
    produced: int
    refused: int


def order_log(workspace: Workspace) -> Table:
    """Return the log of framed Avro orders, keyed by user and tagged with their request ID."""
    return Table(
        workspace.spark,
        workspace.output_path(ORDERS_TOPIC),
        MESSAGE | {"request_id": "bigint"},
    )


def rejected_requests_table(workspace: Workspace) -> Table:
    """Return the table of requests that failed order schema validation, with the `reason`."""
    schema = INPUT_TABLES["order_requests"] | {"reason": "string"}
    return Table(workspace.spark, workspace.output_path("refused-requests"), schema)


def publish_orders(
    requests: DataFrame, workspace: Workspace, num_partitions: int = DEFAULT_PARTITIONS
) -> PublishCounts:
    """Append unpublished requests to the order log and return the counts for this run.

    Only the schema is validated; the processor enforces business rules. Messages are hash-partitioned by user, and
    offsets are assigned in arrival order starting from each partition's end offset. A retry has the same timestamp as
    the original request, so the duplicate check only scans the log within the time range of `requests`.
    """
    target = order_log(workspace)
    rejected_table = rejected_requests_table(workspace)
    validated = requests.withColumn("reason", schema_violation())
    partition_id = F.pmod(
        F.crc32(F.col("user_id").cast("binary")), F.lit(num_partitions)
    )
    valid_requests = validated.filter(F.col("reason").isNull())
    partitioned = valid_requests.withColumns(
        {"topic": F.lit(ORDERS_TOPIC), "partition_id": partition_id}
    )

    existing = target.read()
    if not target.is_new():
        range_us = requests.select(
            F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))
        ).first()
        existing = existing.filter(
            F.col("msg_time").between(
                *(F.timestamp_micros(F.lit(ts or 0)) for ts in range_us)
            )
        )
    end_offsets = _get_end_offsets(target)
    base_offset = F.lit([end_offsets.get(i, 0) for i in range(num_partitions)])[
        F.col("partition_id").cast("int")
    ]

    def filter_unpublished(df: DataFrame) -> DataFrame:
        return once_whole(df).join(existing, "request_id", "left_anti")

    sequence_keys = partitioned.select("partition_id", "received_at", "request_id")
    messages = (
        Sequences(sequence_keys, ["partition_id"], ["received_at", "request_id"])
        .running(
            filter_unpublished(partitioned),
            filter_unpublished(sequence_keys),
            place=Running.count(),
        )
        .withColumns(
            {
                "msg_offset": base_offset + F.col("place") - 1,
                "msg_time": F.col("received_at"),
                "msg_key": F.col("user_id"),
                "msg_value": avro.encode_frame(F.struct(*ORDER)),
            }
        )
    )
    produced_batch_id = target.append(messages)
    invalid_requests = once_whole(validated.filter(F.col("reason").isNotNull()))
    rejected_batch_id = rejected_table.append_missing(invalid_requests, ["request_id"])

    counts = PublishCounts(
        target.read_since(produced_batch_id).count(),
        rejected_table.read_since(rejected_batch_id).count(),
    )
    log.info("publisher stopped: produced=%d refused=%d", *counts)
    return counts


def json_order_log(workspace: Workspace) -> Table:
    return Table(workspace.spark, workspace.output_path("republished-orders"), MESSAGE)


def publish_json(orders: DataFrame, workspace: Workspace) -> Table:
    """Append typed processed orders not yet in the log as JSON messages keyed by user, preserving their positions."""
    target = json_order_log(workspace)
    target.append_missing(
        encode_json(once_whole(orders), PROCESSED_ORDER, "user_id"), POSITION
    )
    return target


def rekey_by_user(messages: DataFrame, workspace: Workspace) -> Table:
    """Rewrite a JSON log partitioned by user and ordered by time, recording each message's original position.

    Each topic keeps its partition count. A message with no parseable user keeps its existing key; if that is also
    null, it is partitioned by a hash of its original position.
    """
    schema = MESSAGE | {name: DEAD_LETTER[name] for name in ORIGINAL_POSITION}
    target = Table(workspace.spark, workspace.output_path("rekeyed-orders"), schema)
    partition_counts = written_out(
        messages.groupBy("topic").agg(
            F.count_distinct("partition_id").alias("partitions")
        )
    )
    key = F.coalesce(
        F.when(F.col("is_readable"), F.col("user_id").cast("binary")), F.col("msg_key")
    )
    partition_id = F.pmod(
        F.when(key.isNull(), F.xxhash64(*POSITION)).otherwise(F.xxhash64(key)),
        F.col("partitions"),
    )
    lineage_cols = {
        original: F.col(name) for original, name in zip(ORIGINAL_POSITION, POSITION)
    }
    decoded = decode_json(deduplicate_messages(messages, "msg_time", *PAYLOAD)).join(
        partition_counts, "topic"
    )
    rekeyed = written_out(
        decoded.withColumns(
            lineage_cols | {"msg_key": key, "partition_id": partition_id}
        ).select(*schema)
    )
    numbered = running(
        rekeyed, PARTITION, ["msg_time", *ORIGINAL_POSITION], place=Running.count()
    )
    target.overwrite(numbered.withColumn("msg_offset", F.col("place") - 1))
    return target


def _get_end_offsets(log_table: Table) -> dict[int, int]:
    """Return the next offset per partition. Offsets are checkpointed next to the log, so only new batches are read."""
    checkpoint = Table(
        log_table.spark,
        f"{log_table.path}-ends",
        {"partition_id": "bigint", "high_offset": "bigint"},
    )
    first_batch_id = checkpoint.next_number()
    last_batch_id = log_table.next_number() - 1
    if first_batch_id <= last_batch_id:
        offsets = checkpoint.read().unionByName(
            offset_bounds(log_table.read_since(first_batch_id)).select(
                *checkpoint.schema
            )
        )
        checkpoint.replace(
            offsets.groupBy("partition_id").agg(
                F.max("high_offset").alias("high_offset")
            ),
            last_batch_id,
        )
    return {} if checkpoint.is_new() else dict(checkpoint.read().collect())
