"""Parse a stored log into typed rows and quarantine malformed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.messages import decode_json, find_undecodable
from tillroll.schemas import ENVELOPE, MESSAGE, PAYLOAD, PROCESSED_ORDER
from tillroll.sources.tables import Table, route_to_tables
from tillroll.sources.workspace import Workspace


def typed_orders_table(workspace: Workspace) -> Table:
    return Table(
        workspace.spark,
        workspace.output_path("typed-orders"),
        ENVELOPE | PROCESSED_ORDER,
    )


def malformed_log(workspace: Workspace) -> Table:
    """Return the table of processed-log messages that failed to parse as JSON orders, with their raw bytes."""
    return Table(workspace.spark, workspace.output_path("unreadable-messages"), MESSAGE)


def ingest_json(messages: DataFrame, workspace: Workspace) -> None:
    """Overwrite `typed_orders_table` and `malformed_log` from a JSON log, parsing each message once."""
    tables = {
        "typed": typed_orders_table(workspace),
        "unreadable": malformed_log(workspace),
    }
    is_readable = F.col("is_readable")
    decoded = decode_json(
        deduplicate_messages(messages, "msg_time", *PAYLOAD)
    ).withColumns(
        {"verdict": F.when(is_readable, "typed").otherwise("unreadable")}
        | {name: F.when(~is_readable, F.col(name)) for name in PAYLOAD}
    )
    route_to_tables(
        decoded,
        "verdict",
        tables,
        max(table.next_number() for table in tables.values()),
        snapshots=tables,
    )
    for table in tables.values():
        table.vacuum()


def quarantine_malformed(messages: DataFrame, workspace: Workspace) -> Table:
    """Quarantine Avro messages that fail to decode, with their key, raw bytes and failure reason."""
    quarantine = Table(
        workspace.spark,
        workspace.output_path("malformed-orders"),
        MESSAGE | {"reason": "string"},
    )
    quarantine.overwrite(
        deduplicate_messages(find_undecodable(messages), "msg_time", *PAYLOAD, "reason")
    )
    return quarantine
