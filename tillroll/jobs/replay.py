"""Replay dead-lettered messages, many of which fail because of an outage rather than an invalid order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrichment import enrich
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.messages import encode_json
from tillroll.operators.routing import decode_and_validate
from tillroll.schemas import (
    ENVELOPE,
    MESSAGE,
    ORIGINAL_POSITION,
    PAYLOAD,
    POSITION,
    PROCESSED_ORDER,
)
from tillroll.session import materialize
from tillroll.sources.tables import Table
from tillroll.sources.workspace import Workspace


def recovered_log(space: Workspace) -> Table:
    """Return the log of reprocessed orders with their original position and key, and dead-letter count (`letters`)."""
    return Table(
        space.spark,
        space.output_path("recovered-orders"),
        MESSAGE | {"letters": "bigint"},
    )


def unrecovered_table(space: Workspace) -> Table:
    """Return the table of positions that the last replay marked 'expired', 'undecodable' or 'invalid'."""
    position_schema = {name: ENVELOPE[name] for name in POSITION}
    schema = position_schema | {
        "letters": "bigint",
        "outcome": "string",
        "error_message": "string",
    }
    return Table(space.spark, space.output_path("unrecovered-orders"), schema)


def replay_dead_letters(
    letters: DataFrame,
    messages: DataFrame,
    profiles: DataFrame,
    discounts: DataFrame,
    space: Workspace,
) -> None:
    """Reprocess each dead-lettered message that has not been recovered by an earlier replay."""
    recovered = recovered_log(space)
    join_keys = list(POSITION)
    pending = (
        deduplicate_messages(letters, *ORIGINAL_POSITION)
        .groupBy(
            *(
                F.col(original).alias(name)
                for original, name in zip(ORIGINAL_POSITION, POSITION)
            )
        )
        .agg(F.count("*").alias("letters"))
        .join(recovered.read(), join_keys, "left_anti")
    )
    source = deduplicate_messages(messages, "msg_time", *PAYLOAD)
    is_expired = F.col("msg_time").isNull()
    cause = F.col("cause")
    outcome = (
        F.when(is_expired, "expired")
        .when(cause == "undecodable", "undecodable")
        .when(cause.isNotNull(), "invalid")
        .otherwise("recovered")
    )
    outcome_cols = {
        "outcome": outcome,
        "error_message": F.when(~is_expired, F.col("error_message")),
    }
    retried = materialize(
        decode_and_validate(pending.join(source, join_keys, "left"))
        .withColumns(outcome_cols)
        .drop("msg_value")
    )
    is_recovered = F.col("outcome") == "recovered"
    recovered.append(
        encode_json(
            enrich(retried.filter(is_recovered), profiles, discounts),
            PROCESSED_ORDER,
            "msg_key",
        )
    )
    unrecovered_table(space).overwrite(retried.filter(~is_recovered))
