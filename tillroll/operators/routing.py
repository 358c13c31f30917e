"""Route each order message to either the processed output or the dead-letter queue (DLQ), never both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.json_values import serialize_json
from tillroll.functions.text import key_text
from tillroll.functions.times import current_iso_timestamp
from tillroll.operators.enrichment import enrich
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.messages import decode_avro, encode_json
from tillroll.operators.validation import UNDECODABLE, Rule, business_rules, apply_rules
from tillroll.schemas import (
    DEAD_LETTER,
    MESSAGE,
    ORIGINAL_POSITION,
    POSITION,
    PROCESSED_ORDER,
)

PROCESSED, DEAD = "processed", "dead_letter"
CAUSES = ("undecodable", "invalid_amount", "missing_item")

# Every failure the processor can detect is non-retryable.
ERROR_TYPE = "PersistentError"


def decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode `messages` into order fields and validate them, setting `cause` and `error_message` on failures."""
    decode_rule = Rule("undecodable", ~F.col("is_decoded"), F.lit(UNDECODABLE))
    return apply_rules(decode_avro(messages), [decode_rule, *business_rules()])


def route(messages: DataFrame, profiles: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return one JSON message per deduplicated input message, with its position, timestamp, key and `outcome`.

    Processed orders also include their 13 fields as columns.
    """
    return as_messages(
        enrich(
            decode_and_validate(
                deduplicate_messages(messages, "msg_time", "msg_key", "msg_value")
            ),
            profiles,
            discounts,
        )
    )


def as_messages(orders: DataFrame) -> DataFrame:
    """Add the `outcome` and JSON payload to validated, enriched `orders`. Order fields are null for dead letters."""
    is_valid = F.col("cause").isNull()
    message_cols = {
        "msg_value": F.when(is_valid, serialize_json(PROCESSED_ORDER)).otherwise(
            serialize_json(DEAD_LETTER)
        ),
        "outcome": F.when(is_valid, PROCESSED).otherwise(DEAD),
    }
    order_cols = {name: F.when(is_valid, F.col(name)) for name in PROCESSED_ORDER}
    return _with_dead_letter_fields(orders).withColumns(message_cols | order_cols)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return only the dead letters that `route` would produce, filtering first so that only failures are shuffled."""
    failures = deduplicate_messages(
        decode_and_validate(messages).filter(F.col("cause").isNotNull()),
        "msg_time",
        "msg_key",
        "error_message",
    )
    return encode_json(
        _with_dead_letter_fields(failures), DEAD_LETTER, "msg_key"
    ).select(*MESSAGE)


def count_causes(messages: DataFrame) -> DataFrame:
    """Count deduplicated messages by failure `cause`. Valid messages are counted under a null `cause`."""
    return (
        deduplicate_messages(decode_and_validate(messages), "cause")
        .groupBy("cause")
        .count()
    )


def _with_dead_letter_fields(validated: DataFrame) -> DataFrame:
    position_cols = {
        original: F.col(name) for original, name in zip(ORIGINAL_POSITION, POSITION)
    }
    return validated.withColumns(
        position_cols
        | {
            "original_key": key_text("msg_key"),
            "error_type": F.lit(ERROR_TYPE),
            "failed_at": current_iso_timestamp(),
        }
    )
