"""Explicit schemas for the input tables and message payloads. No schemas are inferred."""

Schema = dict[str, str]

PARTITION = ("topic", "partition_id")
POSITION = (*PARTITION, "msg_offset")
TIME_ORDER = ("msg_time", *POSITION)
ORIGINAL_POSITION = ("original_topic", "original_partition", "original_offset")
CUSTOMER = ("user_id", "customer_name", "customer_tier")
NET = "amount_after_discount"

ENVELOPE: Schema = {
    "topic": "string",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
}
PAYLOAD: Schema = {"msg_key": "binary", "msg_value": "binary"}
MESSAGE = ENVELOPE | PAYLOAD

# Aggregate messages, such as window results, have no topic, partition or offset of their own.
RESULT_MESSAGE = {"msg_time": "timestamp"} | PAYLOAD

ORDER: Schema = {
    "order_id": "int",
    "user_id": "string",
    "item": "string",
    "amount": "double",
    "category": "string",
    "created_at": "string",
    "source": "string",
}
PROCESSED_ORDER = ORDER | {
    "customer_name": "string",
    "customer_tier": "string",
    "discount": "double",
    "amount_after_discount": "double",
    "processed_at": "string",
    "processor_version": "string",
}

# The processed order columns exposed to SQL users.
DECLARED_ORDER = {
    name: dtype
    for name, dtype in PROCESSED_ORDER.items()
    if name not in ("created_at", "source", "processor_version")
}
ARCHIVED_ORDER = ENVELOPE | PROCESSED_ORDER | {"order_id": "bigint"}

DEAD_LETTER: Schema = {
    "original_topic": "string",
    "original_partition": "bigint",
    "original_offset": "bigint",
    "original_key": "string",
    "error_type": "string",
    "error_message": "string",
    "failed_at": "string",
}
PROFILE: Schema = {"name": "string", "tier": "string", "email": "string"}

# Epoch milliseconds; `window_end` is exclusive.
WINDOW: Schema = {"window_start": "bigint", "window_end": "bigint"}

# A partition's earliest offset and the next offset to be written.
BOUNDS: Schema = {
    "topic": "string",
    "partition_id": "bigint",
    "low_offset": "bigint",
    "high_offset": "bigint",
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


INPUT_TABLES: dict[str, Schema] = {
    "order_requests": {"request_id": "bigint", "received_at": "timestamp"}
    | ORDER
    | {"order_id": "bigint"},
    "order_log": MESSAGE,
    "processed_log": MESSAGE,
    "order_history": ARCHIVED_ORDER,
    "dead_letter_log": ENVELOPE | DEAD_LETTER,
    "profile_log": ENVELOPE
    | {"user_id": "string", "profile": f"struct<{to_ddl(PROFILE)}>"},
    "user_profiles": {"user_id": "string"} | PROFILE,
    "offset_commits": {
        "group_id": "string",
        "topic": "string",
        "partition_id": "bigint",
        "committed_offset": "bigint",
        "committed_at": "timestamp",
    },
    "partition_bounds": {
        "topic": "string",
        "partition_id": "bigint",
        "polled_at": "timestamp",
        "low_offset": "bigint",
        "high_offset": "bigint",
    },
    "tier_discounts": {"tier": "string", "discount": "double"},
    "menu_prices": {"item": "string", "list_price": "double", "category": "string"},
    "consumer_groups": {"group_id": "string", "topic": "string"},
    "customer": {"c_custkey": "bigint", "c_name": "string"},
}
