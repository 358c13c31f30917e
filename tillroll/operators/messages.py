"""Convert between messages and typed records. Malformed messages are flagged and never raise an error."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import avro
from tillroll.functions.columns import ColumnOrName, to_column, evaluate_once
from tillroll.functions.json_values import (
    validate_record,
    parse_record,
    preserve_number_literals,
    serialize_json,
)
from tillroll.functions.money import is_finite
from tillroll.functions.text import key_text, decode_utf8
from tillroll.schemas import DECLARED_ORDER, ENVELOPE, PROCESSED_ORDER, Schema, to_ddl


def extract_envelopes(messages: DataFrame) -> DataFrame:
    """Extract the metadata of each delivery without decoding its payload."""
    return messages.select(
        *ENVELOPE,
        key_text("msg_key").alias("key_text"),
        F.length("msg_value").alias("value_bytes"),
        avro.schema_id("msg_value").alias("schema_id"),
    )


def decode_avro(messages: DataFrame) -> DataFrame:
    """Decode Avro payloads, adding `is_decoded` and the seven order fields, which are null if decoding fails."""
    return (
        messages.select(
            "*", evaluate_once(avro.decode_record("msg_value")).alias("_record")
        )
        .select(
            *messages.columns,
            evaluate_once(avro.record_to_order(F.col("_record"))).alias("_order"),
        )
        .select(
            *messages.columns,
            F.col("_order").isNotNull().alias("is_decoded"),
            "_order.*",
        )
    )


def find_undecodable(messages: DataFrame) -> DataFrame:
    """Return messages that cannot be decoded as Avro orders, with a stable `reason` code."""
    reason = F.coalesce(avro.get_frame_error("msg_value"), F.lit("bad_body"))
    return (
        decode_avro(messages)
        .filter(~F.col("is_decoded"))
        .select(*messages.columns, reason.alias("reason"))
    )


def decode_json(messages: DataFrame, schema: Schema = PROCESSED_ORDER) -> DataFrame:
    """Decode JSON payloads, adding `is_readable` and the fields of `schema`.

    A message is readable if it is a single complete UTF-8 JSON object whose numeric fields are absent, null, or
    finite numbers of the declared type.
    """
    text, record = F.col("_text"), F.col("_record")
    double_cols = [record[name] for name, dtype in schema.items() if dtype == "double"]
    is_readable = reduce(
        and_, (col.isNull() | is_finite(col) for col in double_cols), record.isNotNull()
    )
    return (
        messages.withColumn("_text", decode_utf8("msg_value"))
        .withColumn("_parsed", evaluate_once(parse_record(text, schema)))
        .withColumn(
            "_checked", evaluate_once(validate_record(text, F.col("_parsed"), schema))
        )
        .withColumn(
            "_record",
            evaluate_once(preserve_number_literals(text, F.col("_checked"), schema)),
        )
        .select(
            *messages.columns,
            is_readable.alias("is_readable"),
            *(f"_record.{name}" for name in schema),
        )
    )


def decode_declared_orders(messages: DataFrame, *string_fields: str) -> DataFrame:
    """Return the readable messages of the processed log, replacing `msg_value` with the ten declared fields.

    Pass `string_fields` to skip decoding the other string fields. A log already read as typed columns is returned
    unchanged.
    """
    if "msg_value" not in messages.columns:
        return messages
    selected_fields = string_fields or DECLARED_ORDER
    schema = {
        name: dtype
        for name, dtype in DECLARED_ORDER.items()
        if dtype != "string" or name in selected_fields
    }
    return (
        decode_json(messages, schema)
        .filter("is_readable")
        .drop("is_readable", "msg_value")
    )


def written_records(messages: DataFrame, schema: Schema) -> DataFrame:
    """Parse trusted messages from `encode_json` without validation, replacing `msg_value` with its fields."""
    record = F.from_json(F.col("msg_value").cast("string"), to_ddl(schema))
    return messages.select("*", F.inline(F.array(record))).drop("msg_value")


def encode_json(records: DataFrame, schema: Schema, key: ColumnOrName) -> DataFrame:
    """Add `msg_key` and a `msg_value` containing the columns of `schema` serialized as JSON."""
    return records.withColumns(
        {"msg_key": to_column(key).cast("binary"), "msg_value": serialize_json(schema)}
    )
