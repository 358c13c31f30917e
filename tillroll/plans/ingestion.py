"""Queries that publish orders to the logs and ingest orders from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import to_hex
from tillroll.functions.times import SECOND_MS, iso_seconds, iso_text
from tillroll.jobs import ingest, publish
from tillroll.operators import enrichment, messages, validation
from tillroll.operators.logs import deduplicate_messages
from tillroll.plans import sql_parts as sql
from tillroll.schemas import ENVELOPE, ORDER, POSITION, PROCESSED_ORDER
from tillroll.sources.inputs import read_table, stream_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.runner import await_all, read_file_sink, start_file_sink


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request that conforms to the order schema as one Avro message, keyed by user."""
    workspace = Workspace.scratch(spark)
    publish.publish_orders(read_table(spark, data_dir, "order_requests"), workspace)
    published = publish.order_log(workspace).read()
    return published.select(
        "request_id",
        F.col("msg_key").cast("string"),
        "msg_time",
        to_hex("msg_value").alias("value_hex"),
        "partition_id",
        "msg_offset",
    )


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log from the earliest offset and return the envelope of every delivery, including duplicates."""
    workspace = Workspace.scratch(spark)
    envelopes = messages.extract_envelopes(stream_table(spark, data_dir, "order_log"))
    await_all(start_file_sink(envelopes, workspace, "envelopes"))
    return read_file_sink(workspace, "envelopes", dict(envelopes.dtypes))


LOG_SCAN_SQL = f"""
SELECT {sql.POSITION}, make_timestamp(epoch_us(msg_time)) AS msg_time,
       nullif(try(decode(msg_key)), '') AS key_text, octet_length(msg_value)::INT AS value_bytes,
       CASE WHEN octet_length(msg_value) >= 5 AND starts_with(hex(msg_value), '00')
            THEN ('0x' || substr(hex(msg_value), 3, 8))::BIGINT END AS schema_id
FROM order_log"""


def avro_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro messages of either schema version into typed orders, without validating them."""
    log = deduplicate_messages(read_table(spark, data_dir, "order_log"), "msg_value")
    return messages.decode_avro(log).filter("is_decoded").select(*POSITION, *ORDER)


AVRO_INGEST_SQL = f"SELECT {sql.POSITION}, {sql.ORDER_FIELDS} FROM {sql.AVRO_ORDERS}"


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order messages that fail to decode, keeping the raw bytes to share with the producer."""
    quarantine = ingest.quarantine_malformed(
        read_table(spark, data_dir, "order_log"), Workspace.scratch(spark)
    )
    return quarantine.read().select(
        *POSITION, "reason", to_hex("msg_value").alias("value_hex")
    )


QUARANTINE_MALFORMED_SQL = f"""
SELECT {sql.POSITION},
       CASE WHEN coalesce(value_hex, '') = '' THEN 'no_value'
            WHEN len(value_hex) < 10 OR NOT starts_with(value_hex, '00') THEN 'bad_frame'
            WHEN left(value_hex, 10) NOT IN ('0000000001', '0000000007') THEN 'unknown_schema'
            ELSE 'bad_body' END AS reason,
       value_hex
FROM (SELECT *, lower(hex(msg_value)) AS value_hex FROM {sql.ORDER_LOG})
ANTI JOIN {sql.AVRO_ORDERS} USING ({sql.POSITION})"""


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the processed log into typed 13-field orders. Malformed messages are stored separately."""
    workspace = Workspace.scratch(spark)
    ingest.ingest_json(read_table(spark, data_dir, "processed_log"), workspace)
    return ingest.typed_orders_table(workspace).read()


JSON_INGEST_SQL = (
    f"SELECT {sql.POSITION}, msg_time, {sql.PROCESSED_FIELDS} FROM {sql.LIVE_ORDERS}"
)


def json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the typed archive as a log of JSON messages that consumers can replay from the beginning."""
    log = publish.publish_json(
        read_table(spark, data_dir, "order_history"), Workspace.scratch(spark)
    )
    return log.read().select(
        *ENVELOPE, F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the business rules, reporting the error message of the first violated rule."""
    validated = validation.apply_rules(
        read_table(spark, data_dir, "order_requests"), validation.business_rules()
    )
    is_valid = F.col("error_message").isNull().alias("is_valid")
    return validated.select(
        "request_id", "order_id", "user_id", is_valid, "error_message"
    ).distinct()


VALIDATE_ORDERS_SQL = f"""
SELECT request_id, order_id, user_id, {sql.IS_VALID} AS is_valid, {sql.RULE_MESSAGE} AS error_message
FROM {sql.REQUESTS}"""


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid request with the customer's name, tier and discount, and the net price."""
    requests = read_table(spark, data_dir, "order_requests").filter(
        validation.is_valid()
    )
    profiles = read_table(spark, data_dir, "user_profiles")
    discounts = read_table(spark, data_dir, "tier_discounts")
    orders = requests.select("request_id", *ORDER).distinct()
    return enrichment.enrich(orders, profiles, discounts).select(
        "request_id", *PROCESSED_ORDER
    )


# Omits `processed_at`, which is a non-deterministic wall-clock timestamp.
ENRICHED_ORDERS_UNSTAMPED_SQL = f"""
SELECT request_id, {sql.ORDER_FIELDS}, {sql.PRICE_FIELDS}, 'processor-v1' AS processor_version
FROM {sql.enriched(sql.REQUESTS)}"""


def iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ISO arrival time, creation time in epoch ms, and age on arrival by the producer's clock."""
    requests = read_table(spark, data_dir, "order_requests")
    request_times = requests.select(
        "request_id", "received_at", iso_seconds("created_at").alias("created")
    ).distinct()
    return request_times.select(
        "request_id",
        iso_text("received_at").alias("received_text"),
        (F.col("created") * SECOND_MS).alias("created_ms"),
        (F.unix_seconds("received_at") - F.col("created")).alias("age_seconds"),
    )


ISO_TIMESTAMPS_SQL = f"""
SELECT request_id, strftime(received_at, '%Y-%m-%dT%H:%M:%SZ') AS received_text,
       epoch_ms({sql.parse_iso_timestamp("created_at")}) AS created_ms,
       (epoch_ms(date_trunc('second', received_at)) - created_ms) // 1000 AS age_seconds
FROM {sql.REQUESTS}"""
